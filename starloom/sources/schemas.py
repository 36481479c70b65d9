"""Schemas agreed with the source systems, as DDL strings."""

ORDER_COLUMNS = """
    order_id bigint, customer_id bigint, product_id bigint, order_date string,
    quantity int, total_amount double"""

DELIVERED_ORDER_COLUMNS = f"{ORDER_COLUMNS}, delivered_at timestamp"

DELIVERED_CUSTOMER_COLUMNS = """
    customer_id bigint, first_name string, last_name string, email string, city string,
    segment string, region_id bigint, delivered_at timestamp"""

DELIVERED_PRODUCT_COLUMNS = """
    product_id bigint, product_name string, category string, brand string,
    description string, price double, delivered_at timestamp"""

DELIVERED_REGION_COLUMNS = """
    region_id bigint, region_name string, territory string, delivered_at timestamp"""

SALE_COLUMNS = """
    order_id bigint, order_date date, customer_id bigint, customer_name string,
    customer_email string, product_id bigint, product_name string, product_category string,
    quantity int, unit_price decimal(10,2), payment_type string, country string,
    last_updated date"""

# Maximum length, in characters, of each string column in a sales record.
SALE_TEXT_LENGTHS = {
    "customer_name": 100,
    "customer_email": 100,
    "product_name": 100,
    "product_category": 50,
    "payment_type": 50,
    "country": 50,
}

SHEET_COLUMNS = """
    Cust_ID string, Buyers_Name string, Item_Type string, Order_Date date,
    Units_Sold int, Unit_Cost_Est double, Paid_Y_N string"""
