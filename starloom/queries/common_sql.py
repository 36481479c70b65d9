"""Shared DuckDB SQL fragments for computing expected query results.

Each feed must be registered as a view of the same name. Timestamps are returned as timezone-naive
UTC. The SQL expresses each job's expected output in one statement and shares no logic with the jobs.
"""


def latest_first_order(*columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a UTC timestamp, or null if invalid."""
    pattern = (
        r"^(\d{4})-(\d\d?)(?:-(\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d)(?:\.(\d+))?)?"
        r"(?:Z|([+-])(\d\d):(\d\d))?)?)?$"
    )
    return f"""list_transform(
        [regexp_extract(trim({expr}, ' '), '{pattern}',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'oh', 'om'])],
        lambda p:
            try_cast(nullif(p.y, '0000') || '-' || p.mo || '-' || if(p.d = '', '1', p.d) AS DATE)
            + to_hours(('0' || p.h)::INT) + to_minutes(('0' || p.mi)::INT)
            + to_microseconds((p.s || rpad(p.f, 6, '0'))::BIGINT)
            - to_minutes((p.sign || '1')::INT * (('0' || p.oh)::INT * 60 + ('0' || p.om)::INT))
    )[1]"""


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that strictly parses a string as an INT or BIGINT, or null if invalid."""
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d+) *$', 1) AS {sql_type})"


def parse_double_sql(expr: str) -> str:
    """Build SQL that strictly parses a string as a finite DOUBLE, or null if invalid."""
    number_expr = (
        rf"regexp_extract({expr}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)"
    )
    return f"nullif(nullif(try_cast({number_expr} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` string as a DATE, or null if invalid."""
    return rf"try_cast(regexp_extract({expr}, '^ *(\d\d\d\d-\d\d-\d\d) *$', 1) AS DATE)"


VALID_ORDER = """(order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND total_amount > 0)"""

LATEST_ORDER = latest_first_order(
    "delivered_at",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
)
LATEST_CUSTOMER = latest_first_order(
    "delivered_at", "first_name", "last_name", "email", "city", "segment", "region_id"
)
LATEST_PRODUCT = latest_first_order(
    "delivered_at", "product_name", "category", "brand", "description", "price"
)
LATEST_REGION = latest_first_order("delivered_at", "region_name", "territory")

WITH_DROPS = f"""
WITH RECURSIVE
order_rows AS (SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at) FROM order_drops),
region_rows AS (SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at) FROM region_drops),
customer_rows AS (
    SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at),
           string_split(email, '@')[2] AS domains, first_name || ' ' || last_name AS full_name
    FROM customer_drops),
product_rows AS (
    SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at),
           round(price::VARCHAR::DECIMAL(36, 20) * 0.9, 2)::DOUBLE AS discounted_price
    FROM product_drops),
dated_orders AS (
    SELECT *, year(ordered_at)::INT AS year, total_amount::VARCHAR::DECIMAL(28, 2) AS amount
    FROM (SELECT *, {parse_timestamp_sql("order_date")} AS ordered_at FROM order_rows)),
valid_orders AS (SELECT * FROM dated_orders WHERE {VALID_ORDER}),
current_orders AS (
    SELECT * FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER}) = 1),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY create_date, customer_id) AS DimCustomerKey, *
    FROM (SELECT *, min(delivered_at) OVER (PARTITION BY customer_id) AS create_date
          FROM customer_rows WHERE customer_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_CUSTOMER}) = 1)),
dim_products AS (
    SELECT row_number() OVER (ORDER BY create_date, product_id) AS DimProductsKey, *
    FROM (SELECT *, min(delivered_at) OVER (PARTITION BY product_id) AS create_date
          FROM product_rows WHERE product_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {LATEST_PRODUCT}) = 1)),
current_regions AS (
    SELECT * FROM region_rows WHERE region_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY {LATEST_REGION}) = 1),
member_rows AS (
    SELECT 'customers' AS dimension, customer_id AS member_id, delivered_at FROM customer_rows
    UNION ALL SELECT 'products', product_id, delivered_at FROM product_rows),
entity_rows AS (
    SELECT 'customers' AS entity, customer_id AS id, delivered_at FROM customer_rows
    UNION ALL SELECT 'product', product_id, delivered_at FROM product_rows
    UNION ALL SELECT 'region', region_id, delivered_at FROM region_rows
    UNION ALL SELECT 'orders', if({VALID_ORDER}, order_id, NULL), delivered_at FROM order_rows),
keyed_orders AS (
    SELECT o.*, c.DimCustomerKey AS customer_key, c.create_date AS customer_since,
           p.DimProductsKey AS product_key, p.create_date AS product_since
    FROM valid_orders o
    LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
    LEFT JOIN dim_products p ON o.product_id = p.product_id)
"""

SALE_COLUMNS = """order_id, order_date, customer_id, customer_name, customer_email, product_id,
    product_name, product_category, quantity, unit_price, payment_type, country, last_updated"""

LATEST_SALE = latest_first_order(
    "inserted_at", "order_date", "last_updated", *SALE_COLUMNS.split(",")
)

WITH_SALES = f"""
WITH
sale_rows AS (
    SELECT * REPLACE (timezone('UTC', inserted_at) AS inserted_at),
           upper(replace(customer_name, 'ß', 'ss')) AS upper_name
    FROM sales_source),
current_sales AS (
    SELECT * FROM sale_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_SALE}) = 1),
offered_sales AS (
    SELECT * FROM sale_rows
    QUALIFY row_number() OVER (PARTITION BY order_id, inserted_at ORDER BY {LATEST_SALE}) = 1)
"""


def extracted_sales_ctes(watermark_column: str) -> str:
    """Build CTEs for a watermark extract per insert batch and the latest extracted row per order."""
    return f"""
marks AS (
    SELECT inserted_at,
           max(max({watermark_column}) FILTER ({watermark_column} > DATE '1000-01-01')) OVER (
               ORDER BY inserted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS load_mark
    FROM sale_rows GROUP BY inserted_at),
extracted AS (
    SELECT * FROM sale_rows JOIN marks USING (inserted_at)
    WHERE {watermark_column} > coalesce(load_mark, DATE '1000-01-01')),
loaded_sales AS (
    SELECT * FROM extracted
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_SALE}) = 1)
"""
