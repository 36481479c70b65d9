"""The expected results of the sales queries, in DuckDB SQL."""

from starloom.queries.common_sql import SALE_COLUMNS, WITH_SALES, extracted_sales_ctes

_CUSTOMER_KEY = """dense_rank() OVER (
    ORDER BY customer_id NULLS FIRST, customer_email NULLS FIRST, customer_name NULLS FIRST)"""
_PRODUCT_KEY = """dense_rank() OVER (
    ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, product_category NULLS FIRST)"""
_PAYMENT_KEY = "dense_rank() OVER (ORDER BY payment_type NULLS FIRST)"
_COUNTRY_KEY = "dense_rank() OVER (ORDER BY country NULLS FIRST)"
_ORDER_KEY = "row_number() OVER (ORDER BY order_id)"

_FACT_COLUMNS = f"""
    if(customer_id IS NULL, NULL, {_CUSTOMER_KEY}) AS DimCustomerKey,
    if(product_id IS NULL, NULL, {_PRODUCT_KEY}) AS DimProductKey,
    if(payment_type IS NULL, NULL, {_PAYMENT_KEY}) AS DimPaymentKey,
    if(country IS NULL, NULL, {_COUNTRY_KEY}) AS DimCountryKey,
    {_ORDER_KEY} AS DimSalesKey, quantity, unit_price"""

SALES_WAREHOUSE_LOAD = f"""{WITH_SALES}, {extracted_sales_ctes("order_date")}
SELECT order_id, {_FACT_COLUMNS}, inserted_at AS processed_date FROM loaded_sales
"""

SALES_SOURCE_INSERT = f"""
SELECT {SALE_COLUMNS} FROM sales_source
WHERE greatest(0, length(customer_name), length(customer_email), length(product_name)) <= 100
  AND greatest(0, length(product_category), length(payment_type), length(country)) <= 50
"""

SALES_BRONZE_EXTRACT = f"""{WITH_SALES}, {extracted_sales_ctes("order_date")}
SELECT {SALE_COLUMNS}, inserted_at AS run_at, load_mark FROM extracted
"""

SALES_SILVER_UPSERT = f"""{WITH_SALES}
SELECT {SALE_COLUMNS}, upper_name, inserted_at AS processed_date FROM current_sales
"""

SALES_LOAD_BY_LAST_UPDATED = f"""{WITH_SALES}, {extracted_sales_ctes("last_updated")}
SELECT {SALE_COLUMNS}, inserted_at AS processed_date FROM loaded_sales
"""

SALES_BACKFILL_MISSED = f"""{WITH_SALES}, {extracted_sales_ctes("order_date")},
missed AS (SELECT {SALE_COLUMNS} FROM current_sales EXCEPT SELECT {SALE_COLUMNS} FROM loaded_sales)
SELECT {SALE_COLUMNS},
       CASE WHEN order_id NOT IN (SELECT order_id FROM loaded_sales) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM missed) THEN 'updated'
            ELSE 'kept' END AS backfill_action
FROM current_sales
"""

SALES_REVENUE_RESTATEMENT = f"""{WITH_SALES},
runs AS (
    SELECT inserted_at AS run_at, lead(inserted_at) OVER (ORDER BY inserted_at) AS next_run_at
    FROM sale_rows GROUP BY inserted_at),
states AS (
    SELECT * FROM runs JOIN offered_sales ON inserted_at <= run_at
    QUALIFY inserted_at = max(inserted_at) OVER (PARTITION BY run_at, order_id)),
monthly AS (
    SELECT run_at, next_run_at, date_trunc('month', order_date)::DATE AS order_month,
           count(*) AS orders, coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0) AS amount
    FROM states GROUP BY ALL)
SELECT coalesce(new.run_at, old.next_run_at) AS run_at,
       coalesce(new.order_month, old.order_month) AS order_month,
       coalesce(new.orders, 0) AS order_count,
       coalesce(new.amount, 0)::DECIMAL(28, 2) AS revenue,
       coalesce(new.orders, 0) - coalesce(old.orders, 0) AS order_change,
       (coalesce(new.amount, 0) - coalesce(old.amount, 0))::DECIMAL(28, 2) AS revenue_change
FROM monthly new
FULL JOIN (SELECT * FROM monthly WHERE next_run_at IS NOT NULL) old
  ON new.run_at = old.next_run_at AND new.order_month IS NOT DISTINCT FROM old.order_month
"""

SALES_DIM_CUSTOMERS = f"""{WITH_SALES}
SELECT DISTINCT {_CUSTOMER_KEY} AS DimCustomerKey, customer_id, customer_email, customer_name,
       upper_name
FROM current_sales
"""

SALES_DIM_PRODUCTS = f"""{WITH_SALES}
SELECT DISTINCT {_PRODUCT_KEY} AS DimProductKey, product_id, product_name, product_category
FROM current_sales
"""

SALES_DIM_PAYMENTS = f"""{WITH_SALES}
SELECT DISTINCT {_PAYMENT_KEY} AS DimPaymentKey, payment_type FROM current_sales
"""

SALES_DIM_COUNTRIES = f"""{WITH_SALES}
SELECT DISTINCT {_COUNTRY_KEY} AS DimCountryKey, country FROM current_sales
"""

SALES_DIM_ORDERS = f"""{WITH_SALES}
SELECT {_ORDER_KEY} AS DimSalesKey, * EXCLUDE (quantity, unit_price, inserted_at),
       inserted_at AS processed_date
FROM current_sales
"""

SALES_FACT_REBUILD = f"{WITH_SALES} SELECT {_FACT_COLUMNS} FROM current_sales"

SALES_PAYMENT_MIX = f"""{WITH_SALES}
SELECT country, payment_type, count(*) AS order_count,
       coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS revenue
FROM current_sales GROUP BY ALL
"""

SALES_SORTED_BY_CUSTOMER = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY customer_name NULLS FIRST, order_id) AS sort_position,
       {SALE_COLUMNS}
FROM current_sales ORDER BY sort_position
"""
