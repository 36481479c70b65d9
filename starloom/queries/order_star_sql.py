"""The expected results of the order star schema queries, in DuckDB SQL."""

from starloom.queries.common_sql import LATEST_ORDER, WITH_DROPS

FILE_WAREHOUSE_LOAD = f"""{WITH_DROPS},
last_passed AS (
    SELECT max(run_at) AS run_at FROM (SELECT DISTINCT delivered_at AS run_at FROM entity_rows)
    WHERE 10 * (SELECT 2 * count(*) - count(*) FILTER (customer_since <= run_at)
                                    - count(*) FILTER (product_since <= run_at)
                FROM keyed_orders WHERE delivered_at <= run_at)
          <= (SELECT count(*) FROM order_rows WHERE delivered_at <= run_at)),
fact AS (
    SELECT order_id, ordered_at, year, quantity, total_amount,
           if(customer_since <= run_at, customer_key, NULL) AS DimCustomerKey,
           if(product_since <= run_at, product_key, NULL) AS DimProductsKey
    FROM keyed_orders JOIN last_passed ON delivered_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER}) = 1)
SELECT fact.* RENAME (ordered_at AS order_date), full_name, discounted_price
FROM fact
LEFT JOIN dim_customers USING (DimCustomerKey)
LEFT JOIN dim_products USING (DimProductsKey)
"""

SILVER_CUSTOMERS = (
    f"{WITH_DROPS} SELECT * EXCLUDE (first_name, last_name) FROM customer_rows"
)

SILVER_ORDERS = f"""{WITH_DROPS}
SELECT order_id, customer_id, product_id, ordered_at AS order_date, quantity, total_amount,
       delivered_at, year
FROM dated_orders
"""

SILVER_PRODUCTS = f"{WITH_DROPS} SELECT * FROM product_rows"

SILVER_REGIONS = f"{WITH_DROPS} SELECT * FROM region_rows"

GOLD_DIM_CUSTOMERS = f"""{WITH_DROPS}
SELECT DimCustomerKey, customer_id, email, city, segment, region_id, domains, full_name,
       create_date, delivered_at AS update_date
FROM dim_customers
"""

GOLD_DIM_PRODUCTS = f"""{WITH_DROPS}
SELECT DimProductsKey, product_id, product_name, category, brand, description, price,
       discounted_price, create_date, delivered_at AS update_date
FROM dim_products
"""

GOLD_FACT_ORDERS = f"""{WITH_DROPS},
resolved AS (
    SELECT *, if(customer_since <= delivered_at, customer_key, NULL) AS DimCustomerKey,
           if(product_since <= delivered_at, product_key, NULL) AS DimProductsKey
    FROM keyed_orders),
sizes AS (SELECT delivered_at, count(*) AS input_rows FROM order_rows GROUP BY ALL),
passed AS (
    SELECT delivered_at FROM resolved JOIN sizes USING (delivered_at)
    GROUP BY delivered_at, input_rows
    HAVING 10 * (2 * count(*) - count(DimCustomerKey) - count(DimProductsKey)) <= input_rows),
fact AS (
    SELECT * FROM resolved SEMI JOIN passed USING (delivered_at)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER}) = 1)
SELECT order_id, ordered_at AS order_date, year, quantity, total_amount, DimCustomerKey,
       DimProductsKey, delivered_at
FROM fact
"""

FACT_KEY_REPAIR = f"""{WITH_DROPS},
fact AS (
    SELECT * FROM keyed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER}) = 1)
SELECT order_id, customer_key AS DimCustomerKey, product_key AS DimProductsKey,
       (customer_since > delivered_at) IS TRUE AS customer_repaired,
       (product_since > delivered_at) IS TRUE AS product_repaired
FROM fact
WHERE (customer_since <= delivered_at AND product_since <= delivered_at) IS NOT TRUE
"""

WAREHOUSE_RESET_RELOAD = f"""{WITH_DROPS}
SELECT dimension, member_id,
       row_number() OVER (PARTITION BY dimension ORDER BY min(delivered_at), member_id) AS old_key,
       row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS new_key,
       count(*) AS bronze_rows
FROM member_rows WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
"""

DIM_CUSTOMERS_PREVIEW = f"""{WITH_DROPS}
SELECT DimCustomerKey, customer_id, email, full_name FROM dim_customers WHERE DimCustomerKey <= 20
"""

SQL_DISCOUNT_FUNCTION = """
SELECT product_id, price, price * 0.9::DOUBLE AS discounted_price FROM product_drops
"""

# Sparse keys are nondeterministic, so the expected result omits them.
PRODUCTS_WITHOUT_KEYS = (
    f"{WITH_DROPS} SELECT product_id, product_name, price FROM dim_products"
)
