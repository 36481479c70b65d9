"""The expected results of the streaming queries, in DuckDB SQL."""

from starloom.queries.common_sql import VALID_ORDER, WITH_DROPS, WITH_SALES

STREAM_SILVER_ORDERS = f"""{WITH_DROPS}
SELECT order_id, customer_id, product_id, ordered_at AS order_date, quantity, total_amount,
       delivered_at, year
FROM valid_orders
"""

STREAM_ORDER_DEDUP = "SELECT DISTINCT * EXCLUDE (delivered_at) FROM order_drops"

STREAM_FACT_ORDERS = f"""{WITH_DROPS}
SELECT order_id, ordered_at AS order_date, year, quantity, total_amount, DimCustomerKey,
       DimProductsKey, o.delivered_at
FROM current_orders o
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
"""

STREAM_SALES_UPSERT = f"{WITH_SALES} SELECT * FROM current_sales"

STREAM_QUALITY_MONITOR = f"""{WITH_DROPS}
SELECT delivered_at, count(*) AS input_rows,
       count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customers,
       count(*) - count(product_id) AS null_products,
       count(*) FILTER (quantity <= 0) AS negative_qty,
       count(*) FILTER (total_amount <= 0) AS negative_amt,
       count(*) FILTER ({VALID_ORDER}) AS valid_rows
FROM order_rows GROUP BY ALL
"""

STREAM_DAILY_REVENUE = f"""{WITH_DROPS}
SELECT ordered_at::DATE AS order_day, count(*) AS order_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM current_orders GROUP BY ALL
"""

# Surrogate keys depend on micro-batch boundaries, so the expected result omits them.
STREAMED_CUSTOMERS_WITHOUT_KEYS = f"""{WITH_DROPS}
SELECT customer_id, email, city, segment, region_id, domains, full_name, create_date,
       delivered_at AS update_date
FROM dim_customers
"""
