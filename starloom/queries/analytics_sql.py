"""The expected results of the analytic queries, in DuckDB SQL."""

from starloom.queries.common_sql import WITH_DROPS, WITH_SALES

_BY_AMOUNT = "PARTITION BY year ORDER BY total_amount DESC NULLS LAST"
_REVENUE = "coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue"

ORDER_DENSE_RANK_IN_YEAR = f"""{WITH_DROPS}
SELECT order_id, year, total_amount, dense_rank() OVER ({_BY_AMOUNT}) AS flag FROM dated_orders
"""

ORDER_RANK_IN_YEAR = f"""{WITH_DROPS}
SELECT order_id, year, total_amount, rank() OVER ({_BY_AMOUNT}) AS rank_flag FROM dated_orders
"""

ORDER_ROW_NUMBER_IN_YEAR = f"""{WITH_DROPS}
SELECT order_id, year, total_amount,
       row_number() OVER ({_BY_AMOUNT}, order_id NULLS LAST) AS row_flag
FROM dated_orders
"""

REVENUE_BY_SEGMENT_YEAR = f"""{WITH_DROPS}
SELECT segment, year, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, {_REVENUE}
FROM current_orders LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
"""

REVENUE_ROLLUP_BY_REGION = f"""{WITH_DROPS}
SELECT CASE grouping(territory, region_id) WHEN 0 THEN 'region' WHEN 1 THEN 'territory'
                                           ELSE 'total' END AS rollup_level,
       territory, region_id, region_name, count(*) AS order_count, {_REVENUE}
FROM current_orders
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN current_regions USING (region_id)
GROUP BY GROUPING SETS ((territory, region_id, region_name), (territory), ())
HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_YEAR = f"""{WITH_DROPS}
SELECT year, category,
       row_number() OVER (PARTITION BY year, category ORDER BY sum(amount) DESC, product_id)::INT
           AS place,
       product_id, product_name, sum(quantity)::BIGINT AS units, {_REVENUE}
FROM current_orders LEFT JOIN dim_products USING (product_id)
GROUP BY year, category, product_id, product_name
QUALIFY place <= 10
"""

CUSTOMER_ORDER_SUMMARY = f"""{WITH_DROPS}
SELECT customer_id, DimCustomerKey, count(order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, {_REVENUE},
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
FROM dim_customers LEFT JOIN current_orders USING (customer_id)
GROUP BY ALL
"""

DISCOUNT_IMPACT_BY_CATEGORY = f"""{WITH_DROPS}
SELECT category, count(*) AS order_count, {_REVENUE},
       sum(quantity * price::VARCHAR::DECIMAL(28, 2))::DECIMAL(28, 2) AS list_value,
       sum(quantity * discounted_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS discounted_value
FROM current_orders JOIN dim_products USING (product_id)
WHERE price > 0 GROUP BY ALL
"""

CUSTOMERS_BY_EMAIL_DOMAIN = f"""{WITH_DROPS}
SELECT domains, count(*) AS customer_count, count(DISTINCT email) AS email_count,
       count(*) / sum(count(*)) OVER () AS customer_share
FROM dim_customers GROUP BY domains
"""

SALES_REVENUE_CUBE = f"""{WITH_SALES}
SELECT grouping(country, product_category, payment_type)::INT AS rolled_up,
       country, product_category, payment_type, count(*) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS revenue
FROM current_sales
GROUP BY CUBE (country, product_category, payment_type) HAVING count(*) > 0
"""

APPROX_HOT_KEYS = """
SELECT column_name, key_value, count(*) AS approx_rows
FROM order_drops UNPIVOT (key_value FOR column_name IN (order_id, customer_id, product_id))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM order_drops)
"""

CUSTOMER_IDENTITY_GROUPS = f"""{WITH_DROPS},
addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM customer_rows
    WHERE customer_id IS NOT NULL
      AND regexp_full_match(address, '[^@]+@[^@]+') AND address NOT LIKE '%.invalid'),
reached AS (
    SELECT customer_id, customer_id AS origin FROM dim_customers
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN addresses own USING (customer_id) JOIN addresses other USING (address)
    WHERE origin < other.customer_id)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""

ORDER_AMOUNT_MODEL = f"""{WITH_DROPS},
valued AS (
    SELECT order_id, category, total_amount, quantity * price AS list_value
    FROM current_orders JOIN dim_products USING (product_id) WHERE price > 0)
SELECT *, avg(total_amount) OVER peers + (list_value - avg(list_value) OVER peers) *
          if(min(list_value) OVER peers = max(list_value) OVER peers, 0,
             regr_slope(total_amount, list_value) OVER peers) AS expected_amount
FROM valued WINDOW peers AS (PARTITION BY category)
"""

# The SQL below computes exact reference values for validating the approximate and ML queries.

EXACT_COLUMN_PROFILE = f"""{WITH_DROPS},
one_zero AS (
    SELECT * REPLACE (if(total_amount = 0, 0, total_amount) AS total_amount) FROM order_rows),
cells AS (
    SELECT * FROM (SELECT delivered_at, COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM one_zero)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at)))))
SELECT delivered_at, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY GROUPING SETS ((delivered_at, column_name), (column_name))
"""

SORTED_AMOUNTS_PER_YEAR = f"""{WITH_DROPS}
SELECT year, list(total_amount ORDER BY total_amount) AS amounts FROM current_orders GROUP BY year
"""

PRODUCT_DATA_SPLITS = f"""{WITH_DROPS}
SELECT product_id, category,
       CASE WHEN category IS NULL THEN 'unlabelled' WHEN product_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS data_split
FROM dim_products
"""

CUSTOMER_VALUES = f"""{WITH_DROPS}
SELECT customer_id, count(*) AS order_count, {_REVENUE} FROM current_orders GROUP BY ALL
"""
