"""The expected results of the audit queries, in DuckDB SQL."""

from starloom.queries.common_sql import (
    LATEST_CUSTOMER,
    SALE_COLUMNS,
    VALID_ORDER,
    WITH_DROPS,
    WITH_SALES,
    extracted_sales_ctes,
)

ORDER_QUALITY_COUNTS = """
SELECT issue, count(*) AS row_count
FROM (SELECT 'null_order_ids' AS issue FROM order_drops WHERE order_id IS NULL
      UNION ALL SELECT 'null_customers' FROM order_drops WHERE customer_id IS NULL
      UNION ALL SELECT 'null_products' FROM order_drops WHERE product_id IS NULL
      UNION ALL SELECT 'negative_qty' FROM order_drops WHERE quantity <= 0
      UNION ALL SELECT 'negative_amt' FROM order_drops WHERE total_amount <= 0)
GROUP BY issue
"""

ORDER_QUARANTINE = f"""{WITH_DROPS}
SELECT *, concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                         if(customer_id IS NULL, 'customer_id', NULL),
                         if(product_id IS NULL, 'product_id', NULL),
                         if(quantity > 0, NULL, 'quantity'),
                         if(total_amount > 0, NULL, 'total_amount')) AS failed_columns
FROM order_rows WHERE {VALID_ORDER} IS NOT TRUE
"""

DUPLICATE_ORDER_KEYS = """
SELECT order_id, count(*) AS cnt FROM order_drops WHERE order_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2 ORDER BY cnt DESC, order_id
"""

UNRESOLVED_KEY_GATE = f"""{WITH_DROPS},
runs AS (
    SELECT delivered_at AS run_at,
           (sum(count(*)) OVER (ORDER BY delivered_at))::BIGINT AS input_rows
    FROM order_rows GROUP BY delivered_at),
counts AS (
    SELECT run_at, input_rows, count(order_id) AS valid_rows,
           count(order_id) - count(*) FILTER (customer_since <= run_at) AS unresolved_customers,
           count(order_id) - count(*) FILTER (product_since <= run_at) AS unresolved_products
    FROM runs LEFT JOIN keyed_orders ON delivered_at <= run_at GROUP BY ALL)
SELECT *, (unresolved_customers + unresolved_products) / (2 * input_rows) AS unresolved_ratio,
       10 * (unresolved_customers + unresolved_products) <= input_rows AS passed
FROM counts
"""

UNRESOLVED_MEMBERS = f"""{WITH_DROPS},
needs AS (
    SELECT 'customers' AS dimension, customer_id AS member_id, customer_since AS since,
           order_id, delivered_at
    FROM keyed_orders
    UNION ALL
    SELECT 'products', product_id, product_since, order_id, delivered_at FROM keyed_orders)
SELECT dimension, member_id, count(*) AS early_rows, count(DISTINCT order_id) AS early_orders,
       min(delivered_at) AS first_needed_at, min(since) AS arrived_at
FROM needs WHERE (since <= delivered_at) IS NOT TRUE
GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""{WITH_DROPS},
fates AS (
    SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY delivered_at DESC) AS recency
    FROM entity_rows WHERE entity <> 'region')
SELECT entity, delivered_at, count(*) AS bronze_rows, count(*) - count(id) AS rejected_rows,
       count(id) FILTER (recency > 1) AS superseded_rows,
       count(id) FILTER (recency = 1) AS gold_rows
FROM fates GROUP BY ALL
"""

DIMENSION_LOAD_AUDIT = f"""{WITH_DROPS},
members AS (
    SELECT 'customers' AS dimension, customer_id AS member_id, DimCustomerKey AS member_key,
           create_date
    FROM dim_customers
    UNION ALL SELECT 'products', product_id, DimProductsKey, create_date FROM dim_products),
loads AS (
    SELECT dimension, delivered_at AS load_at, count(*) AS source_rows,
           count(*) - count(member_id) AS null_key_rows,
           count(DISTINCT member_id) FILTER (create_date = delivered_at) AS new_members,
           count(DISTINCT member_id) FILTER (create_date < delivered_at) AS existing_members,
           min(member_key) FILTER (create_date = delivered_at) AS first_new_key,
           max(member_key) FILTER (create_date = delivered_at) AS last_new_key
    FROM member_rows LEFT JOIN members USING (dimension, member_id) GROUP BY ALL)
SELECT * EXCLUDE (first_new_key, last_new_key),
       (SELECT count(*) FROM members m
        WHERE m.dimension = loads.dimension AND create_date < load_at)
           - existing_members AS absent_members,
       first_new_key, last_new_key
FROM loads
"""

CUSTOMER_CHANGE_LOG = f"""{WITH_DROPS},
versions AS (
    SELECT * FROM customer_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at
                               ORDER BY {LATEST_CUSTOMER}) = 1),
cells AS (
    SELECT customer_id, delivered_at AS changed_at,
           unnest(['first_name', 'last_name', 'email', 'city', 'segment', 'region_id'])
               AS attribute_name,
           unnest([first_name, last_name, email, city, segment, region_id::VARCHAR]) AS new_value
    FROM versions)
SELECT customer_id, changed_at, attribute_name, lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY customer_id, attribute_name ORDER BY changed_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
"""

MERGE_SOURCE_CONFLICTS = f"""{WITH_SALES},
firsts AS (SELECT order_id, min(inserted_at) AS first_at FROM sale_rows GROUP BY ALL)
SELECT inserted_at, order_id, count(*) AS source_rows,
       count(DISTINCT ({SALE_COLUMNS})) AS variants, min(first_at) < inserted_at AS matches_target
FROM sale_rows JOIN firsts USING (order_id)
GROUP BY inserted_at, order_id HAVING count(*) > 1
"""

SALES_MERGE_AUDIT = f"""{WITH_SALES},
compared AS (
    SELECT inserted_at, offered,
           lag(offered) OVER (PARTITION BY order_id ORDER BY inserted_at) AS old
    FROM (SELECT order_id, inserted_at, json_array({SALE_COLUMNS})::VARCHAR AS offered
          FROM offered_sales)),
sizes AS (
    SELECT inserted_at, source_rows,
           (SELECT count(DISTINCT order_id) FROM sale_rows s WHERE s.inserted_at <= i.inserted_at)
               AS rows_total
    FROM (SELECT inserted_at, count(*) AS source_rows FROM sale_rows GROUP BY ALL) i)
SELECT inserted_at, source_rows, count(*) - count(old) AS rows_inserted,
       count(*) FILTER (old <> offered) AS rows_changed,
       count(*) FILTER (old = offered) AS rows_unchanged,
       rows_total - count(*) AS rows_untouched, rows_total
FROM compared JOIN sizes USING (inserted_at)
GROUP BY inserted_at, source_rows, rows_total
"""

WATERMARK_MISSED_ORDERS = f"""{WITH_SALES}, {extracted_sales_ctes("order_date")},
differing AS (
    SELECT {SALE_COLUMNS} FROM current_sales EXCEPT SELECT {SALE_COLUMNS} FROM loaded_sales)
SELECT order_id, if(loaded.inserted_at IS NULL, 'missing', 'stale') AS problem,
       actual.order_date AS true_order_date, actual.inserted_at AS true_inserted_at,
       loaded.inserted_at AS loaded_inserted_at
FROM current_sales actual
SEMI JOIN differing USING (order_id)
LEFT JOIN loaded_sales loaded USING (order_id)
"""

SALES_DIMENSION_CONFLICTS = f"""{WITH_SALES},
details AS (
    SELECT 'customers' AS dimension, customer_id AS member_id,
           [customer_email, customer_name] AS detail
    FROM current_sales
    UNION ALL SELECT 'products', product_id, [product_name, product_category] FROM current_sales)
SELECT dimension, member_id, count(DISTINCT detail) AS variants, count(*) AS order_count,
       order_count * (variants - 1) AS extra_fact_rows
FROM details WHERE member_id IS NOT NULL
GROUP BY dimension, member_id HAVING variants > 1
"""
