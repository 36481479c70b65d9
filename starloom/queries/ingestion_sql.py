"""The expected results of the ingestion queries, in DuckDB SQL."""

from starloom.queries.common_sql import WITH_DROPS, parse_double_sql, parse_integer_sql

WITH_DRIFT = f"""{WITH_DROPS},
drifted_rows AS (
    SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at) FROM drifted_order_drops),
typed AS (
    SELECT {parse_integer_sql("order_id", "BIGINT")} AS order_id,
           {parse_integer_sql("customer_id", "BIGINT")} AS customer_id,
           {parse_integer_sql("product_id", "BIGINT")} AS product_id,
           order_date,
           {parse_integer_sql("quantity", "INT")} AS quantity,
           {parse_double_sql("total_amount")} AS total_amount,
           delivered_at, sent
    FROM drifted_rows sent),
rescued AS (
    SELECT * EXCLUDE (sent), list_filter([
        ('order_id', if(order_id IS NULL, sent.order_id, NULL)),
        ('customer_id', if(customer_id IS NULL, sent.customer_id, NULL)),
        ('product_id', if(product_id IS NULL, sent.product_id, NULL)),
        ('quantity', if(quantity IS NULL, sent.quantity, NULL)),
        ('total_amount', if(total_amount IS NULL, sent.total_amount, NULL)),
        ('sales_channel', sent.sales_channel),
        ('coupon_code', sent.coupon_code),
        ('gift_note', sent.gift_note)], lambda pair: pair[2] IS NOT NULL) AS misfits
    FROM typed)
"""

BRONZE_INGEST_ENTITIES = f"""{WITH_DROPS},
runs AS (
    SELECT unnest(['customers', 'orders', 'product', 'region']) AS entity, run_at
    FROM (SELECT DISTINCT delivered_at AS run_at FROM entity_rows))
SELECT entity, run_at, count(*) FILTER (delivered_at = run_at) AS rows_added,
       count(*) FILTER (delivered_at <= run_at) AS rows_total
FROM runs LEFT JOIN entity_rows USING (entity)
GROUP BY ALL
"""

LANDING_SCHEMA_TRACKING = f"""{WITH_DRIFT},
cells AS (
    SELECT * FROM drifted_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))),
runs AS (SELECT DISTINCT delivered_at AS run_at FROM drifted_rows)
SELECT run_at, column_name, min(delivered_at) FILTER (cell IS NOT NULL) AS first_seen_at,
       count(cell) FILTER (delivered_at = run_at) > 0 AS in_delivery,
       count(cell) AS filled_rows, count(*) - count(cell) AS null_rows
FROM runs JOIN cells ON delivered_at <= run_at
GROUP BY ALL HAVING count(cell) > 0
"""

RESCUE_MISFIT_VALUES = f"""{WITH_DRIFT}
SELECT * EXCLUDE (misfits),
       nullif(to_json(map_from_entries(misfits))::VARCHAR, '{{}}') AS _rescued_data
FROM rescued
"""

STREAM_MIXED_SCHEMA_INGEST = f"""{WITH_DRIFT}
SELECT * EXCLUDE (misfits),
       nullif(array_to_string(list_transform(misfits, lambda pair: pair[1]), ','), '')
           AS rescued_columns
FROM rescued
UNION ALL SELECT *, NULL FROM order_rows
"""

# File paths are nondeterministic, so the expected result omits _source_file.
BRONZE_ORDERS_WITHOUT_PATHS = f"""{WITH_DROPS}
SELECT * RENAME (delivered_at AS _ingested_at) FROM order_rows
"""
