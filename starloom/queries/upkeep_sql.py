"""DuckDB SQL for the expected results of the warehouse maintenance queries."""

from starloom.queries.common_sql import (
    LATEST_CUSTOMER,
    LATEST_ORDER,
    VALID_ORDER,
    WITH_DROPS,
    parse_timestamp_sql,
    latest_first_order,
)
from starloom.queries.ingestion_sql import WITH_DRIFT


def _runs_and_gate_ctes(orders_table: str) -> str:
    """Build CTEs mapping each run to the latest run so far whose orders passed the quality gate."""
    return f"""
runs AS (
    SELECT delivered_at AS run_at FROM member_rows UNION SELECT delivered_at FROM {orders_table}),
looked_up AS (
    SELECT o.*, DimCustomerKey AS customer_key, c.create_date AS customer_since,
           DimProductsKey AS product_key, p.create_date AS product_since
    FROM (SELECT * FROM {orders_table} WHERE {VALID_ORDER}) o
    LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (product_id)),
gated AS (
    SELECT run_at, max(run_at) FILTER (passed) OVER (ORDER BY run_at) AS loaded_at
    FROM (SELECT run_at,
                 10 * (SELECT 2 * count(*) - count(*) FILTER (customer_since <= run_at)
                                           - count(*) FILTER (product_since <= run_at)
                       FROM looked_up WHERE delivered_at <= run_at)
                 <= (SELECT count(*) FROM {orders_table} WHERE delivered_at <= run_at) AS passed
          FROM runs))"""


DRIFTED_WAREHOUSE_LOAD = f"""{WITH_DRIFT},
bronze AS (
    SELECT * EXCLUDE (sent), sent.sales_channel, sent.coupon_code, sent.gift_note,
           list_count([sent.order_id, sent.customer_id, sent.product_id, sent.quantity,
                       sent.total_amount])
           > list_count([order_id, customer_id, product_id, quantity, total_amount]) AS has_misfit
    FROM typed
    UNION ALL SELECT *, NULL, NULL, NULL, false FROM order_rows),
{_runs_and_gate_ctes("bronze")},
fact AS (
    SELECT * FROM looked_up, (SELECT max(loaded_at) AS loaded_at FROM gated)
    WHERE delivered_at <= loaded_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER},
                               {latest_first_order("sales_channel", "coupon_code", "gift_note")}) = 1)
SELECT order_id, {parse_timestamp_sql("order_date")} AS order_date, quantity, total_amount,
       if(customer_since <= loaded_at, customer_key, NULL) AS DimCustomerKey,
       if(product_since <= loaded_at, product_key, NULL) AS DimProductsKey,
       sales_channel, coupon_code, gift_note, rescued_rows
FROM fact
JOIN (SELECT order_id, count(*) FILTER (has_misfit) AS rescued_rows FROM bronze GROUP BY ALL)
    USING (order_id)
"""

WAREHOUSE_TABLES_BY_NAME = f"""{WITH_DROPS},
{_runs_and_gate_ctes("order_rows")},
steps AS (
    SELECT *, unnest(['customers', 'product', 'orders']) AS entity
    FROM (SELECT * FROM gated UNION ALL SELECT NULL, NULL)),
landed AS (
    SELECT *, true AS is_valid FROM entity_rows WHERE entity <> 'orders'
    UNION ALL SELECT 'orders', order_id, delivered_at, {VALID_ORDER} FROM order_rows),
per_id AS (
    SELECT run_at, s.entity, id, count(delivered_at) AS copies,
           min(delivered_at) FILTER (is_valid) <= if(s.entity = 'orders', loaded_at, run_at)
               AS in_gold
    FROM steps s
    LEFT JOIN landed r ON s.entity = r.entity AND (delivered_at > run_at) IS NOT TRUE
    GROUP BY run_at, loaded_at, s.entity, id)
SELECT run_at, unnest(['bronze', 'silver']) AS layer, entity, sum(copies)::BIGINT AS row_count,
       count(id) FILTER (copies > 1) AS repeated_ids
FROM per_id GROUP BY run_at, entity
UNION ALL
SELECT run_at, 'gold', entity, if(run_at IS NULL, NULL, count(id) FILTER (in_gold)),
       if(run_at IS NULL, NULL, 0)
FROM per_id GROUP BY run_at, entity
"""

ORDER_DELIVERY_WITHDRAWAL = f"""{WITH_DROPS},
withdrawn AS (SELECT DISTINCT delivered_at FROM order_rows ORDER BY 1 DESC LIMIT 1 OFFSET 1),
remaining AS (
    SELECT * FROM keyed_orders ANTI JOIN withdrawn USING (delivered_at)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_ORDER}) = 1)
SELECT order_id, r.ordered_at AS order_date, r.quantity, r.total_amount,
       customer_key AS DimCustomerKey, product_key AS DimProductsKey, r.delivered_at,
       CASE WHEN c.delivered_at NOT IN (SELECT * FROM withdrawn) THEN 'kept'
            WHEN r.delivered_at IS NOT NULL THEN 'reverted' ELSE 'removed' END AS withdrawal_action
FROM current_orders c LEFT JOIN remaining r USING (order_id)
"""

CUSTOMER_HISTORY_LOAD = f"""{WITH_DROPS},
offered AS (
    SELECT * EXCLUDE (domains, full_name) RENAME (delivered_at AS valid_from),
           [first_name, last_name, email, city, segment, region_id::VARCHAR] AS attributes
    FROM customer_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at
                               ORDER BY {LATEST_CUSTOMER}) = 1),
versions AS (
    SELECT row_number() OVER (ORDER BY valid_from, customer_id) AS CustomerVersionKey,
           * EXCLUDE (attributes), lead(valid_from) OVER in_time AS valid_to,
           row_number() OVER in_time = 1 AS is_first
    FROM (SELECT * FROM offered
          QUALIFY attributes IS DISTINCT FROM
                  lag(attributes) OVER (PARTITION BY customer_id ORDER BY valid_from))
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT v.* EXCLUDE (is_first), count(order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM versions v
LEFT JOIN current_orders o ON o.customer_id = v.customer_id AND ordered_at IS NOT NULL
    AND (is_first OR valid_from <= ordered_at) AND (ordered_at >= valid_to) IS NOT TRUE
GROUP BY ALL
"""
