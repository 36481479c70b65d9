"""Incrementally load warehouse tables from streams.

The results do not depend on batch boundaries or batch order. No event-time watermarks are used,
so late data is never dropped. Each job keeps its state in the table it writes rather than in a
state store that would grow without bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.operators.latest import filter_new_rows
from starloom.operators.quality import (
    QualityReport,
    get_invalid_rows,
    passes_rules,
    build_quality_metrics,
)
from starloom.plans.entities import (
    DELIVERED_AT,
    ORDER_RULES,
    Entity,
    get_recency_columns,
    clean_orders,
)
from starloom.plans.order_star import (
    DimensionMembers,
    upsert_fact_if_newer,
    check_order_quality,
    load_dimension,
)
from starloom.plans.sales_warehouse import sales_recency, with_upper_name
from starloom.plans.summaries import refresh_daily_revenue, sum_by_group
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark
from starloom.streaming.batches import drain


def route_orders(
    orders_df: DataFrame, silver: VersionedTable, quarantine: VersionedTable
) -> None:
    """Clean and append valid orders to silver, and quarantine invalid orders unchanged."""

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        quarantine.append(get_invalid_rows(batch_df, ORDER_RULES), mark=mark)
        silver.append(
            clean_orders(batch_df.where(passes_rules(ORDER_RULES))), mark=mark
        )

    drain(orders_df, "route_orders", silver, load_batch)


def append_deduplicated(
    stream_df: DataFrame, table: VersionedTable, key: str = "order_id"
) -> None:
    """Append each distinct record once, no matter how late a duplicate arrives.

    Each batch is compared only with the existing records in the same ``key`` ranges.
    """

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        table.append(
            filter_new_rows(*table.beside(batch_df.distinct(), key)), key=key, mark=mark
        )

    drain(stream_df, "first_seen", table, load_batch)


def upsert_dimension_stream(
    stream_df: DataFrame, entity: Entity, table: VersionedTable
) -> None:
    """Merge each batch into an SCD Type 1 dimension, using row arrival times as audit dates."""

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        arrival_time = col(*get_recency_columns(batch_df))
        load_dimension(
            table, entity.dimension, entity.clean(batch_df), arrival_time, mark=mark
        )

    drain(stream_df, "dimension", table, load_batch)


def upsert_fact_stream(
    orders_df: DataFrame, fact: VersionedTable, members: DimensionMembers
) -> dict[int, QualityReport]:
    """Upsert valid orders into the fact table and return quality reports keyed by batch ID.

    Unknown dimension members produce null keys and do not fail the load.
    """
    quality_reports = {}

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        quality_reports[mark.position] = check_order_quality(batch_df, members)
        upsert_fact_if_newer(fact, clean_orders(batch_df), members, mark)

    drain(orders_df, "fact", fact, load_batch)
    return quality_reports


def upsert_sales_stream(sales_df: DataFrame, silver: VersionedTable) -> None:
    """Upsert the latest version of each order into silver, handling late and backdated rows."""

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        df = with_upper_name(batch_df)
        silver.upsert(
            df, ["order_id"], latest_by=sales_recency(df), only_newer=True, mark=mark
        )

    drain(sales_df, "sales", silver, load_batch)


def maintain_daily_revenue(
    orders_df: DataFrame, latest_orders: VersionedTable, daily_revenue: VersionedTable
) -> None:
    """Maintain daily revenue totals. A correction replaces the earlier row in ``latest_orders``."""

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        valid_df = clean_orders(batch_df.where(passes_rules(ORDER_RULES)))
        latest_by = get_recency_columns(valid_df)
        latest_orders.upsert(
            valid_df, ["order_id"], latest_by=latest_by, only_newer=True, mark=mark
        )
        refresh_daily_revenue(daily_revenue, latest_orders)

    drain(orders_df, "daily_revenue", latest_orders, load_batch)


def monitor_quality(orders_df: DataFrame, metrics_table: VersionedTable) -> None:
    """Add each batch's order quality metrics to the running totals, with one row per delivery."""

    def load_batch(batch_df: DataFrame, mark: Watermark) -> None:
        metrics_df = batch_df.groupBy(DELIVERED_AT).agg(
            *build_quality_metrics(ORDER_RULES)
        )
        combined_df = metrics_df.unionByName(
            metrics_table.read_or_empty(metrics_df.schema)
        )
        metrics_table.overwrite(sum_by_group(combined_df, [DELIVERED_AT]), mark=mark)

    drain(orders_df, "quality", metrics_table, load_batch)
