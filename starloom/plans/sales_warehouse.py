"""Sales pipeline: extract by date watermark, upsert into silver, rebuild the gold star schema."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
    upper,
)

from starloom.functions.times import EPOCH, instant, resolve_load_time
from starloom.operators.latest import prune_columns_for_dedup, get_latest_per_key
from starloom.plans.sales_star import rebuild_sales_star
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark, Version
from starloom.sources.warehouse import Warehouse

# The initial load extracts rows dated after this day.
INITIAL_WATERMARK = date(1000, 1, 1)

# Columns that determine the latest version of an order, highest precedence first.
SALES_RECENCY_COLUMNS = ("inserted_at", "order_date", "last_updated")


def load_sales_warehouse(
    source_df: DataFrame,
    warehouse: Warehouse,
    *,
    mark_column: str = "order_date",
    backfill: bool = False,
    now: datetime | None = None,
) -> None:
    """Run the sales pipeline end to end. Safe to rerun after a failure at any step.

    With ``backfill``, silver is also reconciled against the full source; see `backfill_sales`.
    """
    silver = warehouse.silver("sales")
    now = resolve_load_time(now)
    load_sales_increment(source_df, warehouse, mark_column=mark_column, now=now)
    if backfill:
        backfill_sales(source_df, silver, now=now)
    rebuild_sales_star(silver, warehouse)


def load_sales_increment(
    source_df: DataFrame,
    warehouse: Warehouse,
    *,
    mark_column: str = "order_date",
    now: datetime | None = None,
) -> None:
    """Overwrite bronze with source rows after the silver watermark, then upsert them into silver.

    The watermark is committed atomically with the rows it covers, so it never gets ahead of the
    data. An empty extract leaves it unchanged.
    """
    bronze = warehouse.bronze("sales")
    silver = warehouse.silver("sales")
    bronze.overwrite(filter_after_watermark(source_df, silver, mark_column))
    extract_df = bronze.read()
    upsert_sales(
        silver, extract_df, now=now, mark=compute_watermark(extract_df, mark_column)
    )


def backfill_sales(
    source_df: DataFrame, silver: VersionedTable, *, now: datetime | None = None
) -> Version:
    """Upsert orders that are missing or stale in silver, regardless of their dates.

    This picks up the late-arriving, backdated and undated rows that a date watermark misses.
    Other orders (including their ``processed_date``) and the watermark are left unchanged.
    """
    latest_df = get_latest_sales(source_df)
    values_df = latest_df.drop("inserted_at")
    stored_df = silver.read_or_empty(values_df.schema).select(
        "order_id", struct("*").alias("_stored")
    )
    is_current = struct(*values_df.columns).eqNullSafe(col("_stored"))
    backfill_df = (
        latest_df.join(stored_df, "order_id", "left").where(~is_current).drop("_stored")
    )
    return upsert_sales(silver, backfill_df, now=now)


def extract_to_bronze(
    source_df: DataFrame,
    bronze: VersionedTable,
    *,
    mark_column: str = "order_date",
    now: datetime | None = None,
) -> Version:
    """Run the extract as a standalone job that stores its watermark on the bronze table.

    Each row gets the run timestamp as ``run_at`` and the starting watermark as ``load_mark``.
    """
    extract_df = filter_after_watermark(source_df, bronze, mark_column).withColumns(
        {
            "run_at": instant(resolve_load_time(now)),
            "load_mark": get_stored_watermark(bronze, mark_column),
        }
    )
    return bronze.overwrite(extract_df, mark=compute_watermark(extract_df, mark_column))


def upsert_sales(
    silver: VersionedTable,
    increment_df: DataFrame,
    *,
    now: datetime | None = None,
    mark: Watermark | None = None,
) -> Version:
    """Enrich an increment and upsert the latest row per order, creating silver if needed."""
    enriched_df = with_upper_name(increment_df).withColumn(
        "processed_date", instant(resolve_load_time(now))
    )
    return silver.upsert(
        enriched_df, ["order_id"], latest_by=sales_recency(enriched_df), mark=mark
    )


def get_stored_watermark(table: VersionedTable, column: str) -> Column:
    """Return the maximum ``column`` date loaded into the table as a literal, or null if unset."""
    return date_from_unix_date(lit(table.current().marks.get(column)).cast("int"))


def filter_after_watermark(
    source_df: DataFrame, table: VersionedTable, column: str
) -> DataFrame:
    """Return rows strictly after the table's watermark. The filter is pushed down to the scan."""
    if source_df.select(column).dtypes[0][1] != "date":
        raise TypeError(f"The mark column {column} must be a date")
    return source_df.where(
        col(column)
        > coalesce(get_stored_watermark(table, column), get_initial_watermark())
    )


def get_initial_watermark() -> Column:
    """Return `INITIAL_WATERMARK` as a literal, via epoch days to avoid the JVM's Julian calendar."""
    return date_from_unix_date(lit((INITIAL_WATERMARK - EPOCH.date()).days))


def compute_watermark(df: DataFrame, column: str) -> Watermark | None:
    """Return the maximum date in ``column`` as a watermark, or None if there are no dates."""
    max_epoch_day = df.agg(unix_date(F.max(column))).first()[0]
    return None if max_epoch_day is None else Watermark(column, max_epoch_day)


def with_upper_name(sales_df: DataFrame) -> DataFrame:
    """Add the uppercased customer name, using full Unicode case mapping (ß becomes SS)."""
    return sales_df.withColumn("upper_name", upper("customer_name"))


def sales_recency(sales_df: DataFrame) -> list[str]:
    """Return the `SALES_RECENCY_COLUMNS` present in ``sales_df``."""
    return [name for name in SALES_RECENCY_COLUMNS if name in sales_df.columns]


def get_latest_sales(source_df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the latest row per order. If ``required_columns`` are given, others may be pruned."""
    keys = ["order_id"]
    order_by = sales_recency(source_df)
    return get_latest_per_key(
        prune_columns_for_dedup(source_df, keys, order_by, required_columns),
        keys,
        order_by,
    )
