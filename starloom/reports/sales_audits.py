"""Audit how the sales loads processed each insert into the source table.

Running totals are computed after aggregation, so their windows cover one row per insert.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from starloom.functions.money import sum_money
from starloom.functions.times import instant
from starloom.operators.latest import get_latest_per_key, get_precedence_columns
from starloom.operators.lookup import lookup_join
from starloom.operators.shapes import union_by_name
from starloom.plans.sales_warehouse import SALES_RECENCY_COLUMNS, get_initial_watermark
from starloom.scratch import materialize

_KEY, _INSERT = "order_id", "inserted_at"


def find_merge_conflicts(source: DataFrame) -> DataFrame:
    """Find orders duplicated within an increment, which make a plain merge ambiguous."""
    row_counts = source.groupBy(source.columns).count()
    key_counts = row_counts.groupBy(_INSERT, _KEY).agg(
        F.sum("count").alias("source_rows"), count("*").alias("variants")
    )
    matches_target = F.min(_INSERT).over(Window.partitionBy(_KEY)) < col(_INSERT)
    return key_counts.withColumn("matches_target", matches_target).where(
        "source_rows > 1"
    )


def count_merge_outcomes(source: DataFrame) -> DataFrame:
    """Count the orders each increment's upsert inserts, updates, rewrites unchanged or skips."""
    deduplicated = get_latest_per_key(
        source, [_KEY, _INSERT], SALES_RECENCY_COLUMNS, copies=count("*")
    )
    values = struct(*source.drop(_KEY, _INSERT).columns)
    with_previous = deduplicated.select(
        _INSERT,
        "copies",
        values.alias("offered"),
        lag(values).over(Window.partitionBy(_KEY).orderBy(_INSERT)).alias("stored"),
    )
    # Struct comparison treats null fields as equal; it is null only when there is no stored row.
    per_increment = with_previous.groupBy(_INSERT).agg(
        F.sum("copies").alias("source_rows"),
        expr("count_if(stored IS NULL) AS rows_inserted"),
        expr("count_if(stored <> offered) AS rows_changed"),
        expr("count_if(stored = offered) AS rows_unchanged"),
    )
    total_rows = F.sum("rows_inserted").over(Window.orderBy(_INSERT))
    upserted_rows = expr("rows_inserted + rows_changed + rows_unchanged")
    return per_increment.withColumns(
        {"rows_untouched": total_rows - upserted_rows, "rows_total": total_rows}
    )


def find_missed_by_watermark(
    source: DataFrame, watermark_column: str = "order_date"
) -> DataFrame:
    """Find orders left missing or stale by a high-watermark load that runs after each insert."""
    preceding_window = Window.orderBy(_INSERT).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_per_insert = source.groupBy(_INSERT).agg(
        F.max(watermark_column).alias("newest")
    )
    watermark = greatest(
        F.max("newest").over(preceding_window), get_initial_watermark()
    )
    watermarks = max_per_insert.select(_INSERT, watermark.alias("mark"))

    version = struct(
        *get_precedence_columns(source.columns, [_KEY], SALES_RECENCY_COLUMNS)
    )
    extracted_version = when(col(watermark_column) > col("mark"), version)
    orders = (
        lookup_join(source, materialize(watermarks), [_INSERT])
        .groupBy(_KEY)
        .agg(F.max(version).alias("actual"), F.max(extracted_version).alias("loaded"))
    )
    is_stale = col("actual").dropFields(_INSERT) != col("loaded").dropFields(_INSERT)
    return orders.select(
        _KEY,
        when(isnull("loaded"), "missing").when(is_stale, "stale").alias("problem"),
        col("actual.order_date").alias("true_order_date"),
        col("actual.inserted_at").alias("true_inserted_at"),
        col("loaded.inserted_at").alias("loaded_inserted_at"),
    ).where("problem IS NOT NULL")


def compute_restatements(snapshots_by_run: Mapping[datetime, DataFrame]) -> DataFrame:
    """Return the monthly totals after each run and their change from the previous snapshot."""
    tagged_dfs, previous = [], None
    for run_at, snapshot in sorted(snapshots_by_run.items()):
        run_column = instant(run_at).alias("run_at")
        tagged_dfs.append(snapshot.select(run_column, lit(True).alias("after"), "*"))
        if previous is not None:
            tagged_dfs.append(
                previous.select(run_column, lit(False).alias("after"), "*")
            )
        previous = snapshot
    return (
        union_by_name(tagged_dfs)
        .groupBy("run_at", "order_month")
        .agg(
            expr("sum(if(after, order_count, 0)) AS order_count"),
            sum_money(expr("if(after, revenue, 0)")).alias("revenue"),
            expr("sum(if(after, order_count, -order_count)) AS order_change"),
            sum_money(expr("if(after, revenue, -revenue)")).alias("revenue_change"),
        )
    )
