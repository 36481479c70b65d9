"""Audit how the file loads processed each delivery.

Running totals are computed after aggregation, so their windows cover one row per delivery.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    when,
)

from starloom.functions.names import quoted
from starloom.functions.times import instant
from starloom.operators.dimensions import CREATED, Type1Dimension
from starloom.operators.latest import get_latest_per_key
from starloom.operators.lookup import lookup_join
from starloom.operators.quality import MAX_UNRESOLVED_RATIO, passes_rules
from starloom.plans.entities import DELIVERED_AT, ORDER_RULES, Entity
from starloom.streaming.ingest import FIRST_SEEN, INGESTED_AT, get_landing_schema


def count_rows_per_run(bronze: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Count the bronze rows added by each ingest run, including empty runs, and a running total."""
    timestamps = array(*map(instant, run_times)).cast("array<timestamp>")
    zero_counts = bronze.sparkSession.range(1).select(explode(timestamps), lit(0))
    counts = bronze.groupBy(col(INGESTED_AT).alias("run_at")).count().union(zero_counts)
    per_run = counts.groupBy("run_at").agg(F.sum("count").alias("rows_added"))
    return per_run.withColumn("rows_total", _running_total("rows_added"))


def count_rows_and_duplicate_ids(ids: DataFrame) -> DataFrame:
    """Count rows and duplicate IDs from ``id`` and ``copies``, grouped by all other columns.

    IDs must be integers. Each bucket of 16 consecutive IDs is counted in one row to reduce shuffle.
    """
    group_columns = ids.drop("id", "copies").columns
    counters = [
        expr(f"sum(if(id & 15 = {n}, copies, 0)) AS _id_{n}") for n in range(16)
    ]
    buckets = ids.groupBy(*group_columns, shiftright("id", 4))
    bucket_counts = buckets.agg(F.sum("copies").alias("copies"), *counters)
    duplicate_count = expr(" + ".join(f"int(_id_{n} > 1)" for n in range(16)))
    return bucket_counts.groupBy(group_columns).agg(
        F.sum("copies").alias("row_count"),
        coalesce(F.sum(duplicate_count), lit(0)).alias("repeated_ids"),
    )


def column_coverage(bronze: DataFrame) -> DataFrame:
    """Report presence and running null and non-null counts per run and column seen so far."""
    fields = get_landing_schema(bronze.schema).fields
    per_run = bronze.groupBy(col(INGESTED_AT).alias("run_at")).agg(
        count("*").alias("rows"),
        *[
            count(quoted(field.name)).alias(f"filled_{i}")
            for i, field in enumerate(fields)
        ],
    )
    column_stats = [
        struct(
            lit(field.name),
            timestamp_micros(lit(field.metadata[FIRST_SEEN])),
            col(f"filled_{i}") > 0,
            _running_total(f"filled_{i}"),
            _running_total("rows") - _running_total(f"filled_{i}"),
        )
        for i, field in enumerate(fields)
    ]
    coverage = array(*column_stats).cast(
        """array<struct<column_name string, first_seen_at timestamp, in_delivery boolean,
                        filled_rows bigint, null_rows bigint>>"""
    )
    runs = per_run.select("run_at", coverage.alias("coverage"))
    return runs.select("run_at", inline("coverage")).where("first_seen_at <= run_at")


def unresolved_key_history(
    orders: DataFrame,
    deliveries: Mapping[Entity, DataFrame],
    max_ratio: float = MAX_UNRESOLVED_RATIO,
) -> DataFrame:
    """Evaluate the unresolved-key quality gate after each order delivery, over all rows so far.

    A row is unresolved from its own delivery until its dimension member arrives. Adding it at the
    first timestamp and subtracting it at the second gives the counts for all runs in one pass.
    """
    is_valid = passes_rules(ORDER_RULES)
    deltas = orders.groupBy(col(DELIVERED_AT).alias("run_at")).agg(
        count("*").alias("input_rows"), count_if(is_valid).alias("valid_rows")
    )
    unresolved_columns = [f"unresolved_{entity.plural}" for entity in deliveries]
    for measure, (entity, members) in zip(unresolved_columns, deliveries.items()):
        key_counts = orders.where(is_valid).groupBy(entity.key, DELIVERED_AT).count()
        with_arrivals = key_counts.join(
            entity.dimension.first_seen(members, DELIVERED_AT), entity.key, "left"
        )
        unresolved_deltas = with_arrivals.where(_is_early_arriving_fact()).selectExpr(
            f"stack(2, {DELIVERED_AT}, count, {CREATED}, -count) AS (run_at, {measure})"
        )
        deltas = deltas.unionByName(unresolved_deltas, allowMissingColumns=True)

    measures = ["input_rows", "valid_rows", *unresolved_columns]
    per_timestamp = (
        deltas.where("run_at IS NOT NULL")
        .groupBy("run_at")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in measures])
        .withColumn("has_orders", col("input_rows") > 0)
    )
    runs = per_timestamp.withColumns(
        {name: _running_total(name) for name in measures}
    ).where("has_orders")
    ratio = expr(
        f"({' + '.join(unresolved_columns)}) / ({len(unresolved_columns)} * input_rows)"
    )
    return runs.select(
        "run_at",
        *measures,
        ratio.alias("unresolved_ratio"),
        (ratio <= max_ratio).alias("passed"),
    )


def find_late_arriving_members(
    orders: DataFrame, dimension: Type1Dimension, deliveries: DataFrame
) -> DataFrame:
    """Find dimension members that arrived after a valid order referenced them, or never arrived."""
    key = dimension.natural_key
    arrivals = dimension.first_seen(deliveries, DELIVERED_AT)
    return (
        lookup_join(orders.where(passes_rules(ORDER_RULES)), arrivals, [key])
        .where(_is_early_arriving_fact())
        .groupBy(col(key).alias("member_id"))
        .agg(
            count("*").alias("early_rows"),
            count_distinct("order_id").alias("early_orders"),
            F.min(DELIVERED_AT).alias("first_needed_at"),
            F.min(CREATED).alias("arrived_at"),
        )
    )


def reconcile_layers(bronze: DataFrame, key: str, is_accepted: Column) -> DataFrame:
    """Count each delivery's rows as rejected, superseded by another version, or loaded to gold."""
    totals = bronze.groupBy(DELIVERED_AT).agg(
        count("*").alias("bronze_rows"), count_if(is_accepted).alias("accepted_rows")
    )
    latest_per_key = (
        bronze.where(is_accepted)
        .groupBy(key)
        .agg(F.max(DELIVERED_AT).alias(DELIVERED_AT))
    )
    gold_counts = latest_per_key.groupBy(DELIVERED_AT).agg(
        count("*").alias("gold_rows")
    )
    return (
        totals.join(gold_counts, DELIVERED_AT, "left")
        .fillna(0)
        .selectExpr(
            DELIVERED_AT,
            "bronze_rows",
            "bronze_rows - accepted_rows AS rejected_rows",
            "accepted_rows - gold_rows AS superseded_rows",
            "gold_rows",
        )
    )


def audit_dimension_loads(deliveries: DataFrame, key: str) -> DataFrame:
    """Count new, existing and absent members per delivery, with the range of new surrogate keys."""
    key_counts = deliveries.groupBy(key, col(DELIVERED_AT).alias("load_at")).count()
    first_load = F.min("load_at").over(Window.partitionBy(key))
    per_load = (
        key_counts.withColumn("is_new", isnotnull(key) & (col("load_at") == first_load))
        .groupBy("load_at")
        .agg(
            F.sum("count").alias("source_rows"),
            F.sum(when(isnull(key), col("count")).otherwise(0)).alias("null_key_rows"),
            count_if("is_new").alias("new_members"),
            count(key).alias("offered"),
        )
    )
    return per_load.withColumn(
        "members", _running_total("new_members", "load_at")
    ).selectExpr(
        "load_at",
        "source_rows",
        "null_key_rows",
        "new_members",
        "offered - new_members AS existing_members",
        "members - offered AS absent_members",
        "if(new_members > 0, members - new_members + 1, NULL) AS first_new_key",
        "if(new_members > 0, members, NULL) AS last_new_key",
    )


def find_attribute_changes(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the old and new value, as strings, of each attribute that a delivery changes."""
    attributes = [
        name for name in deliveries.columns if name not in (key, DELIVERED_AT)
    ]
    versions = get_latest_per_key(deliveries.where(isnotnull(key)), [key, DELIVERED_AT])
    previous = lag(struct(*map(quoted, attributes))).over(
        Window.partitionBy(key).orderBy(DELIVERED_AT)
    )
    value_pairs = [
        struct(
            lit(name).alias("attribute_name"),
            col("_previous")[name].cast("string").alias("old_value"),
            col(quoted(name)).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        versions.withColumn("_previous", previous)
        .where("_previous IS NOT NULL")
        .select(key, col(DELIVERED_AT).alias("changed_at"), inline(array(*value_pairs)))
        .where("old_value IS DISTINCT FROM new_value")
    )


def compare_surrogate_keys(
    dimension: Type1Dimension, before: DataFrame, after: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return each member's surrogate key before and after a reload, and its bronze row count."""
    key = dimension.natural_key
    surrogate_key = col(dimension.surrogate_key)
    return (
        before.select(key, surrogate_key.alias("old_key"))
        .join(after.select(key, surrogate_key.alias("new_key")), key, "right")
        .join(bronze.groupBy(key).agg(count("*").alias("bronze_rows")), key, "left")
        .withColumnRenamed(key, "member_id")
    )


def _is_early_arriving_fact() -> Column:
    return expr(f"{CREATED} IS NULL OR {CREATED} > {DELIVERED_AT}")


def _running_total(measure: str, time_column: str = "run_at") -> Column:
    return F.sum(measure).over(Window.orderBy(time_column))
