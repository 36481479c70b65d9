"""Data profiling with fixed-size sketches. Only per-task summaries are shuffled, not input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.functions.names import quoted

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Each group's per-task sketches are merged into this many buckets before the final merge.
_SKETCH_MERGE_BUCKETS = 256
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Count rows, nulls and approximate distinct values of all other columns by ``group_column``.

    Output rows with a null ``group_column`` describe the whole table. They are computed by merging
    the per-group sketches, so the table is scanned once.
    """
    columns = [name for name in df.columns if name != group_column]

    def build_column_stats(name: str) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings, which it would ignore.
        hashed = when(isnotnull(quoted(name)), xxhash64(quoted(name)))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(quoted(name))).alias("null_count"),
            hll_sketch_agg(hashed, _SKETCH_PRECISION).alias("sketch"),
        )

    sketches = array(*map(build_column_stats, columns)).alias("sketches")
    bucketed = df.withColumn("_lane", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
    per_group = bucketed.groupBy(group_column, "_lane").agg(sketches).drop("_lane")
    # Add empty sketches so that an empty table still gets a whole-table profile.
    empty_sketches = df.limit(0).agg(lit(None).alias(group_column), sketches)
    return (
        per_group.withColumn(
            group_column, explode(array_distinct(array(group_column, lit(None))))
        )
        .union(empty_sketches)
        .select(group_column, inline("sketches"))
        .groupBy(group_column, "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_percentiles(
    df: DataFrame, group_column: str, value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and the approximate percentile per group and ``pct``."""
    fractions = [percent / 100 for percent in percents]
    estimates = percentile_approx(value_column, fractions, _PERCENTILE_ACCURACY).alias(
        value_column
    )
    per_group = df.groupBy(group_column).agg(count("*").alias("row_count"), estimates)
    pairs = inline(arrays_zip(lit(list(percents)).alias("pct"), value_column))
    return per_group.select(group_column, "row_count", pairs).select(
        group_column, "pct", "row_count", value_column
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values that occur in at least a ``min_support`` fraction of the rows.

    ``columns`` must share a type. A Misra-Gries sketch yields at most 2 / ``min_support``
    candidates per column, with no false negatives. A second pass counts only those candidates.
    """
    candidates = df.stat.freqItems(list(columns), min_support / 2).first()
    candidates_df = df.withColumns(
        {
            name: when(col(name).isin(values), col(name))
            for name, values in zip(columns, candidates)
        }
    )
    return (
        candidates_df.unpivot([], list(columns), "column_name", "key_value")
        .where("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .where(col("row_count") / df.agg(count("*")).scalar() >= min_support)
    )
