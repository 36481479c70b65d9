"""Assign consecutive row numbers in a given order without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row to a single task. Instead, rows are
range-partitioned, each partition is numbered by its own task, and the numbers are offset by the
total size of the preceding partitions. Range bounds come from sampling, so the partitions are
materialized before they are counted.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.functions.positions import get_partition_id, get_partition_offset
from starloom.scratch import materialize

_ROW_ID = "_row_id"


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 1,
    compression: str | None = None,
) -> DataFrame:
    """Add ``output_col``, a gapless BIGINT sequence from ``start`` in the given order."""
    sorted_df = _materialize_sorted_partitions(df, order_by, compression)
    row_index = _compute_partition_offsets(
        sorted_df, count("*")
    ) + get_partition_offset(col(_ROW_ID))
    return sorted_df.withColumn(output_col, row_index + start).drop(_ROW_ID)


def number_runs(
    runs: DataFrame, order_by: Sequence[Column | str], output_col: str, *, length: str
) -> DataFrame:
    """Add the starting row number of each run of ``length`` rows: lengths 3, 1, 2 give 1, 4, 5."""
    sorted_df = _materialize_sorted_partitions(runs, order_by)
    window = Window.partitionBy(get_partition_id(col(_ROW_ID))).orderBy(_ROW_ID)
    run_end = _compute_partition_offsets(sorted_df, F.sum(length)) + F.sum(length).over(
        window
    )
    return sorted_df.withColumn(output_col, run_end - col(length) + 1).drop(_ROW_ID)


def sparse_keys(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a unique positive BIGINT with gaps, without sorting or shuffling.

    The result is materialized so that every later read sees the same keys.
    """
    return materialize(df.withColumn(output_col, monotonically_increasing_id() + 1))


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str], compression: str | None = None
) -> DataFrame:
    # Use the input partition id as the last range key so that large groups of ties are split too.
    sorted_df = (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*order_by, "_input")
        .sortWithinPartitions(*order_by)
        .drop("_input")
    )
    return materialize(
        sorted_df.withColumn(_ROW_ID, monotonically_increasing_id()), compression
    )


def _compute_partition_offsets(sorted_df: DataFrame, size_agg: Column) -> Column:
    """Return, for each row, the total of ``size_agg`` over all preceding partitions.

    Collects one row per partition to the driver.
    """
    if len(sorted_df.inputFiles()) <= 1:
        return lit(0)
    partition_id = get_partition_id(col(_ROW_ID))
    sizes = dict(sorted_df.groupBy(partition_id).agg(size_agg).collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
