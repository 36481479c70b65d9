"""Many-to-one joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.functions.names import quoted
from starloom.session import get_shuffle_partitions

# Sampling only affects how rows are distributed across tasks, never the join result.
SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLED_ROWS = 5
# Salt buckets are sized so that this many add up to the average row count per task.
SALT_BUCKETS_PER_TASK = 4
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The result has the columns of
    ``df`` followed by the non-key columns of ``lookup_df``.

    Spark broadcasts a lookup table within the session's broadcast threshold. Larger tables use a
    shuffle join, with each hot key (including null) salted in proportion to its frequency, so the
    lookup table grows by only a few rows per task in total. If ``df`` is derived from ``origin`` by
    joins that should not run twice, pass ``origin`` to sample it for hot keys instead.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_keys = list(on)
    if not is_broadcastable(lookup_df):
        key_hash = _hash_join_key(df, lookup_df, join_keys)
        if salt_counts := _estimate_salt_counts(
            df if origin is None else origin, key_hash
        ):
            df, lookup_df = _add_salt(df, lookup_df, key_hash, salt_counts)
            join_keys.append(_SALT)

    aliases = {key: f"_table_key_{position}" for position, key in enumerate(join_keys)}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(_SALT, *aliases.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the ``explain("cost")`` size estimate is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def _hash_join_key(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Hash the join key after casting to common types, so both sides produce the same hash."""
    names = [quoted(key) for key in join_keys]
    schema = df.select(names).union(lookup_df.select(names)).schema
    return xxhash64(
        *[col(name).cast(field.dataType) for name, field in zip(names, schema)]
    )


def _estimate_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the salt bucket count, a power of two, for each key that needs more than one."""
    sample = df.select(key_hash.alias("fingerprint")).sample(SAMPLE_FRACTION, seed=0)
    frequencies = (
        sample.rollup("fingerprint").count().where(col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = dict(frequencies.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    bucket_size = counts.pop(None, 0) / (
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    return {
        key: 2 ** math.ceil(math.log2(n / bucket_size))
        for key, n in counts.items()
        if n > bucket_size
    }


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    key_hash: Column,
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Salt ``df`` by input partition and replicate lookup rows for each salt value.

    Unlike a random salt, the partition id is stable across task retries.
    """
    num_buckets = lit(1)
    for salt_count in set(salt_counts.values()):
        hot_keys = [key for key in salt_counts if salt_counts[key] == salt_count]
        num_buckets = when(key_hash.isin(hot_keys), salt_count).otherwise(num_buckets)
    return (
        df.withColumn(_SALT, spark_partition_id() % num_buckets),
        lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1))),
    )
