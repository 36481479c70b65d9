"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle.

A Misra-Gries summary (in the mergeable form of Agarwal et al., "Mergeable Summaries", 2012) finds
candidate heavy-hitter digests. A second pass counts them exactly and picks the id to keep for
each. The heavy hitters are broadcast, so their duplicates are resolved map-side. All other
digests are rare enough for a regular shuffle. Every step runs in the JVM.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
is treated as empty. In each duplicate group, the row with the smallest id is kept. Null ids sort
last, and if several rows share the smallest id, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nth_value,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    struct,
)

from starloom.functions.names import quoted
from starloom.llm.tasks import stage, text_or_empty
from starloom.session import get_shuffle_partitions

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# One summary is built per block of 2 ** 20 consecutive rows in a partition.
_BLOCK_BITS = 20


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of ``text`` after collapsing each run of whitespace to one space."""
    return sha2(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``counters`` is the summary size, which also caps the number of broadcast rows. The default is
    large enough that no shuffled digest exceeds a quarter of the average rows per task.
    """
    digests = stage(_compute_digests(docs, id_column, text_column))
    joined = digests.join(
        broadcast(_find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    known_duplicates = joined.where(_is_known_duplicate()).withColumn(
        "kept", lit(False)
    )

    window = _digest_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = joined.where(~_is_known_duplicate()).withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": coalesce("group_size", count("*").over(window)),
            "kept": row_number().over(_digest_window()) == 1,
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return known_duplicates.unionByName(remaining).select(columns)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Deduplicate ``docs`` without shuffling heavy-hitter duplicates. Kept rows are unchanged."""
    hot_keys = _find_heavy_hitters(
        stage(_compute_digests(docs, id_column, text_column)), counters
    )
    hashed_docs = _compute_digests(
        docs, id_column, text_column, struct("*").alias("row")
    )
    return (
        hashed_docs.join(broadcast(hot_keys), "text_sha256", "left")
        .where(~_is_known_duplicate())
        .withColumn("place", row_number().over(_digest_window()))
        .where("place = 1")
        .select("row.*")
    )


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return up to ``counters`` values of ``column``, each with a ``lower_bound`` on its count.

    The result includes every value found in more than ``1 / (counters + 1)`` of the rows. Each
    block subtracts its largest evicted count from all its counters, which applies the algorithm's
    decrement steps in bulk. Summaries are merged by summing the counters and keeping the largest.
    """
    block = shiftright(monotonically_increasing_id(), _BLOCK_BITS).alias("block")
    grouped = df.select(block, col(quoted(column)).alias("value")).groupBy(
        "block", "value"
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(nth_value("count", counters + 1).over(block_window), lit(0))
    summaries = grouped.count().select(
        "value", (col("count") - decrement).alias("counter")
    )
    merged = (
        summaries.where("counter > 0")
        .groupBy("value")
        .agg(F.sum("counter").alias("total"))
    )
    return (
        merged.orderBy(desc("total"), "value")
        .limit(counters)
        .toDF(column, "lower_bound")
    )


def _compute_digests(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    digest = text_digest(text_or_empty(text_column)).alias("text_sha256")
    return docs.select(col(quoted(id_column)).alias("doc_id"), digest, *extra_columns)


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the ``keep_id`` and exact ``group_size`` of each verified heavy-hitter digest."""
    counters = counters or max(1024, 4 * get_shuffle_partitions(digests.sparkSession))
    candidates = misra_gries(digests, "text_sha256", counters)
    verified = (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return stage(
        verified.where(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def _is_known_duplicate() -> Column:
    return isnotnull("group_size") & ~col("doc_id").eqNullSafe(col("keep_id"))


def _digest_window():
    return Window.partitionBy("text_sha256").orderBy(asc_nulls_last("doc_id"))
