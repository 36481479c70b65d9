"""Bloom-filter rows to rule out those that cannot match a set of keys, without shuffling them."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from starloom.functions.names import quoted
from starloom.scratch import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
WORDS = 1 << 20

_WORD = "_screen_word"
_BITS = "_screen_bits"
_IS_CAUGHT = "_is_caught"


@dataclass(frozen=True)
class KeyScreen:
    """A broadcast, single-hash Bloom filter over a set of values of the column ``key``.

    It matches every row whose key is in the set, including null, with a false positive rate of
    about 1.5% per million values. Rows with equal keys always get the same result. The filter
    therefore only selects which rows need an exact join or aggregation, and never affects the
    output.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyScreen":
        """Build a filter from all keys in ``df``."""
        word_index, bit_mask = _get_word_and_mask(df, key)
        return cls(
            key, df.groupBy(word_index.alias(_WORD)).agg(bit_or(bit_mask).alias(_BITS))
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> "KeyScreen":
        """Build a filter from the duplicate keys in ``df``. Only the keys are shuffled."""
        key_counts_df = df.groupBy(quoted(key)).agg(count("*").alias("_copies"))
        return cls.of(key_counts_df.where("_copies > 1"), key)

    def staged(self) -> "KeyScreen":
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, words=materialize(self.words))

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row matches the filter."""
        word_index, bit_mask = _get_word_and_mask(df, self.key)
        joined_df = df.join(broadcast(self.words), word_index == col(_WORD), "left")
        is_candidate = coalesce(_BITS, lit(0)).bitwiseAND(bit_mask) != 0
        return joined_df.withColumn(output_col, is_candidate).drop(_WORD, _BITS)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate matches and the remaining rows. ``df`` must be deterministic."""
        flagged_df = self.flag(df, _IS_CAUGHT)
        is_candidate = col(_IS_CAUGHT)
        return flagged_df.where(is_candidate).drop(_IS_CAUGHT), flagged_df.where(
            ~is_candidate
        ).drop(_IS_CAUGHT)


def _get_word_and_mask(df: DataFrame, key: str) -> tuple[Column, Column]:
    """Return each key's word index in the bitmap and its bit mask within that word."""
    value = col(quoted(key))
    key_type = df.select(value).schema[0].dataType
    if isinstance(key_type, IntegralType):
        value = value.cast("bigint")
    elif key_type != StringType():
        # Equal values of other types, such as collated strings, may have different hashes.
        value = isnull(value)
    key_hash = xxhash64(value)
    one = lit(1).cast("bigint")
    bit_mask = call_function(
        "shiftleft", one, shiftrightunsigned(key_hash, 58).cast("int")
    )
    return key_hash.bitwiseAND(WORDS - 1), bit_mask
