"""Range partitioning of a table's rows by key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    regexp_extract,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from starloom.functions.names import quoted
from starloom.scratch import ROW_CODEC, materialize

RANGE_COLUMN = "_range"
RANGE_WIDTH = 1 << 20
# Range IDs wrap around at this value, which bounds the number of partition directories.
_MAX_RANGES = 1 << 16


@dataclass(frozen=True)
class KeyRanges:
    """A partitioning into ranges of ``width`` consecutive values of the column ``key``.

    String keys are partitioned by their numeric suffix. Null keys and keys with no integer value
    share one extra range.
    """

    key: str
    width: int = RANGE_WIDTH

    def of(self, df: DataFrame) -> Column:
        """Return an expression for each row's range ID."""
        key = col(quoted(self.key))
        key_type = df.select(key).schema[0].dataType
        if isinstance(key_type, StringType):
            key = regexp_extract(key, r"\d{1,10}\z", 0).try_cast("bigint")
        elif not isinstance(key_type, IntegralType):
            return lit(-1)
        range_id = call_function(
            "div", key.cast("bigint"), lit(self.width).cast("bigint")
        )
        return coalesce(pmod(range_id, lit(_MAX_RANGES)), lit(-1))

    def stage(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, list[int]]:
        """Materialize ``df`` and collect its range IDs in the same pass.

        If ``condition`` is given, range IDs are collected only from the matching rows.
        """
        observation, range_id = Observation(), self.of(df)
        range_ids = collect_set(
            range_id if condition is None else when(condition, range_id)
        )
        staged_df = materialize(
            df.observe(observation, range_ids.alias("ranges")), ROW_CODEC
        )
        return staged_df, observation.get["ranges"]
