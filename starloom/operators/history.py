"""Type 2 slowly changing dimensions (SCD), which keep every version of a member."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from starloom.functions.names import quoted
from starloom.operators.changes import ACTION, INSERTED, KEPT, UPDATED
from starloom.operators.lookup import lookup_join
from starloom.operators.numbering import number_rows

VALID_FROM, VALID_TO = "valid_from", "valid_to"


@dataclass(frozen=True)
class Type2Dimension:
    """A dimension with one row per version of each natural key. `VALID_TO` is null if current."""

    natural_key: str
    surrogate_key: str

    def schema(self, source_schema: StructType) -> StructType:
        """Return the history table schema for the given source schema."""
        key_field = StructField(self.surrogate_key, LongType())
        return StructType(
            [key_field, *source_schema, StructField(VALID_TO, TimestampType())]
        )

    def merge(self, target: DataFrame, updates: DataFrame, max_key: int) -> DataFrame:
        """Merge one row per member, each with a `VALID_FROM`. Returns the history and `ACTION`.

        A row creates a version if its member is new, or if it is later than the current version and
        differs from it in a null-safe comparison. New surrogate keys start after ``max_key``.
        """
        key = self.natural_key
        attributes = struct(
            *[quoted(name) for name in updates.columns if name != VALID_FROM]
        )
        current = target.where(isnull(VALID_TO)).select(
            key, attributes.alias("_was"), col(VALID_FROM).alias("_since")
        )
        has_changed = (col(VALID_FROM) > col("_since")) & (attributes != col("_was"))
        changed = updates.join(current, key, "left").where(
            isnull("_since") | has_changed
        )
        changed = changed.drop("_was", "_since")
        new_rows = number_rows(
            changed, [VALID_FROM, key], self.surrogate_key, start=max_key + 1
        )
        is_superseded = isnull(VALID_TO) & isnotnull("_next")
        existing = target.join(
            new_rows.select(key, col(VALID_FROM).alias("_next")), key, "left"
        )
        existing = existing.withColumns(
            {
                VALID_TO: coalesce(VALID_TO, "_next"),
                ACTION: when(is_superseded, UPDATED).otherwise(KEPT),
            }
        )
        inserts = new_rows.withColumn(ACTION, lit(INSERTED))
        return existing.drop("_next").unionByName(inserts, allowMissingColumns=True)

    def resolve(self, facts: DataFrame, history: DataFrame, at: str) -> DataFrame:
        """Add the surrogate key of the version effective at each fact's ``at`` timestamp.

        Facts that predate all versions use the first version. The key is null if the member is
        unknown or the timestamp is null.
        """
        version = struct(VALID_FROM, self.surrogate_key)
        versions = history.groupBy(self.natural_key).agg(
            sort_array(collect_list(version)).alias("_versions")
        )
        num_started = size(F.filter("_versions", lambda v: v[VALID_FROM] <= col(at)))
        as_of_key = get("_versions", greatest(num_started - 1, lit(0)))[
            self.surrogate_key
        ]
        joined = lookup_join(facts, versions, [self.natural_key])
        joined = joined.withColumn(self.surrogate_key, when(isnotnull(at), as_of_key))
        return joined.drop("_versions")
