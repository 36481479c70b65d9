"""Build dimensions with surrogate keys and look up those keys for fact tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping,
    isnotnull,
    least,
    row_number,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from starloom.operators.changes import upsert_rows
from starloom.operators.latest import get_latest_per_key
from starloom.operators.lookup import is_broadcastable, lookup_join
from starloom.operators.numbering import number_rows
from starloom.operators.screen import KeyScreen
from starloom.scratch import ROW_CODEC, materialize

CREATED, UPDATED = "create_date", "update_date"


def get_max_surrogate_key(members: DataFrame, key: str) -> int:
    """Return the highest assigned surrogate key, or 0 if the dimension is empty."""
    max_row = members.select(key).orderBy(desc(key)).first()
    return max_row[0] if max_row else 0


@dataclass(frozen=True)
class Type1Dimension:
    """An SCD Type 1 dimension: one row per natural key, updated under a stable surrogate key."""

    natural_key: str
    surrogate_key: str

    def schema(self, source_schema: StructType) -> StructType:
        """Return the dimension schema for the given source schema."""
        date_fields = [
            StructField(name, TimestampType()) for name in (CREATED, UPDATED)
        ]
        return StructType(
            [StructField(self.surrogate_key, LongType()), *source_schema, *date_fields]
        )

    def offered(
        self, source: DataFrame, latest_by: Sequence[str], seen_at: Column
    ) -> DataFrame:
        """Return each member's latest row in ``source``, with first-seen and last-seen timestamps.

        Rows with a null natural key are dropped because later loads could never match them.
        """
        members = source.where(isnotnull(self.natural_key))
        date_aggs = {CREATED: F.min(seen_at), UPDATED: F.max(seen_at)}
        duplicates, unique_rows = KeyScreen.of_repeats(members, self.natural_key).split(
            members
        )
        latest = get_latest_per_key(
            duplicates, [self.natural_key], latest_by, **date_aggs
        )
        return latest.union(unique_rows.withColumns(dict.fromkeys(date_aggs, seen_at)))

    def first_seen(self, source: DataFrame, seen_at: Column | str) -> DataFrame:
        """Return each natural key in ``source`` with its first-seen timestamp."""
        members = source.where(isnotnull(self.natural_key))
        return members.groupBy(self.natural_key).agg(F.min(seen_at).alias(CREATED))

    def new_keys(
        self, updates: DataFrame, target: DataFrame | None = None, max_key: int = 0
    ) -> DataFrame:
        """Assign surrogate keys after ``max_key`` to members in ``updates`` but not in ``target``.

        Keys are assigned by first-seen time and then natural key, so a full backfill produces the
        same keys as incremental loads. Only the key columns go through the sort.
        """
        order_by = [CREATED, self.natural_key]
        members = updates.select(order_by)
        if target is not None:
            members = members.join(target, self.natural_key, "left_anti")
        return number_rows(
            members, order_by, self.surrogate_key, start=max_key + 1
        ).drop(CREATED)

    def preview(self, updates: DataFrame, limit: int) -> DataFrame:
        """Return the first ``limit`` members built from ``updates``, numbering only those rows."""
        order_by = [CREATED, self.natural_key]
        key = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return (
            updates.orderBy(order_by).limit(limit).withColumn(self.surrogate_key, key)
        )

    def merge(
        self,
        target: DataFrame,
        updates: DataFrame,
        new_keys: DataFrame,
        latest_by: Sequence[str],
    ) -> DataFrame:
        """Upsert ``updates`` (from `offered`). An older version never overwrites a newer one."""
        return upsert_rows(
            target,
            updates.join(new_keys, self.natural_key, "left"),
            [self.natural_key],
            newer_by=latest_by,
            rules={self.surrogate_key: coalesce, CREATED: least, UPDATED: greatest},
        )

    def resolve(
        self,
        facts: DataFrame,
        members: DataFrame,
        *,
        as_of: str | None = None,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Add the surrogate key to ``facts`` with `lookup_join`. Unmatched rows get a null key.

        ``as_of`` names a timestamp column of ``facts``; members created after it do not match.
        """
        keys = members.select(
            self.natural_key, self.surrogate_key, col(CREATED).alias("_since")
        )
        joined = lookup_join(facts, keys, [self.natural_key], origin=origin)
        if as_of is not None:
            key = when(col("_since") <= col(as_of), col(self.surrogate_key))
            joined = joined.withColumn(self.surrogate_key, key)
        return joined.drop("_since")


@dataclass(frozen=True)
class RebuiltDimension:
    """A dimension of distinct column combinations, with keys reassigned on every rebuild.

    The first of ``columns`` is the natural key. ``derived`` columns are functionally dependent on
    the others, so they are included in the output but not used for sorting or joining.
    """

    surrogate_key: str
    columns: tuple[str, ...]
    derived: tuple[str, ...] = ()

    def build(self, df: DataFrame) -> DataFrame:
        """Number the distinct combinations in ``df`` from 1 in ascending order, nulls first."""
        members = df.select(*self.columns, *self.derived).distinct()
        numbered = number_rows(members, self.columns, self.surrogate_key)
        return numbered.select(self.surrogate_key, *members.columns)

    def resolve(
        self, facts: DataFrame, members: DataFrame, *, origin: DataFrame | None = None
    ) -> DataFrame:
        """Add the surrogate key of the exactly matching member, or null if the natural key is null.

        Joining on every column prevents fan-out when an id has several variants.
        """
        valid_members = members.where(isnotnull(self.columns[0])).drop(*self.derived)
        return lookup_join(
            facts, valid_members, self.columns, nulls_match=True, origin=origin
        )

    def conflicts(self, df: DataFrame) -> DataFrame:
        """Report ids with several variants and how many fact rows a join on id alone would add."""
        natural_key = self.columns[0]
        variants = df.where(isnotnull(natural_key)).groupBy(*self.columns).count()
        return (
            variants.groupBy(col(natural_key).alias("member_id"))
            .agg(count("*").alias("variants"), F.sum("count").alias("order_count"))
            .where("variants > 1")
            .withColumn("extra_fact_rows", expr("order_count * (variants - 1)"))
        )


def build_dimensions(
    dimensions: Sequence[RebuiltDimension], df: DataFrame
) -> list[DataFrame]:
    """Build dimensions with disjoint columns in one pass and one sort.

    Equivalent to calling `RebuiltDimension.build` on each. All members are numbered in a single
    sequence ordered by dimension. Subtracting the row count of the preceding dimensions makes each
    dimension's keys start at 1.
    """
    col_sets = [[*dim.columns, *dim.derived] for dim in dimensions]
    names = [name for cols in col_sets for name in cols]
    dim_index = coalesce(
        *[when(grouping(cols[0]) == 0, n) for n, cols in enumerate(col_sets)]
    )
    members = df.groupingSets(col_sets, *names).agg(dim_index.alias("_which"))
    offsets = Observation()
    counts = [count_if(col("_which") < n).alias(str(n)) for n in range(len(col_sets))]
    members = materialize(members.observe(offsets, *counts), ROW_CODEC)
    numbered = number_rows(
        members, ["_which", *names], "_number", compression=ROW_CODEC
    )
    return [
        numbered.where(col("_which") == n).select(
            (col("_number") - offsets.get[str(n)]).alias(dim.surrogate_key),
            *col_sets[n],
        )
        for n, dim in enumerate(dimensions)
    ]


def resolve_dimension_keys(
    dim_tables: Mapping[RebuiltDimension, DataFrame], df: DataFrame
) -> DataFrame:
    """Replace the dimension columns in ``df`` with surrogate keys.

    The dimensions must have been built from ``df``. An id with a single variant can only match that
    variant, so its attribute columns are set to null on both sides before a shuffle. Attribute
    values are shuffled only for ids with several variants.
    """
    origin, shuffle_dims = df, {}
    for dim, members in dim_tables.items():
        if is_broadcastable(members):
            df = dim.resolve(df, members)
            continue
        if attributes := dim.columns[1:]:
            ambiguous_keys = KeyScreen.of_repeats(members, dim.columns[0]).staged()
            sides = df, origin, members
            df, origin, members = (
                _nullify_columns(side, attributes, ambiguous_keys) for side in sides
            )
        shuffle_dims[dim] = members
    for dim, members in shuffle_dims.items():
        df = dim.resolve(df, members, origin=origin)
    return df.drop(
        *[name for dim in dim_tables for name in (*dim.columns, *dim.derived)]
    )


def _nullify_columns(
    df: DataFrame, columns: Sequence[str], exempt_keys: KeyScreen
) -> DataFrame:
    masked_cols = {name: when(col("_is_kept"), col(name)) for name in columns}
    return exempt_keys.flag(df, "_is_kept").withColumns(masked_cols).drop("_is_kept")
