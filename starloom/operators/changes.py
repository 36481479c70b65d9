"""Row-level DataFrame operations: update, merge, upsert and diff."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from starloom.functions.names import quoted, resolve_column_names
from starloom.operators.latest import (
    get_latest_per_key,
    assert_unique_keys,
    get_precedence_columns,
)
from starloom.operators.lookup import lookup_join
from starloom.operators.shapes import cast_to_schema

# The column that records the action a merge or upsert applied to each row, and its values.
ACTION = "_action"
ACTIONS = INSERTED, UPDATED, DELETED, KEPT = "inserted", "updated", "deleted", "kept"

ColumnRule = Callable[[Column, Column], Column]


def update_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL ``UPDATE`` where ``condition`` is true. Expressions use the pre-update values."""
    names = resolve_column_names(df.columns, list(assignments))
    updates = {}
    for name, value in zip(names, assignments.values()):
        new_value = value.cast(df.schema[name].dataType)
        updates[name] = when(condition, new_value).otherwise(col(quoted(name)))
    return df.withColumns(updates)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    latest_by: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a SQL ``MERGE`` that updates all columns of matched rows and inserts unmatched rows.

    Target keys may be duplicated or null: every duplicate is updated, and null never matches.
    Duplicate source keys are an error unless ``latest_by`` is given to deduplicate them. Returns
    the target's columns and `ACTION`.
    """
    keys = [quoted(key) for key in on]
    has_key = _has_key(on)
    source = cast_to_schema(source, target.schema)
    keyed = source.where(has_key)
    updates = (
        assert_unique_keys(keyed, on)
        if latest_by is None
        else get_latest_per_key(keyed, on, latest_by)
    )

    joined = lookup_join(
        _pack_as_struct(target, on, "_old"), _pack_as_struct(updates, on, "_new"), on
    )
    updated_target = joined.select(
        coalesce("_new", "_old").alias("_row"),
        when(isnull("_new"), KEPT).otherwise(UPDATED).alias(ACTION),
    ).select("_row.*", ACTION)
    unmatched = updates.join(target.select(keys).distinct(), list(on), "left_anti")
    inserts = unmatched.unionByName(source.where(~has_key))
    return updated_target.unionByName(inserts.withColumn(ACTION, lit(INSERTED)))


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    newer_by: Sequence[str] | None = None,
    rules: Mapping[str, ColumnRule] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` in a single join. Both must have one row per key.

    A source row replaces the matching target row. With ``newer_by`` it does so only if it ranks
    higher in the `get_latest_per_key` ordering, which makes the result independent of arrival
    order. Columns in ``rules`` are excluded from that comparison and computed as
    ``rule(target_value, source_value)``, with null for a missing side. A null key in the source is
    an error; target rows with a null key are kept. Returns the target's columns and `ACTION`.
    """
    rules = rules or {}
    joined = _pack_as_struct(target, on, "_old").join(
        _pack_as_struct(cast_to_schema(source, target.schema), on, "_new"),
        list(on),
        "full_outer",
    )
    should_update = isnotnull("_new")
    if newer_by is not None:
        order_by = [
            quoted(name)
            for name in get_precedence_columns(target.columns, [*on, *rules], newer_by)
        ]
        new, old = (
            struct(*[f"{side}.{name}" for name in order_by])
            for side in ("_new", "_old")
        )
        should_update &= new > old
    is_new = isnull("_old")
    has_null_key = isnotnull("_new") & ~_has_key(on)
    resolved = joined.withColumns(
        {
            "_row": when(is_new | should_update, col("_new")).otherwise(col("_old")),
            ACTION: when(
                has_null_key, raise_error(f"A row has a null key in {list(on)}")
            )
            .when(is_new, INSERTED)
            .when(should_update, UPDATED)
            .otherwise(KEPT),
        }
    )

    def get_output_column(name: str) -> Column | str:
        if name not in rules:
            return f"_row.{quoted(name)}"
        return rules[name](
            col(f"_old.{quoted(name)}"), col(f"_new.{quoted(name)}")
        ).alias(name)

    return resolved.select(*map(get_output_column, target.columns), ACTION)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts, ``copies_before`` and ``copies_after``, differ.

    The comparison is null-safe, and a column missing from one side is treated as null.
    """
    combined = before.withColumn("_after", lit(False)).unionByName(
        after.withColumn("_after", lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy(
            [quoted(name) for name in combined.columns if name != "_after"]
        )
        .agg(
            count_if(~col("_after")).alias("copies_before"),
            count_if("_after").alias("copies_after"),
        )
        .where("copies_before <> copies_after")
    )


def _has_key(on: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in on))


def _pack_as_struct(df: DataFrame, on: Sequence[str], struct_col: str) -> DataFrame:
    return df.select(*map(quoted, on), struct("*").alias(struct_col))
