"""Deduplicate rows by keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    to_json,
)

from starloom.functions.names import quoted, resolve_column_names
from starloom.operators.screen import KeyScreen


def get_precedence_columns(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return the non-key columns that rank versions: ``order_by``, then the rest in table order."""
    keys, order_by = resolve_column_names(columns, keys), resolve_column_names(
        columns, order_by
    )
    return [name for name in dict.fromkeys([*order_by, *columns]) if name not in keys]


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key, with any ``aggregates`` computed over all of the key's rows.

    Rows are compared by ``order_by`` and then by every other column in table order, nulls lowest,
    so the result never depends on partitioning. Partial aggregation runs before the shuffle, so
    even a heavily duplicated key sends only one row per task to its reducer.
    """
    keys = resolve_column_names(rows.columns, keys)
    version = struct(*map(quoted, get_precedence_columns(rows.columns, keys, order_by)))
    grouped = rows.groupBy(*map(quoted, keys)).agg(
        F.max(version).alias("_latest"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    columns = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in rows.columns
    ]
    return grouped.select(*columns, *aggregates)


def deduplicate_mostly_unique(
    rows: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like `get_latest_per_key`, optimized for stored data with mostly unique keys.

    Rows with a unique key skip the sort and shuffle. The trade-off is that ``rows`` is scanned
    twice, plus another scan of its keys.
    """
    duplicates, unique_rows = KeyScreen.of_repeats(rows, key).split(rows)
    return get_latest_per_key(duplicates, [key], order_by).union(unique_rows)


def prune_columns_for_dedup(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], wanted: Sequence[str]
) -> DataFrame:
    """Drop the columns that are not needed to find the latest row's ``wanted`` values.

    Lower-precedence columns only break ties between rows with identical ``wanted`` values, so they
    need not be read or shuffled. The optimizer cannot infer this. An empty ``wanted`` keeps all
    columns.
    """
    if not wanted:
        return rows
    precedence = get_precedence_columns(rows.columns, keys, order_by)
    last_index = max(
        precedence.index(name) for name in resolve_column_names(precedence, wanted)
    )
    return rows.drop(*precedence[last_index + 1 :])


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on duplicate keys when evaluated."""
    counted = get_latest_per_key(rows, keys, _copies=count("*"))
    message = concat(
        lit("Several rows have the key "), to_json(struct(*map(quoted, keys)))
    )
    return counted.where(assert_true(col("_copies") == 1, message).isNull()).drop(
        "_copies"
    )


def filter_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``rows`` (assumed distinct) not in ``existing``, using a null-safe anti join."""
    names = [quoted(name) for name in rows.columns]
    condition = expr(" AND ".join(f"offered.{name} <=> seen.{name}" for name in names))
    return rows.alias("offered").join(existing.alias("seen"), condition, "left_anti")
