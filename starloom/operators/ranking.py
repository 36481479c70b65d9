"""Ranking within groups that are too large for one task, such as a year of orders.

Each function is equivalent to the window function of the same name over ``PARTITION BY groups
ORDER BY order_by``, but returns a BIGINT and distributes each group across the cluster. Null
keys form their own group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from starloom.operators.lookup import lookup_join
from starloom.operators.numbering import number_rows, number_runs
from starloom.scratch import materialize


@dataclass(frozen=True)
class SortColumn:
    """A column to rank by. Nulls sort last in either direction."""

    name: str
    descending: bool = False

    def sort_key(self) -> Column:
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )


def row_number(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortColumn],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1: 9, 9, 5 give 1, 2, 3."""
    return _restart_per_group(
        number_rows(rows, _sort_keys(groups, order_by), output_col), groups, output_col
    )


def dense_rank(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortColumn],
    output_col: str,
) -> DataFrame:
    """Rank without gaps after ties: 9, 9, 5 give 1, 1, 2. Only distinct values are sorted."""
    join_keys = [*groups, *(sort_col.name for sort_col in order_by)]
    ranks_df = row_number(
        rows.select(join_keys).distinct(), groups, order_by, output_col
    )
    return lookup_join(rows, materialize(ranks_df), join_keys, nulls_match=True)


def rank(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortColumn],
    output_col: str,
) -> DataFrame:
    """Rank with gaps after ties: 9, 9, 5 give 1, 1, 3. Only distinct values are sorted."""
    join_keys = [*groups, *(sort_col.name for sort_col in order_by)]
    tie_counts_df = rows.groupBy(join_keys).agg(count("*").alias("_ties"))
    numbered_df = number_runs(
        tie_counts_df, _sort_keys(groups, order_by), output_col, length="_ties"
    ).drop("_ties")
    ranks_df = _restart_per_group(numbered_df, groups, output_col)
    return lookup_join(rows, materialize(ranks_df), join_keys, nulls_match=True)


def _sort_keys(
    groups: Sequence[str], order_by: Sequence[SortColumn]
) -> list[Column | str]:
    return [*groups, *(sort_col.sort_key() for sort_col in order_by)]


def _restart_per_group(
    numbered_df: DataFrame, groups: Sequence[str], rank_col: str
) -> DataFrame:
    if not groups:
        return numbered_df
    offsets_df = materialize(
        numbered_df.groupBy(*groups).agg((F.min(rank_col) - 1).alias("_before"))
    )
    joined_df = lookup_join(numbered_df, offsets_df, groups, nulls_match=True)
    return joined_df.withColumn(rank_col, col(rank_col) - col("_before")).drop(
        "_before"
    )
