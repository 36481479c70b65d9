"""Incrementally refresh summary tables without a full scan of the upserted detail table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when

from starloom.functions.money import cents
from starloom.functions.times import utc_date
from starloom.sources.tables import SIGN_COLUMN, VersionedTable
from starloom.sources.versions import Watermark, Version

_DETAIL_VERSION = "detail_version"


def refresh_summary(
    summary_table: VersionedTable,
    detail_table: VersionedTable,
    groups: Mapping[str, Column],
    sums: Mapping[str, Column],
) -> Version:
    """Refresh ``order_count`` and ``sums`` per group to the current version of ``detail_table``.

    Only key ranges changed since the last refresh are read. Removed rows are subtracted and
    inserted rows are added, so a corrected order is retracted from its old group. The summary
    stores the detail version as a watermark to prevent double counting. Null values count as 0.
    """
    summary_version = summary_table.current()
    watermark = Watermark(_DETAIL_VERSION, detail_table.version().number)
    if summary_version.has_reached(watermark):
        return summary_version
    changes_df = detail_table.read_changes(
        summary_version.marks.get(_DETAIL_VERSION), watermark.position
    )
    sums = {"order_count": lit(1).cast("bigint"), **sums}
    is_added = col(SIGN_COLUMN) > 0
    measures_df = changes_df.select(
        *[expr.alias(name) for name, expr in groups.items()],
        *[
            when(is_added, measure).otherwise(-measure).alias(name)
            for name, measure in sums.items()
        ],
    )
    if summary_version.exists:
        measures_df = measures_df.unionByName(summary_table.read())
    return summary_table.overwrite(
        sum_by_group(measures_df, list(groups)).where("order_count > 0"), mark=watermark
    )


def refresh_monthly_revenue(
    summary_table: VersionedTable, sales_table: VersionedTable
) -> Version:
    """Refresh monthly order counts and revenue from the silver sales table."""
    return refresh_summary(
        summary_table,
        sales_table,
        groups={"order_month": trunc("order_date", "month")},
        sums={"revenue": cents(col("quantity") * col("unit_price"))},
    )


def refresh_daily_revenue(
    summary_table: VersionedTable, orders_table: VersionedTable
) -> Version:
    """Refresh order counts, units and revenue per UTC day from a table of cleaned orders."""
    return refresh_summary(
        summary_table,
        orders_table,
        groups={"order_day": utc_date("order_date")},
        sums={
            "units": col("quantity").cast("bigint"),
            "revenue": cents(col("total_amount")),
        },
    )


def sum_by_group(df: DataFrame, groups: list[str]) -> DataFrame:
    """Sum all non-grouping columns per group, preserving types so totals can be re-aggregated."""
    return df.groupBy(groups).agg(
        *[
            coalesce(F.sum(name), lit(0)).cast(dtype).alias(name)
            for name, dtype in df.dtypes
            if name not in groups
        ]
    )
