"""Tests for the sales load and its steps. All names and addresses are fictional."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starloom.plans import sales_star
from starloom.plans.sales_source import create_sales_source, insert_batch
from starloom.plans.sales_warehouse import (
    load_sales_increment,
    load_sales_warehouse,
    filter_after_watermark,
    upsert_sales,
)
from starloom.plans.summaries import refresh_monthly_revenue
from starloom.sources.schemas import SALE_COLUMNS
from starloom.sources.versions import Watermark
from tests.support import assert_rows, day, make_df, get_physical_plan, crash_at_write


def make_sale(
    order_id, month, *, updated=None, email="ada@x.test", quantity=1, country="Ostland"
):
    order_date = date(2024, month, 1)
    last_updated = date(2024, updated or month, 1)
    product = (5, "Kite", "Toys", quantity, Decimal("2.50"))
    return (
        order_id,
        order_date,
        1,
        "Ada",
        email,
        *product,
        "Cash",
        country,
        last_updated,
    )


@pytest.fixture
def sales(spark):
    return lambda *rows: make_df(spark, SALE_COLUMNS, rows)


def read_quantities(warehouse):
    return warehouse.silver("sales").read().select("order_id", "quantity")


def test_watermark_is_exclusive_and_persists_across_empty_extracts(warehouse, sales):
    for _ in range(3):
        load_sales_increment(sales(make_sale(1, 2)), warehouse)
    assert_rows(warehouse.bronze("sales").read(), [])

    load_sales_increment(
        sales(make_sale(1, 2), make_sale(2, 2), make_sale(3, 3)), warehouse
    )
    assert_rows(warehouse.bronze("sales").read(), [make_sale(3, 3)])
    assert_rows(read_quantities(warehouse), [(1, 1), (3, 1)])


def test_watermark_covers_rows_dropped_by_deduplication(warehouse, sales):
    source_df = sales(
        make_sale(1, 1, updated=9, quantity=7), make_sale(1, 2, updated=2)
    )
    for _ in range(2):
        load_sales_increment(source_df, warehouse, mark_column="last_updated")
    assert_rows(read_quantities(warehouse), [(1, 1)])


def test_watermark_filter_is_pushed_down(warehouse, table, sales):
    table.overwrite(sales(make_sale(1, 2)))
    load_sales_increment(table.read(), warehouse)
    extract_df = filter_after_watermark(
        table.read(), warehouse.silver("sales"), "order_date"
    )
    assert "GreaterThan(order_date,2024-02-01)" in get_physical_plan(extract_df)
    with pytest.raises(TypeError, match="must be a date"):
        filter_after_watermark(table.read(), table, "quantity")


@pytest.mark.parametrize("stop", [0, 1, 2, 5, 7])
def test_restart_after_crash_completes_star_schema(warehouse, sales, stop):
    initial = [make_sale(2, 1), make_sale(3, 1, country=None)]
    load_sales_increment(sales(*initial), warehouse, now=day(1))
    source_df = sales(
        *initial, make_sale(2, 2, quantity=4), make_sale(1, 2, email="other@x.test")
    )

    def run():
        load_sales_warehouse(source_df, warehouse, now=day(2))

    assert crash_at_write(stop, run)
    run()
    assert_rows(
        warehouse.silver("sales")
        .read()
        .select("order_id", "upper_name", "processed_date"),
        [(1, "ADA", day(2)), (2, "ADA", day(2)), (3, "ADA", day(1))],
    )
    assert_rows(
        warehouse.gold(sales_star.FACT).read().drop("unit_price"),
        [(2, 1, 1, 2, 1, 1), (1, 1, 1, 2, 2, 4), (1, 1, 1, None, 3, 1)],
    )


def test_insert_casts_types_and_rejects_rows_exceeding_length_limits(
    warehouse, table, sales
):
    rejected_table = warehouse.silver("refused")
    create_sales_source(table)
    batch_df = sales(
        make_sale(1, 1, country="😀" * 50), make_sale(2, 1, country="x" * 50 + " ")
    )
    string_df = batch_df.select([col(name).cast("string") for name in batch_df.columns])
    assert (
        insert_batch(table, string_df, rejected_table, mark=Watermark("batch", 1)) == 1
    )
    insert_batch(table, string_df, rejected_table, mark=Watermark("batch", 1))
    create_sales_source(table)
    assert_rows(table.read(), [make_sale(1, 1, country="😀" * 50)])
    assert_rows(
        rejected_table.read().select("order_id", "failed_columns"), [(2, "country")]
    )


def test_monthly_revenue_moves_redated_order_without_double_counting(
    warehouse, table, sales
):
    monthly_table = warehouse.gold("monthly")
    upsert_sales(table, sales(make_sale(1, 1), make_sale(2, 2, quantity=None)))
    refresh_monthly_revenue(monthly_table, table)
    for _ in range(2):
        upsert_sales(table, sales(make_sale(1, 3, quantity=-2)))
        refresh_monthly_revenue(monthly_table, table)
    refresh_monthly_revenue(monthly_table, table)
    assert_rows(
        monthly_table.read(), [(date(2024, 2, 1), 1, 0), (date(2024, 3, 1), 1, -5)]
    )
