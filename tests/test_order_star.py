"""Tests for the file-based warehouse load and its steps. All names and addresses are fictional."""

import re

import pytest

from starloom.functions.times import instant
from starloom.operators.quality import QualityReport, TooManyUnresolvedKeys
from starloom.plans.customer_history import load_customer_history
from starloom.plans.entities import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    ENTITIES,
    PRODUCT_DIMENSION,
    clean_orders,
)
from starloom.plans.file_warehouse import (
    load_file_warehouse,
    publish_silver,
    reset_entities,
)
from starloom.plans.order_star import (
    dimension_table,
    fact_table,
    load_dimension,
    load_fact,
    repair_fact_keys,
    pending_orders_table,
)
from starloom.plans.withdrawals import withdraw_order_delivery
from starloom.sources.schemas import DELIVERED_ORDER_COLUMNS, ORDER_COLUMNS
from starloom.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    crash_at_write,
    write_parquet,
)

# Minimum columns required in source files; the delivery timestamp is optional.
CUSTOMER_LANDING_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string"
)
PRODUCT_LANDING_SCHEMA = "product_id bigint, price double"


def make_members(spark, customers, products):
    """Build dimension DataFrames where each surrogate key is the natural key plus 100."""
    return {
        dimension: make_df(
            spark,
            f"{dimension.natural_key} long, {dimension.surrogate_key} long, create_date timestamp",
            [(member_id, member_id + 100, day(1)) for member_id in ids],
        )
        for dimension, ids in (
            (CUSTOMER_DIMENSION, customers),
            (PRODUCT_DIMENSION, products),
        )
    }


def make_orders(spark, *rows):
    """Build cleaned orders from (order_id, customer_id, product_id, quantity, delivery day)."""
    order_rows = [
        (*ids, "2024-01-01", quantity, 9.5, day(n)) for *ids, quantity, n in rows
    ]
    return clean_orders(make_df(spark, DELIVERED_ORDER_COLUMNS, order_rows))


def read_fact_keys(fact):
    return fact.read().select("order_id", "DimCustomerKey", "DimProductsKey")


def write_delivery(landing, name, customers=(), products=(), orders=()):
    deliveries = {
        "customers": (
            CUSTOMER_LANDING_SCHEMA,
            [(key, "Ada", "Lee", "ada@x.test") for key in customers],
        ),
        "product": (PRODUCT_LANDING_SCHEMA, [(key, 10.05) for key in products]),
        "orders": (ORDER_COLUMNS, [(*ids, "2024-01-01", 1, 9.5) for ids in orders]),
    }
    for entity, (schema, rows) in deliveries.items():
        if rows:
            write_parquet(landing / entity / f"{name}.parquet", schema, rows)


def test_dimension_load_preserves_surrogate_keys_and_create_dates(
    spark, table, as_if_large
):
    def load(load_day, *members):
        schema = "customer_id bigint, city string, delivered_at timestamp"
        df = make_df(spark, schema, [(*member, day(load_day)) for member in members])
        load_dimension(table, CUSTOMER_DIMENSION, df, instant(day(load_day)))

    load(1, (30, "a"), (10, "a"), (None, "a"))
    for _ in range(2):
        load(2, (30, None), (20, "b"), (20, "c"), (5, "b"), (None, "b"))
    load(1, (30, "a"), (10, "a"), (None, "a"))
    assert_rows(
        table.read().drop("delivered_at"),
        [
            (1, 10, "a", day(1), day(1)),
            (2, 30, None, day(1), day(2)),
            (3, 5, "b", day(2), day(2)),
            (4, 20, "c", day(2), day(2)),
        ],
    )


def test_customer_history_load_is_idempotent(spark, table):
    deliveries = {
        1: [(2, "a"), (3, None)],
        2: [(1, "a"), (2, "b"), (3, None)],
        3: [(2, "a")],
    }
    for load_day in (1, 2, 2, 1, 3):
        rows = [(*member, day(load_day)) for member in deliveries[load_day]]
        schema = "customer_id bigint, city string, delivered_at timestamp"
        load_customer_history(table, make_df(spark, schema, rows))
    assert_rows(
        table.read().select(
            "CustomerVersionKey", "customer_id", "city", "valid_from", "valid_to"
        ),
        [
            (1, 2, "a", day(1), day(2)),
            (2, 3, None, day(1), None),
            (3, 1, "a", day(2), None),
            (4, 2, "b", day(2), day(3)),
            (5, 2, "a", day(3), None),
        ],
    )


def test_publish_silver_overwrites_and_drops_rescued_data_column(spark, warehouse):
    schema = f"{CUSTOMER_LANDING_SCHEMA}, _rescued_data string"
    bronze_df = make_df(spark, schema, [(1, "A", "B", "a@x.test", "{}")])
    publish_silver(warehouse, CUSTOMERS, bronze_df)
    silver_df = publish_silver(warehouse, CUSTOMERS, bronze_df)
    assert warehouse.silver("customers").read().columns == silver_df.columns
    assert silver_df.columns == ["customer_id", "email", "domains", "full_name"]
    assert_rows(
        silver_df.select("customer_id", "domains", "full_name"), [(1, "x.test", "A B")]
    )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "date"])
def test_clean_orders_accepts_date_and_timestamp_types(spark, kind):
    orders_df = make_df(spark, f"order_date {kind}", [(day(1),)])
    assert_rows(clean_orders(orders_df).select("order_date", "year"), [(day(1), 2024)])


def test_quality_check_allows_at_most_five_percent_unresolved_keys(spark, table):
    dimensions = make_members(spark, customers=[1], products=[1])

    def make_orders_with_unresolved(count):
        return make_orders(
            spark, *[(n, 2 if n < count else 1, 1, 1, 1) for n in range(100)]
        )

    assert (
        load_fact(table, make_orders_with_unresolved(10), dimensions).unresolved_ratio
        == 0.05
    )
    loaded_version = table.current()
    with pytest.raises(TooManyUnresolvedKeys) as exc_info:
        load_fact(table, make_orders_with_unresolved(11), dimensions)
    assert exc_info.value.inspection.unresolved == {"customer_id": 11, "product_id": 0}
    assert table.current() == loaded_version


def test_empty_input_passes_quality_check(spark, table):
    report = load_fact(table, make_orders(spark), make_members(spark, [], []))
    assert (report.input_rows, report.unresolved_ratio) == (0, 0)
    assert_rows(table.read(), [])


def test_null_measure_is_rejected_but_not_reported_as_issue(spark, table):
    orders_df = make_orders(
        spark, (1, 1, 1, None, 1), (2, 1, 1, 1, 1), (None, 1, 1, 0, 1)
    )
    assert load_fact(table, orders_df, make_members(spark, [1], [1])) == QualityReport(
        input_rows=3,
        valid_rows=1,
        issues={"null_order_ids": 1, "negative_qty": 1},
        unresolved={"customer_id": 0, "product_id": 0},
    )
    assert_rows(read_fact_keys(table), [(2, 101, 101)])
    assert not any(
        "customer_id" in name or "product_id" in name for name in table.read().columns
    )


def test_duplicate_order_fails_fact_load_before_commit(spark, table):
    invalid_version = table.overwrite(make_df(spark, "order_id bigint", [(1,), (1,)]))
    with pytest.raises(RuntimeError, match="2 rows for order 1"):
        load_fact(
            table, make_orders(spark, (2, 1, 1, 1, 1)), make_members(spark, [1], [1])
        )
    assert table.current() == invalid_version


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_fact_load_retry_after_crash_is_idempotent(spark, table, committed):
    dimensions = make_members(spark, [1, 2], [1])
    load_fact(table, make_orders(spark, (1, 1, 1, 1, 1), (2, 1, 1, 1, 1)), dimensions)
    updates_df = make_orders(spark, (2, 2, 1, 1, 2), (3, 1, 1, 1, 2))
    assert crash_at_write(
        0, lambda: load_fact(table, updates_df, dimensions), committed=committed
    )
    load_fact(table, updates_df, dimensions)
    assert_rows(read_fact_keys(table), [(1, 101, 101), (2, 102, 101), (3, 101, 101)])
    assert table.current().rows_total == 3


def test_repair_backfills_null_keys_from_loaded_order_version(spark, table):
    loaded_rows = [(1, 2, 1, 1, 1), (2, 1, 9, 1, 1), (3, 1, 1, 1, 1)]
    load_fact(
        table, make_orders(spark, *loaded_rows), make_members(spark, [1], [1]), limit=1
    )
    orders_df = make_orders(spark, *loaded_rows, (1, 3, 1, 1, 2))
    dimensions = make_members(spark, [2, 3], [1])

    repair_fact_keys(table, orders_df, dimensions)
    assert_rows(read_fact_keys(table), [(1, 102, 101), (2, 101, None), (3, 101, 101)])
    repaired_version = table.current()
    assert_rows(
        repair_fact_keys(table, orders_df, dimensions).select("order_id"), [(2,)]
    )
    assert table.current() == repaired_version


def test_fact_load_fails_until_missing_dimensions_arrive(tmp_path, warehouse):
    assert load_file_warehouse(str(tmp_path), warehouse) is None
    write_delivery(tmp_path, "first", products=[1], orders=[(1, 7, 1)])
    with pytest.raises(TooManyUnresolvedKeys):
        load_file_warehouse(str(tmp_path), warehouse)
    assert not fact_table(warehouse).exists()

    write_delivery(tmp_path, "second", customers=[7])
    load_file_warehouse(str(tmp_path), warehouse)
    assert_rows(read_fact_keys(fact_table(warehouse)), [(1, 1, 1)])


@pytest.mark.parametrize("append_silver", [False, True])
def test_run_without_new_orders_resolves_late_arriving_members(
    tmp_path, warehouse, append_silver
):
    def run():
        landing = str(tmp_path)
        load_file_warehouse(
            landing, warehouse, unresolved_limit=1, append_silver=append_silver
        )

    write_delivery(
        tmp_path,
        "first",
        customers=[7],
        products=[1],
        orders=[(1, 7, 1), (2, 5, 9), (3, 6, 1)],
    )
    run()
    write_delivery(tmp_path, "second", customers=[5])
    run()
    assert_rows(
        read_fact_keys(fact_table(warehouse)), [(1, 1, 1), (2, 2, None), (3, None, 1)]
    )
    assert fact_table(warehouse).current().rows_updated == 1
    assert_rows(
        warehouse.silver("customers").read().select("customer_id"), [(7,), (5,)]
    )


def test_quality_report_is_cumulative_and_excludes_newly_resolved_keys(
    tmp_path, warehouse
):
    def run():
        return load_file_warehouse(str(tmp_path), warehouse, unresolved_limit=1)

    write_delivery(
        tmp_path,
        "first",
        products=[1],
        orders=[(1, 7, 1), (1, 7, 1), (2, 8, 9), (None, 7, 1)],
    )
    run()
    write_delivery(tmp_path, "second", customers=[7], orders=[(3, 8, 1), (None, 7, 1)])
    expected = QualityReport(
        6, 4, {"null_order_ids": 2}, {"customer_id": 2, "product_id": 1}
    )
    assert run() == expected
    assert run() == expected


def test_files_with_schema_drift_load_to_gold(tmp_path, warehouse):
    write_delivery(tmp_path, "first", customers=[7], products=[1], orders=[(1, 7, 1)])
    load_file_warehouse(str(tmp_path), warehouse)
    write_parquet(
        tmp_path / "product" / "new.parquet",
        f"{PRODUCT_LANDING_SCHEMA}, size int",
        [(2, 1.0, 40)],
    )
    schema = ORDER_COLUMNS.replace("bigint", "string")
    orders = [("2", " 7 ", "2", None, 1, 9.5), ("3", "guest", "2", None, 1, 9.5)]
    write_parquet(tmp_path / "orders" / "text.parquet", schema, orders)

    assert load_file_warehouse(str(tmp_path), warehouse).issues == {"null_customers": 1}
    assert_rows(read_fact_keys(fact_table(warehouse)), [(1, 1, 1), (2, 1, 2)])
    sizes_df = warehouse.sql("SELECT product_id, size FROM gold_dim_products")
    assert_rows(sizes_df, [(1, None), (2, 40)])


@pytest.mark.parametrize("typed", [[], [(1, 7, 1)]], ids=["all text", "mixed"])
def test_initial_load_handles_schema_drift_before_and_after_reset(
    tmp_path, warehouse, typed
):
    write_delivery(tmp_path, "first", customers=[7], products=[1], orders=typed)
    schema = re.sub("bigint|int|double", "string", ORDER_COLUMNS)
    write_parquet(
        tmp_path / "orders" / "text.parquet", schema, [("2", "7", "1", "", "1", "9.5")]
    )
    for _ in range(2):
        reset_entities(warehouse, ENTITIES)
        load_file_warehouse(str(tmp_path), warehouse)
        assert_rows(
            read_fact_keys(fact_table(warehouse)),
            [(2, 1, 1), *[(1, 1, 1) for _ in typed]],
        )


def test_load_accepts_explicit_schemas_and_tie_breakers(tmp_path, warehouse):
    write_delivery(tmp_path, "first", customers=[7], products=[1])
    ties = [(1, 7, 1, None, 1, 9.5, *extra_values) for extra_values in ("ab", "ba")]
    write_parquet(
        tmp_path / "orders" / "a.parquet", f"{ORDER_COLUMNS}, x string, y string", ties
    )
    schemas = {"product": "product_id bigint, price decimal(9,2)"}
    load_file_warehouse(
        str(tmp_path), warehouse, agreed=schemas, tie_breakers=["y", "z", "x"]
    )
    assert dict(warehouse.bronze("product").read().dtypes)["price"] == "decimal(9,2)"
    assert_rows(fact_table(warehouse).read().select("x", "y"), [("a", "b")])


def test_run_without_new_files_writes_nothing(tmp_path, warehouse):
    def run():
        load_file_warehouse(str(tmp_path), warehouse, unresolved_limit=1)
        return {
            name: table.current().number for name, table in warehouse.tables().items()
        }

    write_delivery(
        tmp_path, "first", customers=[7], products=[1], orders=[(1, 7, 1), (2, 8, 1)]
    )
    assert run() == run()
    assert_rows(pending_orders_table(warehouse).read().select("order_id"), [(2,)])


def test_withdrawal_recovers_from_crashes_and_persists_across_runs(tmp_path, warehouse):
    def run(load_day):
        return load_file_warehouse(
            str(tmp_path), warehouse, unresolved_limit=1, now=day(load_day)
        )

    write_delivery(
        tmp_path, "first", customers=[7], products=[1], orders=[(1, 7, 1), (2, 8, 1)]
    )
    run(1)
    write_delivery(tmp_path, "bad", orders=[(2, 7, 1), (3, 8, 1)])
    run(2)
    while crash_at_write(2, lambda: withdraw_order_delivery(warehouse, day(2))):
        pass
    assert_rows(read_fact_keys(fact_table(warehouse)), [(1, 1, 1), (2, None, 1)])

    write_delivery(tmp_path, "third", customers=[8])
    assert run(3).input_rows == 2
    assert_rows(read_fact_keys(fact_table(warehouse)), [(1, 1, 1), (2, 2, 1)])
    tables = (
        warehouse.bronze("orders"),
        warehouse.silver("orders"),
        fact_table(warehouse),
    )
    assert {(table.read().count(), table.current().rows_total) for table in tables} == {
        (2, 2)
    }


def test_missing_delivery_time_defaults_to_ingestion_time(tmp_path, warehouse):
    dated_schema = f"{PRODUCT_LANDING_SCHEMA}, delivered_at timestamp"
    write_parquet(
        tmp_path / "product" / "dated.parquet", dated_schema, [(1, 9.0, day(1))]
    )
    write_parquet(
        tmp_path / "product" / "undated.parquet", PRODUCT_LANDING_SCHEMA, [(1, 5.0)]
    )
    load_file_warehouse(str(tmp_path), warehouse, now=day(2))
    assert_rows(warehouse.sql("SELECT price FROM gold_dim_products"), [(5.0,)])


def test_reload_after_reset_reassigns_surrogate_keys_and_rebuilds_fact(
    tmp_path, warehouse
):
    write_delivery(tmp_path, "first", customers=[9], products=[1], orders=[(1, 9, 1)])
    load_file_warehouse(str(tmp_path), warehouse)
    write_delivery(tmp_path, "second", customers=[3])
    for _ in range(2):
        reset_entities(warehouse, [CUSTOMERS])
    assert not fact_table(warehouse).exists()

    load_file_warehouse(str(tmp_path), warehouse)
    customers = dimension_table(warehouse, CUSTOMERS).read()
    assert_rows(customers.select("customer_id", "DimCustomerKey"), [(3, 1), (9, 2)])
    assert_rows(read_fact_keys(fact_table(warehouse)), [(1, 2, 1)])
    assert warehouse.bronze("customers").current().rows_total == 2


def test_crash_recovery_matches_uninterrupted_run(spark, tmp_path):
    baseline, crashed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("steady", "troubled")
    )
    write_delivery(
        tmp_path,
        "first",
        customers=[10, 30],
        products=[1],
        orders=[(1, 10, 1), (2, 30, 1)],
    )
    for warehouse in (baseline, crashed):
        load_file_warehouse(str(tmp_path), warehouse, now=day(1))
    write_delivery(
        tmp_path,
        "second",
        customers=[20, 30],
        products=[2],
        orders=[(2, 20, 2), (3, 20, 1)],
    )
    load_file_warehouse(str(tmp_path), baseline, now=day(2))

    def run():
        load_file_warehouse(str(tmp_path), crashed, now=day(2))

    # Each attempt commits one more of the run's 11 tables and leaves other writes unfinished.
    for _ in range(11):
        assert crash_at_write(0, run, committed=True)
    run()
    assert crashed.tables().keys() == baseline.tables().keys()
    for table, expected in zip(crashed.tables().values(), baseline.tables().values()):
        assert_rows(table.read(), collect_rows(expected.read()))
    assert_rows(read_fact_keys(fact_table(crashed)), [(1, 1, 1), (2, 3, 2), (3, 3, 1)])
