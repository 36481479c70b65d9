"""Tests that wide rows are not shuffled unnecessarily. Payloads are synthetic hash digests."""

from unittest import mock

import pytest
from pyspark.sql.functions import lit

from starloom.operators.dimensions import resolve_dimension_keys
from starloom.plans import sales_star
from starloom.plans.entities import CUSTOMER_DIMENSION, get_latest_valid_orders
from starloom.plans.file_warehouse import load_file_warehouse
from starloom.plans.order_star import enrich_orders, fact_table
from starloom.plans.withdrawals import withdraw_order_delivery
from starloom.reports.file_audits import count_rows_and_duplicate_ids
from starloom.sources import tables
from starloom.sources.archive import write_to_landing
from tests.support import assert_rows, day, make_df, measure_shuffle_bytes

ROW_COUNT = 4_000
PAYLOAD_EXPR = "concat(sha2(string(id), 512), sha2(string(-1 - id), 512))"
PAYLOAD_BYTES = 256 * ROW_COUNT


def make_payload_df(spark, start, end):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id", f"{PAYLOAD_EXPR} AS note"
    )


def make_orders(spark, start, end, delivered_at):
    return make_payload_df(spark, start, end).selectExpr(
        "id AS order_id",
        "id % 7 AS customer_id",
        "id % 5 AS product_id",
        "'2024-01-01' AS order_date",
        "1 AS quantity",
        "2D AS total_amount",
        f"timestamp'{delivered_at}' AS delivered_at",
        "note",
    )


@pytest.mark.parametrize("method", ["merge", "upsert"])
def test_merge_does_not_shuffle_unchanged_rows(spark, as_if_large, table, method):
    table.append(make_payload_df(spark, 0, ROW_COUNT), key="id")
    source_df = make_df(
        spark, "id bigint, note string", [(7, "changed"), (ROW_COUNT, "new")]
    )
    merge = getattr(table, method)
    assert (
        measure_shuffle_bytes(spark, lambda: merge(source_df, ["id"], latest_by=[]))
        < PAYLOAD_BYTES / 4
    )
    assert_rows(
        table.read(),
        make_payload_df(spark, 0, ROW_COUNT)
        .where("id <> 7")
        .union(source_df)
        .collect(),
    )


def test_upsert_shuffles_new_rows_once(spark, as_if_large, table):
    table.append(make_payload_df(spark, -5, 0), key="id")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: table.upsert(
            make_payload_df(spark, 0, ROW_COUNT), ["id"], latest_by=[]
        ),
    )
    assert 0.5 * PAYLOAD_BYTES < shuffle_bytes < 1.5 * PAYLOAD_BYTES
    assert_rows(table.read(), make_payload_df(spark, -5, ROW_COUNT).collect())


def test_upsert_is_correct_when_bloom_filter_is_saturated(spark, table):
    table.append(spark.range(300).withColumn("load", lit(0)), key="id")
    with mock.patch("starloom.operators.screen.WORDS", 1):
        version = table.upsert(
            spark.range(260, 500).withColumn("load", lit(1)), ["id"], latest_by=[]
        )
    assert (version.rows_updated, version.rows_inserted) == (40, 200)
    assert_rows(table.read(), [(n, int(n >= 260)) for n in range(500)])


def test_small_merges_keep_file_count_bounded(spark, table):
    with mock.patch.object(tables, "MAX_FILES_PER_RANGE", 2):
        for i in range(5):
            table.upsert(make_payload_df(spark, i, i + 1), ["id"], latest_by=[])
            assert len(table.read().inputFiles()) <= 3
    assert_rows(table.read(), make_payload_df(spark, 0, 5).collect())


def test_duplicate_count_packs_adjacent_ids_into_one_shuffle_row(spark):
    extra_df = make_df(
        spark, "id bigint", [(None,), (None,), (-1,), (15,), (15,), (16,)]
    )
    ids_df = spark.range(-50_000, 50_000, numPartitions=2).union(extra_df)
    counts_df = count_rows_and_duplicate_ids(
        ids_df.selectExpr("'orders' AS entity", "id", "1 AS copies")
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: assert_rows(counts_df, [("orders", 100_006, 3)])
        )
        < 200_000
    )


def test_withdrawal_shuffles_only_affected_orders(
    spark, as_if_large, tmp_path, warehouse
):
    orders_df = make_orders(spark, 0, ROW_COUNT, day(1)).union(
        make_orders(spark, ROW_COUNT - 2, ROW_COUNT + 2, day(2))
    )
    write_to_landing(orders_df, f"{tmp_path}/landing/orders")
    for folder, key in {"customers": "customer_id", "product": "product_id"}.items():
        write_to_landing(
            spark.range(7, numPartitions=1).toDF(key), f"{tmp_path}/landing/{folder}"
        )
    load_file_warehouse(f"{tmp_path}/landing", warehouse)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: withdraw_order_delivery(warehouse, day(2))
    )
    assert shuffle_bytes < PAYLOAD_BYTES / 4
    remaining_df = fact_table(warehouse).read().select("order_id", "delivered_at")
    assert_rows(remaining_df, [(n, day(1)) for n in range(ROW_COUNT)])


def test_text_is_compressed_in_landing_and_table_files(spark, tmp_path, table):
    write_to_landing(make_payload_df(spark, 0, ROW_COUNT), f"{tmp_path}/landing")
    table.append(spark.read.parquet(f"{tmp_path}/landing"))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 1.3 * PAYLOAD_BYTES
    )


def test_dimension_deduplication_does_not_shuffle_unique_members(spark, as_if_large):
    df = (
        make_payload_df(spark, 0, ROW_COUNT)
        .union(make_payload_df(spark, 0, 2))
        .toDF("customer_id", "note")
    )
    deduped_df = CUSTOMER_DIMENSION.offered(df, [], lit(day(1)))
    assert measure_shuffle_bytes(spark, deduped_df.collect) < PAYLOAD_BYTES / 4
    assert_rows(
        deduped_df.drop("note"), [(n, day(1), day(1)) for n in range(ROW_COUNT)]
    )


def test_key_lookup_joins_on_attributes_only_for_ambiguous_ids(
    spark, as_if_large, table
):
    dimension = sales_star.DIMENSIONS["dim_sales_products"]
    schema = (
        "id bigint, product_id bigint, product_name string, product_category string"
    )
    variants_df = make_df(
        spark, schema, [(-3, None, "a", "b"), (-2, 0, None, None), (-1, 0, "", None)]
    )
    sales_df = variants_df.union(
        make_payload_df(spark, 0, ROW_COUNT).selectExpr("id", "id", "note", "'Toys'")
    )
    table.overwrite(dimension.build(sales_df))
    expected = [(-3, None), *[(n, n + 4) for n in range(-2, ROW_COUNT)]]

    def assert_keys_resolved():
        assert_rows(
            resolve_dimension_keys({dimension: table.read()}, sales_df), expected
        )

    assert measure_shuffle_bytes(spark, assert_keys_resolved) < PAYLOAD_BYTES / 4


def test_customer_names_are_shuffled_once(spark, as_if_large):
    fact_df = spark.range(ROW_COUNT).selectExpr(
        "id AS DimCustomerKey", "id AS DimProductsKey"
    )
    names_df = make_payload_df(spark, 0, ROW_COUNT).toDF("DimCustomerKey", "full_name")
    enriched_df = enrich_orders(
        fact_df, names_df, fact_df.withColumn("discounted_price", lit(9.0))
    )
    assert enriched_df.columns == [*fact_df.columns, "full_name", "discounted_price"]
    assert measure_shuffle_bytes(spark, enriched_df.collect) < 1.5 * PAYLOAD_BYTES


def test_only_duplicate_orders_are_sorted_and_shuffled(spark, as_if_large):
    latest_df = get_latest_valid_orders(
        make_orders(spark, 0, ROW_COUNT, day(1)).union(make_orders(spark, 0, 3, day(2)))
    )
    assert measure_shuffle_bytes(spark, latest_df.collect) < PAYLOAD_BYTES / 4
    expected = [(n, day(2 if n < 3 else 1)) for n in range(ROW_COUNT)]
    assert_rows(latest_df.select("order_id", "delivered_at"), expected)
