"""Tests for streaming loads on out-of-order batches, with a crash in each run to force a replay."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starloom.plans.entities import CUSTOMERS, DELIVERED_AT
from starloom.queries import audits_sql, streams, streams_sql
from starloom.queries.trial import backfill_dimensions
from starloom.sources.archive import SCHEMAS, Archive
from starloom.sources.ranges import RANGE_WIDTH
from starloom.streaming import loads
from tests.awkward_archive import make_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    crash_at_write,
    write_parquet,
)

FEEDS = make_edge_case_feeds(seed=1)


@pytest.fixture
def growing(spark, tmp_path):
    return Archive(spark, str(tmp_path))


@pytest.fixture
def trickle(tmp_path, growing):
    """Write a shuffled feed as three files, crashing and rerunning ``job`` after each one.

    The last file's modification time is backdated by decades.
    """

    def run(feed, job, after_each=lambda: None):
        rows = Random(3).sample(FEEDS[feed], len(FEEDS[feed]))
        for part in range(3):
            path = tmp_path / f"{feed}.parquet" / f"{part}.parquet"
            write_parquet(path, SCHEMAS[feed], rows[part::3])
            if part == 2:
                os.utime(path, (1, 1))
            assert crash_at_write(
                0, lambda: job(growing.stream(feed)), committed=part != 1
            )
            job(growing.stream(feed))
            after_each()

    return run


def assert_table_matches_sql(table, archive, sql):
    columns = run_sql(archive.folder, sql).column_names
    assert_matches_sql(table.read().select(columns), archive.folder, sql)


def test_routes_each_order_to_silver_or_quarantine_exactly_once(
    trickle, growing, table, warehouse
):
    quarantine = warehouse.silver("quarantine")
    trickle("order_drops", lambda df: loads.route_orders(df, table, quarantine))
    assert_table_matches_sql(table, growing, streams_sql.STREAM_SILVER_ORDERS)
    assert_table_matches_sql(quarantine, growing, audits_sql.ORDER_QUARANTINE)


def test_deduplicates_across_batches(trickle, growing, table):
    trickle(
        "order_drops",
        lambda df: loads.append_deduplicated(df.drop(DELIVERED_AT), table),
    )
    assert_table_matches_sql(table, growing, streams_sql.STREAM_ORDER_DEDUP)


def test_deduplication_reads_only_key_ranges_in_batch(
    growing, table, tmp_path, as_if_large
):
    def ingest_orders(file_name, *ids):
        rows = [(order_id, *FEEDS["order_drops"][0][1:]) for order_id in ids]
        write_parquet(
            tmp_path / "order_drops.parquet" / file_name, SCHEMAS["order_drops"], rows
        )
        loads.append_deduplicated(growing.stream("order_drops"), table)

    ingest_orders("first.parquet", 1, RANGE_WIDTH)
    # Corrupt the first range partition so that any attempt to read it fails.
    for path in Path(table.location).glob("data/*/_range=0/*.parquet"):
        path.write_bytes(b"not parquet")
    ingest_orders("second.parquet", RANGE_WIDTH, RANGE_WIDTH + 1)
    assert table.current().rows_total == 3
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_dimension_stream_preserves_surrogate_keys(trickle, growing, table):
    seen_keys = {}

    def check_keys():
        current_keys = dict(
            collect_rows(table.read().select("customer_id", "DimCustomerKey"))
        )
        assert seen_keys.items() <= current_keys.items()
        assert sorted(current_keys.values()) == list(range(1, len(current_keys) + 1))
        seen_keys.update(current_keys)

    def upsert_customers(df):
        loads.upsert_dimension_stream(df, CUSTOMERS, table)

    trickle("customer_drops", upsert_customers, check_keys)
    assert_table_matches_sql(
        table, growing, streams_sql.STREAMED_CUSTOMERS_WITHOUT_KEYS
    )


def test_fact_stream_keeps_latest_record_per_order(
    trickle, growing, table, warehouse, tmp_path
):
    for feed in ("customer_drops", "product_drops"):
        write_parquet(tmp_path / f"{feed}.parquet", SCHEMAS[feed], FEEDS[feed])
    dimensions = backfill_dimensions(growing, warehouse)
    reports = {}
    trickle(
        "order_drops",
        lambda df: reports.update(loads.upsert_fact_stream(df, table, dimensions)),
    )
    assert_table_matches_sql(table, growing, streams_sql.STREAM_FACT_ORDERS)
    assert sorted(reports) == [0, 1, 2]
    assert sum(report.input_rows for report in reports.values()) == len(
        FEEDS["order_drops"]
    )


def test_older_sale_does_not_overwrite_newer_sale(trickle, growing, table):
    trickle("sales_source", lambda df: loads.upsert_sales_stream(df, table))
    assert_table_matches_sql(table, growing, streams_sql.STREAM_SALES_UPSERT)


def test_quality_monitor_counts_each_row_once(trickle, growing, table):
    trickle("order_drops", lambda df: loads.monitor_quality(df, table))
    assert_table_matches_sql(table, growing, streams_sql.STREAM_QUALITY_MONITOR)


def test_corrections_replace_previously_aggregated_revenue(
    trickle, growing, table, warehouse
):
    daily_table = warehouse.gold("daily")
    trickle(
        "order_drops", lambda df: loads.maintain_daily_revenue(df, table, daily_table)
    )
    assert_table_matches_sql(daily_table, growing, streams_sql.STREAM_DAILY_REVENUE)


def test_single_run_processes_newest_first_backlog(
    spark, data_folder, tmp_path, monkeypatch
):
    orders = pq.read_table(data_folder / "sf0.001" / "order_drops.parquet")
    orders = orders.sort_by([(DELIVERED_AT, "descending")])
    (tmp_path / "order_drops.parquet").mkdir()
    for start in range(0, orders.num_rows, 900):
        path = tmp_path / "order_drops.parquet" / f"{start}.parquet"
        pq.write_table(orders.slice(start, 900), path)
    monkeypatch.setattr("starloom.sources.archive.BATCH_BYTES_PER_PARTITION", 1)
    daily_df = streams.stream_daily_revenue(spark, str(tmp_path))
    assert_matches_sql(daily_df, tmp_path, streams_sql.STREAM_DAILY_REVENUE)
