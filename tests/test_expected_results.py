"""Compare each query with its reference SQL on the sample, edge-case and empty archives."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from starloom.operators.shapes import conform_to_schema
from starloom.queries import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    ingestion,
    ingestion_sql,
    order_star,
    order_star_sql,
    sales,
    sales_sql,
    sheets,
    sheets_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from starloom.sources.schemas import SHEET_COLUMNS
from tests.support import assert_matches_sql, get_physical_plan, collect_rows, run_sql

# Queries whose full result can be reproduced in SQL. The others are tested separately.
EXPECTED_SQL = {
    order_star.file_warehouse_load: order_star_sql.FILE_WAREHOUSE_LOAD,
    upkeep.drifted_warehouse_load: upkeep_sql.DRIFTED_WAREHOUSE_LOAD,
    upkeep.warehouse_tables_by_name: upkeep_sql.WAREHOUSE_TABLES_BY_NAME,
    upkeep.order_delivery_withdrawal: upkeep_sql.ORDER_DELIVERY_WITHDRAWAL,
    upkeep.customer_history_load: upkeep_sql.CUSTOMER_HISTORY_LOAD,
    order_star.silver_customers: order_star_sql.SILVER_CUSTOMERS,
    order_star.silver_orders: order_star_sql.SILVER_ORDERS,
    order_star.silver_products: order_star_sql.SILVER_PRODUCTS,
    order_star.silver_regions: order_star_sql.SILVER_REGIONS,
    order_star.gold_dim_customers: order_star_sql.GOLD_DIM_CUSTOMERS,
    order_star.gold_dim_products: order_star_sql.GOLD_DIM_PRODUCTS,
    order_star.gold_fact_orders: order_star_sql.GOLD_FACT_ORDERS,
    order_star.fact_key_repair: order_star_sql.FACT_KEY_REPAIR,
    order_star.warehouse_reset_reload: order_star_sql.WAREHOUSE_RESET_RELOAD,
    order_star.dim_customers_preview: order_star_sql.DIM_CUSTOMERS_PREVIEW,
    order_star.sql_discount_function: order_star_sql.SQL_DISCOUNT_FUNCTION,
    ingestion.bronze_ingest_entities: ingestion_sql.BRONZE_INGEST_ENTITIES,
    ingestion.landing_schema_tracking: ingestion_sql.LANDING_SCHEMA_TRACKING,
    ingestion.rescue_misfit_values: ingestion_sql.RESCUE_MISFIT_VALUES,
    ingestion.stream_mixed_schema_ingest: ingestion_sql.STREAM_MIXED_SCHEMA_INGEST,
    sales.sales_warehouse_load: sales_sql.SALES_WAREHOUSE_LOAD,
    sales.sales_source_insert: sales_sql.SALES_SOURCE_INSERT,
    sales.sales_bronze_extract: sales_sql.SALES_BRONZE_EXTRACT,
    sales.sales_silver_upsert: sales_sql.SALES_SILVER_UPSERT,
    sales.sales_load_by_last_updated: sales_sql.SALES_LOAD_BY_LAST_UPDATED,
    sales.sales_backfill_missed: sales_sql.SALES_BACKFILL_MISSED,
    sales.sales_revenue_restatement: sales_sql.SALES_REVENUE_RESTATEMENT,
    sales.sales_dim_customers: sales_sql.SALES_DIM_CUSTOMERS,
    sales.sales_dim_products: sales_sql.SALES_DIM_PRODUCTS,
    sales.sales_dim_payments: sales_sql.SALES_DIM_PAYMENTS,
    sales.sales_dim_countries: sales_sql.SALES_DIM_COUNTRIES,
    sales.sales_dim_orders: sales_sql.SALES_DIM_ORDERS,
    sales.sales_fact_rebuild: sales_sql.SALES_FACT_REBUILD,
    sales.sales_payment_mix: sales_sql.SALES_PAYMENT_MIX,
    sales.sales_sorted_by_customer: sales_sql.SALES_SORTED_BY_CUSTOMER,
    sheets.sheet_table_maintenance: sheets_sql.SHEET_TABLE_MAINTENANCE,
    sheets.sheet_csv_load: sheets_sql.SHEET_CSV_LOAD,
    sheets.sheet_update_rows: sheets_sql.SHEET_UPDATE_ROWS,
    sheets.sheet_version_as_of: sheets_sql.SHEET_VERSION_AS_OF,
    sheets.sheet_change_merge: sheets_sql.SHEET_CHANGE_MERGE,
    sheets.sheet_version_diff: sheets_sql.SHEET_VERSION_DIFF,
    sheets.sheet_type_inference: sheets_sql.SHEET_TYPE_INFERENCE,
    streams.stream_silver_orders: streams_sql.STREAM_SILVER_ORDERS,
    streams.stream_order_dedup: streams_sql.STREAM_ORDER_DEDUP,
    streams.stream_fact_orders: streams_sql.STREAM_FACT_ORDERS,
    streams.stream_sales_upsert: streams_sql.STREAM_SALES_UPSERT,
    streams.stream_quality_monitor: streams_sql.STREAM_QUALITY_MONITOR,
    streams.stream_daily_revenue: streams_sql.STREAM_DAILY_REVENUE,
    audits.order_quality_counts: audits_sql.ORDER_QUALITY_COUNTS,
    audits.order_quarantine: audits_sql.ORDER_QUARANTINE,
    audits.duplicate_order_keys: audits_sql.DUPLICATE_ORDER_KEYS,
    audits.unresolved_key_gate: audits_sql.UNRESOLVED_KEY_GATE,
    audits.unresolved_members: audits_sql.UNRESOLVED_MEMBERS,
    audits.layer_reconciliation: audits_sql.LAYER_RECONCILIATION,
    audits.dimension_load_audit: audits_sql.DIMENSION_LOAD_AUDIT,
    audits.customer_change_log: audits_sql.CUSTOMER_CHANGE_LOG,
    audits.merge_source_conflicts: audits_sql.MERGE_SOURCE_CONFLICTS,
    audits.sales_merge_audit: audits_sql.SALES_MERGE_AUDIT,
    audits.watermark_missed_orders: audits_sql.WATERMARK_MISSED_ORDERS,
    audits.sales_dimension_conflicts: audits_sql.SALES_DIMENSION_CONFLICTS,
    analytics.order_dense_rank_in_year: analytics_sql.ORDER_DENSE_RANK_IN_YEAR,
    analytics.order_rank_in_year: analytics_sql.ORDER_RANK_IN_YEAR,
    analytics.order_row_number_in_year: analytics_sql.ORDER_ROW_NUMBER_IN_YEAR,
    analytics.revenue_by_segment_year: analytics_sql.REVENUE_BY_SEGMENT_YEAR,
    analytics.revenue_rollup_by_region: analytics_sql.REVENUE_ROLLUP_BY_REGION,
    analytics.top_products_per_year: analytics_sql.TOP_PRODUCTS_PER_YEAR,
    analytics.customer_order_summary: analytics_sql.CUSTOMER_ORDER_SUMMARY,
    analytics.discount_impact_by_category: analytics_sql.DISCOUNT_IMPACT_BY_CATEGORY,
    analytics.customers_by_email_domain: analytics_sql.CUSTOMERS_BY_EMAIL_DOMAIN,
    analytics.sales_revenue_cube: analytics_sql.SALES_REVENUE_CUBE,
    analytics.approx_hot_keys: analytics_sql.APPROX_HOT_KEYS,
    analytics.customer_identity_groups: analytics_sql.CUSTOMER_IDENTITY_GROUPS,
    analytics.order_amount_model: analytics_sql.ORDER_AMOUNT_MODEL,
}


@pytest.fixture(scope="module")
def results(request, spark, archive):
    """Return a future per selected query. Queries run concurrently because each leaves most cores idle."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )

    def run_query(query):
        df = query(spark, archive)
        assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(df))
        return df.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(results, archive, query):
    result = results[query].result()
    sql = EXPECTED_SQL[query]
    approx_columns = [name for name in result.column_names if name == "expected_amount"]
    assert_matches_sql(result, archive, sql, close=approx_columns)
    if query in (sales.sales_sorted_by_customer, audits.duplicate_order_keys):
        assert collect_rows(result) == collect_rows(run_sql(archive, sql))


def test_bronze_orders_record_source_file(spark, archive):
    bronze_df = ingestion.bronze_ingest_orders(spark, archive)
    sql = ingestion_sql.BRONZE_ORDERS_WITHOUT_PATHS
    assert_matches_sql(bronze_df.drop("_source_file"), archive, sql)
    paths = [
        path
        for path, _ in collect_rows(
            bronze_df.select("_source_file", "_ingested_at").distinct()
        )
    ]
    assert len(paths) == len(set(paths))
    assert all(path.endswith(".parquet") for path in paths)


def test_sparse_surrogate_keys_are_positive_and_unique(spark, archive):
    products_df = order_star.product_sparse_keys(spark, archive)
    sql = order_star_sql.PRODUCTS_WITHOUT_KEYS
    assert_matches_sql(products_df.drop("DimProductsKey"), archive, sql)
    keys = [key for (key,) in collect_rows(products_df.select("DimProductsKey"))]
    assert len(keys) == len(set(keys))
    assert all(key >= 1 for key in keys)


def test_streamed_customers_have_consecutive_surrogate_keys(spark, archive):
    customers_df = streams.stream_dim_customers(spark, archive)
    sql = streams_sql.STREAMED_CUSTOMERS_WITHOUT_KEYS
    assert_matches_sql(customers_df.drop("DimCustomerKey"), archive, sql)
    keys = sorted(key for (key,) in collect_rows(customers_df.select("DimCustomerKey")))
    assert keys == list(range(1, len(keys) + 1))


def test_sheet_history_lists_commits_chronologically(spark, archive):
    history_df = sheets.sheet_table_history(spark, archive)
    sql = sheets_sql.SHEET_HISTORY_WITHOUT_TIMES
    assert_matches_sql(history_df.drop("committed_at"), archive, sql)
    timestamps = [
        timestamp
        for _, timestamp in sorted(
            collect_rows(history_df.select("version", "committed_at"))
        )
    ]
    assert timestamps == sorted(timestamps)


def test_schema_inference_is_lossless(spark, archive):
    inferred_df = sheets.sheet_inferred_load(spark, archive)
    null_counts = [column.null_count for column in inferred_df.toArrow().columns]
    profile = collect_rows(run_sql(archive, sheets_sql.SHEET_TYPE_INFERENCE))
    expected = {row[1:4] for row in profile if row[0] == "sheet_lines"}
    assert {
        (*column, count) for column, count in zip(inferred_df.dtypes, null_counts)
    } == expected
    conformed_df = conform_to_schema(inferred_df, StructType.fromDDL(SHEET_COLUMNS))
    assert_matches_sql(conformed_df, archive, sheets_sql.SHEET_CSV_LOAD)


def test_sheet_detail_reports_table_metadata(spark, archive):
    [(file_format, schema_ddl, row_count, file_count, size_bytes)] = collect_rows(
        sheets.sheet_table_detail(spark, archive)
    )
    assert (file_format, schema_ddl) == ("parquet", " ".join(SHEET_COLUMNS.split()))
    assert row_count == run_sql(archive, sheets_sql.SHEET_CSV_LOAD).num_rows
    assert (file_count > 0) == (size_bytes > 0) == (row_count > 0)
