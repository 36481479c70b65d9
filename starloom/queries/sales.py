"""Queries for the sales source table, silver table and star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.functions.times import to_micros
from starloom.operators.changes import ACTION
from starloom.operators.numbering import number_rows
from starloom.operators.shapes import create_empty_df, union_by_name
from starloom.plans import sales_star
from starloom.plans.sales_source import create_sales_source, insert_batch
from starloom.plans.sales_warehouse import (
    backfill_sales,
    get_latest_sales,
    extract_to_bronze,
    load_sales_increment,
    load_sales_warehouse,
    upsert_sales,
    with_upper_name,
)
from starloom.plans.summaries import refresh_monthly_revenue
from starloom.queries.trial import create_scratch_warehouse, read_or_empty
from starloom.reports.revenue import PAYMENT_MIX
from starloom.reports.sales_audits import compute_restatements
from starloom.sources.archive import Archive
from starloom.sources.schemas import SALE_COLUMNS
from starloom.sources.versions import Watermark
from starloom.sources.warehouse import Warehouse

_FACT_COLUMNS = """
    DimCustomerKey bigint, DimProductKey bigint, DimPaymentKey bigint, DimCountryKey bigint,
    DimSalesKey bigint, quantity int, unit_price decimal(10,2)"""
_RESTATEMENT_COLUMNS = """
    run_at timestamp, order_month date, order_count bigint, revenue decimal(28,2),
    order_change bigint, revenue_change decimal(28,2)"""

_FEED = "sales_source"


def sales_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales pipeline per batch and return the final fact with order IDs and load times."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    for run_at in archive.arrival_times(_FEED):
        load_sales_warehouse(archive.as_of(_FEED, run_at), warehouse, now=run_at)
    fact_df = read_or_empty(warehouse.gold(sales_star.FACT), _FACT_COLUMNS)
    orders_df = read_or_empty(
        warehouse.gold(sales_star.ORDER_DIMENSION),
        "DimSalesKey bigint, order_id bigint, processed_date timestamp",
    )
    return fact_df.join(orders_df, "DimSalesKey").select(
        "order_id", *fact_df.columns, "processed_date"
    )


def sales_source_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each batch into the typed source table, rejecting rows over string length limits."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    source_table = warehouse.table("source", "sales")
    rejected_table = warehouse.table("source", "refused_sales")
    create_sales_source(source_table)
    for run_at in archive.arrival_times(_FEED):
        watermark = Watermark("inserted_at", to_micros(run_at))
        insert_batch(
            source_table,
            archive.delivery(_FEED, run_at),
            rejected_table,
            mark=watermark,
        )
    return source_table.read()


def sales_bronze_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract with an order_date watermark after each batch and union all bronze versions."""
    archive = Archive(spark, folder)
    bronze = create_scratch_warehouse(spark).bronze("sales")
    schema_ddl = f"{SALE_COLUMNS}, run_at timestamp, load_mark date"
    extract_dfs = [read_or_empty(bronze, schema_ddl)]
    for run_at in archive.arrival_times(_FEED):
        extract_to_bronze(archive.as_of(_FEED, run_at), bronze, now=run_at)
        extract_dfs.append(read_or_empty(bronze, schema_ddl))
    return union_by_name(extract_dfs)


def sales_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver sales after upserting each batch in full, without a date filter."""
    archive = Archive(spark, folder)
    silver = create_scratch_warehouse(spark).silver("sales")
    for run_at in archive.arrival_times(_FEED):
        upsert_sales(silver, archive.delivery(_FEED, run_at), now=run_at)
    return read_or_empty(
        silver, f"{SALE_COLUMNS}, upper_name string, processed_date timestamp"
    )


def sales_load_by_last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver with a last_updated watermark, which captures corrections to old orders."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    for run_at in archive.arrival_times(_FEED):
        source_df = archive.as_of(_FEED, run_at)
        load_sales_increment(
            source_df, warehouse, mark_column="last_updated", now=run_at
        )
    return read_or_empty(
        warehouse.silver("sales"), f"{SALE_COLUMNS}, processed_date timestamp"
    )


def sales_backfill_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver by order date, backfill missed rows and return orders with their merge action."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    for run_at in archive.arrival_times(_FEED):
        load_sales_increment(archive.as_of(_FEED, run_at), warehouse, now=run_at)
    silver = warehouse.silver("sales")
    backfill_sales(archive.read(_FEED), silver)
    columns = StructType.fromDDL(SALE_COLUMNS).names
    return silver.read_merged().select(*columns, col(ACTION).alias("backfill_action"))


def sales_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh monthly revenue after each upsert and return the totals and deltas per run."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    silver = warehouse.silver("sales")
    revenue_table = warehouse.gold("monthly_revenue")
    snapshots_by_run = {}
    for run_at in archive.arrival_times(_FEED):
        upsert_sales(silver, archive.delivery(_FEED, run_at), now=run_at)
        refresh_monthly_revenue(revenue_table, silver)
        snapshots_by_run[run_at] = revenue_table.read()
    if not snapshots_by_run:
        return create_empty_df(spark, StructType.fromDDL(_RESTATEMENT_COLUMNS))
    return compute_restatements(snapshots_by_run)


def sales_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer attributes in silver with consecutive surrogate keys."""
    return _rebuild_dimension(spark, folder, "dim_sales_customers")


def sales_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product attributes in silver with consecutive surrogate keys."""
    return _rebuild_dimension(spark, folder, "dim_sales_products")


def sales_dim_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct payment types in silver with consecutive surrogate keys."""
    return _rebuild_dimension(spark, folder, "dim_sales_payments")


def sales_dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries in silver with consecutive surrogate keys."""
    return _rebuild_dimension(spark, folder, "dim_sales_countries")


def sales_dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver rows without measures, with consecutive surrogate keys ordered by order ID."""
    warehouse = create_scratch_warehouse(spark)
    sales_star.rebuild_order_dimension(_build_silver_sales(spark, folder), warehouse)
    return warehouse.gold(sales_star.ORDER_DIMENSION).read()


def sales_fact_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema and return the fact, with five keys and two measures per order."""
    return _rebuild_star_schema(spark, folder).gold(sales_star.FACT).read()


def sales_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Query the stored star schema for order count and revenue by country and payment type."""
    return _rebuild_star_schema(spark, folder).sql(PAYMENT_MIX)


def sales_sorted_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return all silver sales sorted by customer name and order ID, with row numbers."""
    sales_df = get_latest_sales(Archive(spark, folder).read(_FEED)).drop("inserted_at")
    numbered_df = number_rows(sales_df, ["customer_name", "order_id"], "sort_position")
    return numbered_df.select("sort_position", *sales_df.columns).orderBy(
        "sort_position"
    )


def _build_silver_sales(
    spark: SparkSession, folder: str, *required_columns: str
) -> DataFrame:
    """Build silver sales as if each batch had been upserted at its insert time."""
    sales_df = with_upper_name(
        get_latest_sales(Archive(spark, folder).read(_FEED), *required_columns)
    )
    return sales_df.withColumn("processed_date", col("inserted_at")).drop("inserted_at")


def _rebuild_star_schema(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    silver = warehouse.silver("sales")
    silver.overwrite(_build_silver_sales(spark, folder))
    sales_star.rebuild_sales_star(silver, warehouse)
    return warehouse


def _rebuild_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    silver_df = _build_silver_sales(spark, folder, *sales_star.DIMENSIONS[name].columns)
    return sales_star.rebuild_dimension(
        name, silver_df, create_scratch_warehouse(spark)
    )
