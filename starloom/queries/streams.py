"""Queries that run the streaming loads directly against the archive's feeds."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.entities import CUSTOMERS, DELIVERED_AT
from starloom.plans.order_star import dimension_table, fact_table
from starloom.queries.order_star import CUSTOMER_COLUMNS, FACT_COLUMNS
from starloom.queries.trial import (
    backfill_dimensions,
    create_scratch_warehouse,
    read_or_empty,
)
from starloom.sources.archive import Archive
from starloom.streaming import loads

_SILVER_ORDER_COLUMNS = """
    order_id bigint, customer_id bigint, product_id bigint, order_date timestamp,
    quantity int, total_amount double, delivered_at timestamp, year int"""


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream valid orders into silver and quarantine invalid rows."""
    warehouse = create_scratch_warehouse(spark)
    silver = warehouse.silver("orders")
    quarantine = warehouse.silver("quarantined_orders")
    loads.route_orders(Archive(spark, folder).stream("order_drops"), silver, quarantine)
    return read_or_empty(silver, _SILVER_ORDER_COLUMNS)


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the order stream, dropping exact duplicates and keeping corrections."""
    table = create_scratch_warehouse(spark).silver("distinct_orders")
    loads.append_deduplicated(
        Archive(spark, folder).stream("order_drops").drop(DELIVERED_AT), table
    )
    return table.read()


def stream_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer stream into the customer dimension."""
    table = dimension_table(create_scratch_warehouse(spark), CUSTOMERS)
    loads.upsert_dimension_stream(
        Archive(spark, folder).stream("customer_drops"), CUSTOMERS, table
    )
    return read_or_empty(table, CUSTOMER_COLUMNS)


def stream_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order stream into the fact, resolving keys against fully loaded dimensions."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    members = backfill_dimensions(archive, warehouse)
    fact = fact_table(warehouse)
    loads.upsert_fact_stream(archive.stream("order_drops"), fact, members)
    return read_or_empty(fact, FACT_COLUMNS)


def stream_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the sales stream into silver, keeping the latest version of each order."""
    silver = create_scratch_warehouse(spark).silver("sales")
    loads.upsert_sales_stream(Archive(spark, folder).stream("sales_source"), silver)
    return silver.read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality counts per delivery after processing the entire order stream."""
    metrics_table = create_scratch_warehouse(spark).gold("order_quality")
    loads.monitor_quality(Archive(spark, folder).stream("order_drops"), metrics_table)
    return metrics_table.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily order count, units and revenue from a stream that includes corrections."""
    warehouse = create_scratch_warehouse(spark)
    orders_table = warehouse.silver("counted_orders")
    revenue_table = warehouse.gold("daily_revenue")
    loads.maintain_daily_revenue(
        Archive(spark, folder).stream("order_drops"), orders_table, revenue_table
    )
    return revenue_table.read()
