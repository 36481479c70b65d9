"""Warehouse maintenance queries: schema drift, named views, delivery rollback and SCD Type 2."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from starloom.functions.times import instant
from starloom.operators.rescue import RESCUED_DATA_COLUMN
from starloom.operators.shapes import create_empty_df, union_by_name
from starloom.plans.customer_history import (
    CUSTOMER_HISTORY,
    load_customer_history,
    store_order_versions,
)
from starloom.plans.entities import (
    CUSTOMERS,
    DELIVERED_AT,
    DIMENSION_ENTITIES,
    ORDERS,
    PRODUCTS,
    clean_orders,
)
from starloom.plans.file_warehouse import load_entities, load_file_warehouse
from starloom.plans.order_star import fact_table
from starloom.plans.withdrawals import withdraw_order_delivery
from starloom.queries.order_star import FACT_COLUMNS
from starloom.queries.trial import (
    FEEDS,
    later_runs_go_on,
    replay_deliveries,
    create_scratch_warehouse,
    read_or_empty,
)
from starloom.reports.file_audits import count_rows_and_duplicate_ids
from starloom.reports.revenue import revenue_per_member
from starloom.scratch import create_scratch_folder
from starloom.sources.archive import Archive

# Extra columns in the schema-drifted order feed, in source column order.
DRIFT_COLUMNS = ("sales_channel", "coupon_code", "gift_note")

_STAR_ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS)
_HISTORY_COLUMNS = """
    CustomerVersionKey bigint, customer_id bigint, first_name string, last_name string,
    email string, city string, segment string, region_id bigint,
    valid_from timestamp, valid_to timestamp"""


def drifted_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed and all-string orders; return the fact table with rescued row counts per order."""
    landing_folder = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    feed_folders = {
        FEEDS[entity]: f"{landing_folder}/{entity.name}" for entity in _STAR_ENTITIES
    }
    feed_folders["drifted_order_drops"] = feed_folders[FEEDS[ORDERS]]
    for now in Archive(spark, folder).replay(feed_folders):
        with later_runs_go_on(now):
            load_file_warehouse(
                landing_folder, warehouse, tie_breakers=DRIFT_COLUMNS, now=now
            )

    schema = StructType.fromDDL(
        FACT_COLUMNS + "".join(f", {n} string" for n in DRIFT_COLUMNS)
    )
    fact = create_empty_df(spark, schema)
    if fact_table(warehouse).exists():
        fact = fact.unionByName(fact_table(warehouse).read(), allowMissingColumns=True)
    bronze = read_or_empty(
        warehouse.bronze(ORDERS.name), f"order_id bigint, {RESCUED_DATA_COLUMN} string"
    )
    rescued_counts = (
        bronze.dropna().groupBy("order_id").agg(count("*").alias("rescued_rows"))
    )
    projected = fact.select(schema.names).drop("year", DELIVERED_AT)
    return projected.join(rescued_counts, "order_id", "left").fillna(
        {"rescued_rows": 0}
    )


def warehouse_tables_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and duplicate IDs via views, after each load and after dropping gold tables."""
    landing_folder = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    prefix, snapshots = f"trial_{uuid4().hex}_", []
    for now in replay_deliveries(
        Archive(spark, folder), landing_folder, _STAR_ENTITIES
    ):
        with later_runs_go_on(now):
            load_file_warehouse(landing_folder, warehouse, now=now)
        warehouse.register_views(prefix)
        snapshots += _read_ids_by_table_name(spark, prefix, now)
    for name, table in warehouse.tables().items():
        if name.startswith("gold_"):
            table.drop()
    warehouse.register_views(prefix)
    counts = count_rows_and_duplicate_ids(
        union_by_name(snapshots + _read_ids_by_table_name(spark, prefix, None))
    )
    not_dropped = isnotnull("run_at") | (col("layer") != "gold")
    measures = ("row_count", "repeated_ids")
    return counts.withColumns({name: when(not_dropped, col(name)) for name in measures})


def order_delivery_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Load all data, roll back the second-to-last order delivery and report outcomes per order."""
    archive = Archive(spark, folder)
    landing_folder = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    for now in replay_deliveries(archive, landing_folder, _STAR_ENTITIES):
        load_entities(landing_folder, warehouse, DIMENSION_ENTITIES, now=now)
    load_file_warehouse(landing_folder, warehouse, unresolved_limit=1)
    fact_before = read_or_empty(
        fact_table(warehouse), f"order_id bigint, {DELIVERED_AT} timestamp"
    )
    for delivered_at in archive.arrival_times(FEEDS[ORDERS])[-2:-1]:
        withdraw_order_delivery(warehouse, delivered_at)

    fact_after = read_or_empty(fact_table(warehouse), FACT_COLUMNS).drop("year")
    action = (
        when(isnull(DELIVERED_AT), "removed")
        .when(col(DELIVERED_AT) == col("was_delivered_at"), "kept")
        .otherwise("reverted")
    )
    joined = fact_before.toDF("order_id", "was_delivered_at").join(
        fact_after, "order_id", "left"
    )
    return joined.select(*fact_after.columns, action.alias("withdrawal_action"))


def customer_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SCD Type 2 customer version with the order totals for its validity period."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    history_table = warehouse.gold("customer_history")
    orders_table = warehouse.gold("orders_by_version")
    for now in archive.arrival_times(FEEDS[CUSTOMERS]):
        load_customer_history(history_table, archive.delivery(FEEDS[CUSTOMERS], now))
    versions = read_or_empty(history_table, _HISTORY_COLUMNS)
    store_order_versions(
        orders_table, clean_orders(archive.read(FEEDS[ORDERS])), versions
    )
    return revenue_per_member(
        orders_table.read(), versions, CUSTOMER_HISTORY.surrogate_key
    )


def _read_ids_by_table_name(
    spark: SparkSession, prefix: str, now: datetime | None
) -> list[DataFrame]:
    """Read IDs for `count_rows_and_duplicate_ids`. A zero-count row covers any missing table."""
    run_at = (instant(now) if now else lit(None).cast("timestamp")).alias("run_at")
    id_dfs = []
    for entity in _STAR_ENTITIES:
        gold_name = f"{'dim' if entity.dimension else 'fact'}_{entity.plural}"
        for layer, table in {
            "bronze": entity.name,
            "silver": entity.plural,
            "gold": gold_name,
        }.items():
            view_name = f"{prefix}{layer}_{table}"
            query = "SELECT bigint(NULL) AS id, 0 AS copies"
            if spark.catalog.tableExists(view_name):
                query += f" UNION ALL SELECT {entity.key}, 1 FROM {view_name}"
            labels = lit(layer).alias("layer"), lit(entity.name).alias("entity")
            id_dfs.append(spark.sql(query).select(run_at, *labels, "*"))
    return id_dfs
