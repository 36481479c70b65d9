"""Queries that build the silver tables, the two SCD Type 1 dimensions and the order fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.money import register_discount_function
from starloom.functions.times import instant
from starloom.operators.dimensions import CREATED
from starloom.operators.latest import prune_columns_for_dedup
from starloom.operators.numbering import sparse_keys
from starloom.operators.shapes import union_with_labels
from starloom.plans.entities import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    DELIVERED_AT,
    DIMENSION_ENTITIES,
    ENTITIES,
    ORDERS,
    PRODUCT_DIMENSION,
    PRODUCTS,
    REGIONS,
    Entity,
    clean_customers,
    clean_orders,
    get_raw_columns,
)
from starloom.plans.file_warehouse import (
    load_entities,
    load_file_warehouse,
    publish_silver,
    reset_entities,
)
from starloom.plans.order_star import (
    enrich_orders,
    dimension_table,
    fact_table,
    load_dimension,
    load_fact,
    repair_fact_keys,
    read_dimension_members,
    upsert_fact,
)
from starloom.queries.trial import (
    FEEDS,
    backfill_dimensions,
    later_runs_go_on,
    replay_deliveries,
    create_scratch_warehouse,
    read_or_empty,
)
from starloom.reports.file_audits import compare_surrogate_keys
from starloom.scratch import create_scratch_folder
from starloom.sources.archive import Archive

CUSTOMER_COLUMNS = """
    DimCustomerKey bigint, customer_id bigint, email string, city string, segment string,
    region_id bigint, domains string, full_name string,
    create_date timestamp, update_date timestamp"""
PRODUCT_COLUMNS = """
    DimProductsKey bigint, product_id bigint, product_name string, category string, brand string,
    description string, price double, discounted_price double,
    create_date timestamp, update_date timestamp"""
FACT_COLUMNS = """
    order_id bigint, order_date timestamp, year int, quantity int, total_amount double,
    DimCustomerKey bigint, DimProductsKey bigint, delivered_at timestamp"""

PREVIEW_ROWS = 20


def file_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file pipeline after each delivery and return the final fact with names and prices."""
    landing_dir = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    for run_at in replay_deliveries(Archive(spark, folder), landing_dir, ENTITIES):
        with later_runs_go_on(run_at):
            load_file_warehouse(landing_dir, warehouse, now=run_at)
    return enrich_orders(
        read_or_empty(fact_table(warehouse), FACT_COLUMNS).drop(DELIVERED_AT),
        read_or_empty(dimension_table(warehouse, CUSTOMERS), CUSTOMER_COLUMNS),
        read_or_empty(dimension_table(warehouse, PRODUCTS), PRODUCT_COLUMNS),
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver customers with the email domain added and first and last names combined."""
    return _build_silver(spark, folder, CUSTOMERS)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver orders with the order date parsed as a timestamp and a year column added."""
    return _build_silver(spark, folder, ORDERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver products with the price after the standard discount."""
    return _build_silver(spark, folder, PRODUCTS)


def silver_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver regions, unchanged from bronze."""
    return _build_silver(spark, folder, REGIONS)


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after one load per delivery."""
    return _build_dimension(spark, folder, CUSTOMERS, CUSTOMER_COLUMNS)


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after one load per delivery."""
    return _build_dimension(spark, folder, PRODUCTS, PRODUCT_COLUMNS)


def gold_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from deliveries that pass the quality gate, with keys as of delivery time."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    members = backfill_dimensions(archive, warehouse)
    fact = fact_table(warehouse)
    for run_at in archive.arrival_times("order_drops"):
        exists_at_run = col(CREATED) <= instant(run_at)
        existing_members = {
            dimension: df.where(exists_at_run) for dimension, df in members.items()
        }
        with later_runs_go_on(run_at):
            load_fact(
                fact,
                clean_orders(archive.delivery("order_drops", run_at)),
                existing_members,
            )
    return read_or_empty(fact, FACT_COLUMNS)


def fact_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders with keys as of delivery time, then backfill late-arriving dimension keys."""
    archive = Archive(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    members = backfill_dimensions(archive, warehouse)
    fact = fact_table(warehouse)
    orders_df = archive.read("order_drops")
    upsert_fact(fact, clean_orders(orders_df), members, as_of=DELIVERED_AT)
    return repair_fact_keys(fact, orders_df, members).selectExpr(
        "order_id",
        "DimCustomerKey",
        "DimProductsKey",
        "DimCustomerKey_repaired AS customer_repaired",
        "DimProductsKey_repaired AS product_repaired",
    )


def warehouse_reset_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load both dimensions incrementally, reset and fully reload them, and map old keys to new."""
    landing_dir = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    for run_at in replay_deliveries(
        Archive(spark, folder), landing_dir, DIMENSION_ENTITIES
    ):
        load_entities(landing_dir, warehouse, DIMENSION_ENTITIES, now=run_at)
    old_members = read_dimension_members(warehouse)
    reset_entities(warehouse, DIMENSION_ENTITIES)
    load_entities(landing_dir, warehouse, DIMENSION_ENTITIES)
    new_members = read_dimension_members(warehouse)

    def build_key_mapping(entity: Entity) -> DataFrame:
        dimension = entity.dimension
        bronze = warehouse.bronze(entity.name)
        natural_keys_df = read_or_empty(bronze, f"{entity.key} bigint")
        return compare_surrogate_keys(
            dimension, old_members[dimension], new_members[dimension], natural_keys_df
        )

    return union_with_labels(
        "dimension",
        {entity.plural: build_key_mapping(entity) for entity in DIMENSION_ENTITIES},
    )


def dim_customers_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 customers with the lowest surrogate keys, without assigning all the keys."""
    customers_df = Archive(spark, folder).read("customer_drops")
    preview_columns = ["first_name", "last_name", "email"]
    pruned_df = prune_columns_for_dedup(
        customers_df, [CUSTOMERS.key], [DELIVERED_AT], preview_columns
    )
    members_df = CUSTOMER_DIMENSION.offered(
        pruned_df, [DELIVERED_AT], col(DELIVERED_AT)
    )
    preview_df = CUSTOMER_DIMENSION.preview(members_df, PREVIEW_ROWS)
    return clean_customers(preview_df).select(
        "DimCustomerKey", "customer_id", "email", "full_name"
    )


def product_sparse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product a unique, non-consecutive surrogate key."""
    products_df = PRODUCTS.current(Archive(spark, folder).read("product_drops"))
    attributes_df = products_df.select("product_id", "product_name", "price")
    return sparse_keys(attributes_df, PRODUCT_DIMENSION.surrogate_key)


def sql_discount_function(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unrounded discounted prices by calling a SQL UDF on a temp view of the products."""
    register_discount_function(spark, "apply_discount")
    Archive(spark, folder).read("product_drops").createOrReplaceTempView(
        "delivered_products"
    )
    return spark.sql("""
        SELECT product_id, price, apply_discount(price) AS discounted_price
        FROM delivered_products""")


def _build_silver(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    bronze_df = Archive(spark, folder).read(FEEDS[entity])
    silver_df = publish_silver(create_scratch_warehouse(spark), entity, bronze_df)
    output_columns = silver_df.drop(*get_raw_columns(silver_df)).columns
    column_order = dict.fromkeys(bronze_df.columns + output_columns)
    return silver_df.select([name for name in column_order if name in output_columns])


def _build_dimension(
    spark: SparkSession, folder: str, entity: Entity, schema_ddl: str
) -> DataFrame:
    archive = Archive(spark, folder)
    table = dimension_table(create_scratch_warehouse(spark), entity)
    for run_at in archive.arrival_times(FEEDS[entity]):
        silver_df = entity.clean(archive.delivery(FEEDS[entity], run_at))
        load_dimension(table, entity.dimension, silver_df, instant(run_at))
    return read_or_empty(table, schema_ddl)
