"""Data quality checks and audits of how the loads process delivered rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starloom.operators.quality import find_duplicate_keys, count_issues, passes_rules
from starloom.operators.shapes import union_with_labels
from starloom.plans import sales_star
from starloom.plans.entities import (
    CUSTOMERS,
    DIMENSION_ENTITIES,
    ORDER_RULES,
    ORDERS,
    PRODUCTS,
)
from starloom.plans.order_star import split_orders
from starloom.plans.sales_warehouse import get_latest_sales
from starloom.queries.trial import FEEDS, create_scratch_warehouse
from starloom.reports import file_audits, sales_audits
from starloom.sources.archive import Archive


def order_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows that fail each validation rule."""
    return count_issues(Archive(spark, folder).read("order_drops"), ORDER_RULES)


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid orders separately; return invalid rows with their failed columns."""
    warehouse = create_scratch_warehouse(spark)
    valid_table = warehouse.silver("valid_orders")
    quarantine_table = warehouse.silver("quarantined_orders")
    split_orders(
        Archive(spark, folder).read("order_drops"), valid_table, quarantine_table
    )
    return quarantine_table.read()


def duplicate_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order ids, most frequent first."""
    return find_duplicate_keys(Archive(spark, folder).read("order_drops"), "order_id")


def unresolved_key_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's unresolved dimension key counts and whether the fact load may proceed."""
    archive = Archive(spark, folder)
    source_dfs = {entity: archive.read(FEEDS[entity]) for entity in DIMENSION_ENTITIES}
    return file_audits.unresolved_key_history(archive.read("order_drops"), source_dfs)


def unresolved_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving or missing customers and products referenced by orders."""
    archive = Archive(spark, folder)
    orders_df = archive.read("order_drops")
    late_members = {
        entity.plural: file_audits.find_late_arriving_members(
            orders_df, entity.dimension, archive.read(FEEDS[entity])
        )
        for entity in DIMENSION_ENTITIES
    }
    return union_with_labels("dimension", late_members)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each delivery's bronze row count into rejected, superseded and present in gold."""
    archive = Archive(spark, folder)
    validity_conditions = {
        CUSTOMERS: isnotnull(CUSTOMERS.key),
        PRODUCTS: isnotnull(PRODUCTS.key),
        ORDERS: passes_rules(ORDER_RULES),
    }
    reconciliations = {
        entity.name: file_audits.reconcile_layers(
            archive.read(FEEDS[entity]), entity.key, is_valid
        )
        for entity, is_valid in validity_conditions.items()
    }
    return union_with_labels("entity", reconciliations)


def dimension_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report new, existing and absent members and assigned surrogate keys per dimension load."""
    archive = Archive(spark, folder)
    load_audits = {
        entity.plural: file_audits.audit_dimension_loads(
            archive.read(FEEDS[entity]), entity.key
        )
        for entity in DIMENSION_ENTITIES
    }
    return union_with_labels("dimension", load_audits)


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer attributes overwritten by each SCD Type 1 load."""
    customers_df = Archive(spark, folder).read("customer_drops")
    return file_audits.find_attribute_changes(customers_df, CUSTOMERS.key)


def merge_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that appear more than once within a single sales increment."""
    return sales_audits.find_merge_conflicts(
        Archive(spark, folder).read("sales_source")
    )


def sales_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders inserted, changed, rewritten unchanged or untouched by each silver upsert."""
    return sales_audits.count_merge_outcomes(
        Archive(spark, folder).read("sales_source")
    )


def watermark_missed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders left missing or stale when loading with an order date watermark."""
    return sales_audits.find_missed_by_watermark(
        Archive(spark, folder).read("sales_source")
    )


def sales_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product ids that have multiple rows in the rebuilt dimensions."""
    attribute_columns = [
        "customer_name",
        "customer_email",
        "product_name",
        "product_category",
    ]
    silver_df = get_latest_sales(
        Archive(spark, folder).read("sales_source"), *attribute_columns
    )
    conflicts = {
        name: sales_star.DIMENSIONS[f"dim_sales_{name}"].conflicts(silver_df)
        for name in ("customers", "products")
    }
    return union_with_labels("dimension", conflicts)
