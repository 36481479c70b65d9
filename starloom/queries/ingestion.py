"""Queries that ingest files from landing folders into bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.rescue import cast_with_rescue, get_rescued_column_names
from starloom.operators.shapes import union_with_labels
from starloom.plans.entities import DELIVERED_AT, ENTITIES
from starloom.plans.file_warehouse import ingest_entities
from starloom.queries.trial import (
    replay_deliveries,
    create_scratch_warehouse,
    read_or_empty,
)
from starloom.reports.file_audits import column_coverage, count_rows_per_run
from starloom.scratch import create_scratch_folder
from starloom.sources.archive import Archive, write_to_landing, select_populated_columns
from starloom.sources.schemas import DELIVERED_ORDER_COLUMNS, ORDER_COLUMNS
from starloom.streaming.ingest import ingest_files

_LINEAGE_COLUMNS = "_ingested_at timestamp, _source_file string"


def bronze_ingest_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all four entities after each delivery and count the bronze rows added per run."""
    landing_dir = create_scratch_folder(spark, "landing")
    warehouse = create_scratch_warehouse(spark)
    entity_names = [entity.name for entity in ENTITIES]
    run_times = []
    for run_at in replay_deliveries(Archive(spark, folder), landing_dir, ENTITIES):
        ingest_entities(landing_dir, warehouse, ENTITIES, now=run_at)
        run_times.append(run_at)
    bronze_dfs = {
        name: read_or_empty(warehouse.bronze(name), _LINEAGE_COLUMNS)
        for name in entity_names
    }
    return union_with_labels(
        "entity",
        {
            name: count_rows_per_run(bronze_dfs[name], run_times)
            for name in entity_names
        },
    )


def bronze_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze orders with lineage after one run per delivery and a final no-op run."""
    archive = Archive(spark, folder)
    landing_dir = create_scratch_folder(spark, "landing")
    bronze = create_scratch_warehouse(spark).bronze("orders")
    for run_at in archive.replay({"order_drops": landing_dir}):
        ingest_files(landing_dir, bronze, now=run_at)
    ingest_files(landing_dir, bronze)
    return read_or_empty(bronze, f"{ORDER_COLUMNS}, {_LINEAGE_COLUMNS}")


def landing_schema_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deliveries with schema drift and report column coverage after each run."""
    archive = Archive(spark, folder)
    landing_dir = create_scratch_folder(spark, "landing")
    bronze = create_scratch_warehouse(spark).bronze("orders")
    for run_at in archive.arrival_times("drifted_order_drops"):
        write_to_landing(
            select_populated_columns(archive.delivery("drifted_order_drops", run_at)),
            landing_dir,
        )
        ingest_files(landing_dir, bronze, now=run_at)
    bronze_df = (
        bronze.read() if bronze.exists() else read_or_empty(bronze, _LINEAGE_COLUMNS)
    )
    return column_coverage(bronze_df.drop(DELIVERED_AT))


def rescue_misfit_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cast orders to the expected schema, rescuing failed casts and unknown columns as JSON."""
    drifted_df = Archive(spark, folder).read("drifted_order_drops")
    return cast_with_rescue(drifted_df, StructType.fromDDL(DELIVERED_ORDER_COLUMNS))


def stream_mixed_schema_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest typed and all-string order files together and list each row's rescued columns."""
    source_glob = Archive(spark, folder).pattern("order_drops", "drifted_order_drops")
    bronze = create_scratch_warehouse(spark).bronze("orders")
    expected_schema = StructType.fromDDL(DELIVERED_ORDER_COLUMNS)
    ingest_files(source_glob, bronze, expected_schema, new_columns=False)
    return bronze.read().select(
        *expected_schema.names, get_rescued_column_names().alias("rescued_columns")
    )
