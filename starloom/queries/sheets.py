"""Queries for a versioned table of customer purchases, maintained from two CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.operators.changes import ACTION, diff_rows
from starloom.operators.shapes import union_with_labels
from starloom.plans.sheets import (
    Correction,
    apply_change_file,
    apply_corrections,
    load_sheet,
    maintain_sheet_table,
)
from starloom.scratch import create_scratch_folder
from starloom.sources.archive import Archive
from starloom.sources.csv_exports import profile_types, read_raw_fields
from starloom.sources.schemas import SHEET_COLUMNS
from starloom.sources.tables import VersionedTable

# Corrected Units_Sold values by customer ID, applied in order after the initial load.
CORRECTED_UNITS = {"C-100001": 50, "C-100002": 100}

_BASE = "sheet_lines"
_CHANGES = "sheet_change_lines"
_MERGE_KEY = ["Cust_ID"]
_LATEST_BY = ["Order_Date"]


def sheet_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table after the initial load, both corrections and the change file merge."""
    return _create_maintained_table(spark, folder).read()


def sheet_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maintenance job's four commits with their row counts."""
    return _create_maintained_table(spark, folder).history()


def sheet_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base export into a typed table with sanitized column names."""
    return create_base_table(spark, folder).read()


def sheet_inferred_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base export into a table using schema inference."""
    table = VersionedTable(spark, create_scratch_folder(spark, "sheet"))
    load_sheet(_export_feed(spark, folder, _BASE), table)
    return table.read()


def sheet_table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded table's format, schema, row count, file count and size in bytes."""
    return create_base_table(spark, folder).detail()


def sheet_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table after applying both corrections."""
    return _create_corrected_table(spark, folder).read()


def sheet_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Commit both corrections, then time travel to version 1, which includes only the first."""
    return _create_corrected_table(spark, folder).read(version=1)


def sheet_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change file into the table and return each row with its merge action."""
    return (
        _create_merged_table(spark, folder)
        .read_merged()
        .withColumnRenamed(ACTION, "merge_action")
    )


def sheet_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose occurrence count differs before and after the merge."""
    table = _create_merged_table(spark, folder)
    return diff_rows(table.read(version=0), table.read(version=1))


def sheet_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export's column types and count values that don't match the table schema."""
    expected_schema = StructType.fromDDL(SHEET_COLUMNS)
    profiles = {
        feed: profile_types(
            read_raw_fields(spark, _export_feed(spark, folder, feed)), expected_schema
        )
        for feed in (_BASE, _CHANGES)
    }
    return union_with_labels("source_table", profiles)


def create_base_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Create a scratch table with the base export as version 0."""
    table = VersionedTable(spark, create_scratch_folder(spark, "sheet"))
    load_sheet(
        _export_feed(spark, folder, _BASE), table, StructType.fromDDL(SHEET_COLUMNS)
    )
    return table


def _create_corrected_table(spark: SparkSession, folder: str) -> VersionedTable:
    table = create_base_table(spark, folder)
    apply_corrections(table, _build_corrections())
    return table


def _create_merged_table(spark: SparkSession, folder: str) -> VersionedTable:
    table = create_base_table(spark, folder)
    apply_change_file(
        _export_feed(spark, folder, _CHANGES), table, _MERGE_KEY, _LATEST_BY
    )
    return table


def _create_maintained_table(spark: SparkSession, folder: str) -> VersionedTable:
    table = VersionedTable(spark, create_scratch_folder(spark, "sheet"))
    maintain_sheet_table(
        _export_feed(spark, folder, _BASE),
        _export_feed(spark, folder, _CHANGES),
        table,
        on=_MERGE_KEY,
        latest_by=_LATEST_BY,
        schema=StructType.fromDDL(SHEET_COLUMNS),
        corrections=_build_corrections(),
    )
    return table


def _build_corrections() -> list[Correction]:
    return [
        Correction(col("Cust_ID") == customer_id, {"Units_Sold": lit(units)})
        for customer_id, units in CORRECTED_UNITS.items()
    ]


def _export_feed(spark: SparkSession, folder: str, feed: str) -> str:
    export_dir = create_scratch_folder(spark, "export")
    Archive(spark, folder).export_csv(feed, export_dir)
    return export_dir
