"""Maintain a versioned table from CSV exports: load it, correct rows and merge change files."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from starloom.sources.csv_exports import read_export
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Correction:
    """Column assignments to apply to rows matching ``condition``."""

    condition: Column
    assignments: Mapping[str, Column]


def load_sheet(
    export_path: str, table: VersionedTable, schema: StructType | None = None
) -> Version:
    """Overwrite the table with a CSV export, inferring types unless ``schema`` is given."""
    return table.overwrite(read_export(table.spark, export_path, schema))


def apply_corrections(table: VersionedTable, corrections: Sequence[Correction]) -> None:
    """Commit each correction as a separate table version, even if it matches no rows."""
    for correction in corrections:
        table.update(correction.condition, correction.assignments)


def apply_change_file(
    changes_path: str,
    table: VersionedTable,
    on: Sequence[str],
    latest_by: Sequence[str] | None = None,
) -> Version:
    """Merge a CSV export of updated and new rows, read with the table's schema.

    Its headers may be spelled differently as long as they normalize to the table's column names.
    """
    changes_df = read_export(table.spark, changes_path, table.version().schema)
    return table.merge(changes_df, on, latest_by=latest_by)


def maintain_sheet_table(
    export_path: str,
    changes_path: str,
    table: VersionedTable,
    *,
    on: Sequence[str],
    latest_by: Sequence[str] | None = None,
    schema: StructType | None = None,
    corrections: Sequence[Correction] = (),
) -> Version:
    """Load an export, apply the corrections, merge the changes and log the table's details."""
    load_sheet(export_path, table, schema)
    apply_corrections(table, corrections)
    version = apply_change_file(changes_path, table, on, latest_by)
    details = table.detail().first().asDict()
    log.info("Version %d of %s: %s", version.number, table.location, details)
    return version
