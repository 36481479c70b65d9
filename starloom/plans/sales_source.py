"""The wide, append-only table into which the sales system inserts new and changed orders."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.operators.quality import get_invalid_rows, max_length, passes_rules
from starloom.operators.shapes import cast_to_schema
from starloom.sources.schemas import SALE_COLUMNS, SALE_TEXT_LENGTHS
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark

log = logging.getLogger(__name__)

_MAX_LENGTH = "max_length"


def create_sales_source(table: VersionedTable) -> None:
    """Create the empty table if it does not exist.

    Parquet has no ``varchar(n)``, so string length limits are stored in the schema metadata.
    """
    schema = StructType.fromDDL(SALE_COLUMNS)
    for name, max_chars in SALE_TEXT_LENGTHS.items():
        schema[name].metadata[_MAX_LENGTH] = max_chars
    table.create(schema)


def insert_batch(
    table: VersionedTable,
    batch_df: DataFrame,
    quarantine_table: VersionedTable,
    *,
    mark: Watermark | None = None
) -> int:
    """Cast a batch to the table's schema, append it, and return the number of rejected rows.

    Strings are never truncated: a row that exceeds a length limit is written in full to
    ``quarantine_table``, along with the names of the failed columns.
    """
    current_version = table.version()
    if current_version.has_reached(mark):
        return 0
    schema = current_version.schema
    rules = [
        max_length(field.name, field.metadata[_MAX_LENGTH])
        for field in schema
        if _MAX_LENGTH in field.metadata
    ]
    typed_df = cast_to_schema(batch_df, schema)
    # Write rejected rows first, so that a failure between the two writes cannot lose them.
    rejected_count = quarantine_table.append(
        get_invalid_rows(typed_df, rules), mark=mark
    ).rows_inserted
    table.append(typed_df.where(passes_rules(rules)), mark=mark)
    if rejected_count:
        log.warning(
            "%d rows have over-long text; see %s",
            rejected_count,
            quarantine_table.location,
        )
    return rejected_count
