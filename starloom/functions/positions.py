"""Decode ``monotonically_increasing_id()`` values using their documented bit layout."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftright

_ROW_BITS = 33


def get_partition_id(row_id: Column) -> Column:
    """Return the ID of the partition in which the row ID was generated."""
    return shiftright(row_id, _ROW_BITS).cast("int")


def get_partition_offset(row_id: Column) -> Column:
    """Return the row's zero-based offset in the partition where its ID was generated."""
    return row_id.bitwiseAND((1 << _ROW_BITS) - 1)
