"""Strict parsing of strings into numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from starloom.functions.times import parse_instant

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d *\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values.

    Spaces around a number or date are ignored. Unlike a cast, this rejects ``NaN``, ``1.5f``,
    out-of-range numbers and partial dates, regardless of the session's ANSI mode.
    """
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_DECIMAL_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), value)
    return value
