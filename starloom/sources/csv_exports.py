"""Read CSV exports with inconsistent headers and values that may not match their column type."""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.names import clean_headers, quoted
from starloom.functions.parsing import parse_as
from starloom.operators.shapes import conform_to_schema

# Types tried during schema inference, narrowest first. The fallback is string.
CANDIDATE_TYPES = (IntegerType(), LongType(), DoubleType(), DateType())


def read_raw_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as string columns with normalized names.

    ``path`` is a file, or a directory of files with the same header. Lines that are empty or only
    spaces are skipped, extra fields are ignored, and empty or missing fields become null.
    """
    lines_df = spark.read.text(path)
    is_blank = col("value").rlike(r"\A[\x00-\x20]*\z")
    # Spark's header handling renames duplicate columns, which would hide a name collision.
    first_line = lines_df.where(~is_blank).first()
    if first_line is None:
        raise ValueError(f"{path} has no header")
    headers = next(csv.reader([first_line.value]))
    column_names = clean_headers(headers)
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    records_df = spark.read.csv(
        path, string_schema, header=True, escape='"', enforceSchema=False
    )
    # The CSV reader also skips lines of tabs and control characters. Restore them as one-field rows.
    skipped_df = lines_df.where(is_blank & (trim("value") != "")).toDF(column_names[0])
    return records_df.toDF(*column_names).unionByName(
        skipped_df, allowMissingColumns=True
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export and cast it to ``schema``, which by default is inferred from all values.

    A field that cannot be cast becomes null; the rest of its record is kept.
    """
    raw_df = read_raw_fields(spark, path)
    return conform_to_schema(raw_df, schema or infer_schema(raw_df))


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that can represent all values of each string column."""
    inferred = dict(
        profile_types(raw_df).select("column_name", "inferred_type").collect()
    )
    types_by_name = {
        dtype.simpleString(): dtype for dtype in (*CANDIDATE_TYPES, StringType())
    }
    return StructType(
        [StructField(name, types_by_name[inferred[name]]) for name in raw_df.columns]
    )


def profile_types(
    raw_df: DataFrame, expected_schema: StructType | None = None
) -> DataFrame:
    """Return each string column's inferred type, null count and type mismatch count.

    Mismatches are values that cannot be parsed as their type in ``expected_schema``. All columns
    are profiled in a single pass that shuffles only counters.
    """
    expected_types = {
        field.name.lower(): field.dataType for field in expected_schema or ()
    }
    profiles = [_profile_column(name, expected_types) for name in raw_df.columns]
    return raw_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _profile_column(name: str, expected_types: Mapping[str, DataType]) -> Column:
    column = col(quoted(name))
    non_null_count = count(column)

    def count_parsable(dtype: DataType) -> Column:
        return count(parse_as(column, dtype))

    inferred = when(non_null_count == 0, "string")
    for dtype in CANDIDATE_TYPES:
        inferred = inferred.when(
            count_parsable(dtype) == non_null_count, dtype.simpleString()
        )
    return struct(
        lit(name).alias("column_name"),
        inferred.otherwise("string").alias("inferred_type"),
        (count("*") - non_null_count).alias("empty_fields"),
        (
            non_null_count
            - count_parsable(expected_types.get(name.lower(), StringType()))
        ).alias("misfit_fields"),
    )
