"""Helpers for merging schemas and for casting, reordering and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.names import quoted, resolve_column_names
from starloom.functions.parsing import parse_as


class SchemaConflict(ValueError):
    """Raised when two schemas define different types for the same column."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``. The optimizer removes joins and unions with it."""
    # The optimizer recognises LIMIT 0 as empty, but not range(0).
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` followed by the columns only in ``other``. Names are case-insensitive."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    new_fields = []
    for field in other:
        data_type = field.dataType.simpleString()
        if field.name.lower() not in existing_types:
            new_fields.append(
                StructField(field.name, field.dataType, True, field.metadata)
            )
        elif existing_types[field.name.lower()] != data_type:
            raise SchemaConflict(
                f"Column {field.name} is {existing_types[field.name.lower()]}, not {data_type}"
            )
    return StructType([*schema, *new_fields])


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` by name, with SQL ``CAST`` semantics."""
    source_dtypes = set(df.dtypes)
    return df.select(
        [
            (
                quoted(field.name)
                if (field.name, field.dataType.simpleString()) in source_dtypes
                else col(quoted(field.name)).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like `cast_to_schema`, but parse strings strictly and set unconvertible values to null."""

    def convert_column(name: str, field: StructField) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        convert = parse_as if is_string else Column.try_cast
        return convert(col(quoted(name)), field.dataType).alias(field.name)

    return df.select(
        *map(convert_column, resolve_column_names(df.columns, schema.names), schema)
    )


def reorder_columns(df: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Reorder the columns in ``column_order``, skipping missing ones and leaving others in place."""
    ordered_names = iter([name for name in column_order if name in df.columns])
    return df.select(
        [
            quoted(next(ordered_names) if name in column_order else name)
            for name in df.columns
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `union_by_name`, but prepend ``label_col`` to identify each row's source DataFrame."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
