"""Handle schema drift by casting to an expected schema and rescuing values that do not fit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, DataType, StructType

from starloom.functions.names import quoted
from starloom.functions.parsing import parse_as

RESCUED_DATA_COLUMN = "_rescued_data"


def cast_with_rescue(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` and append `RESCUED_DATA_COLUMN`.

    A value that cannot be converted becomes null. It is preserved in `RESCUED_DATA_COLUMN`, a JSON
    object mapping column names to original values, along with the non-null values of columns not
    in ``schema``. `RESCUED_DATA_COLUMN` is null if nothing was rescued. Columns missing from
    ``df`` are filled with nulls.
    """
    expected_types = {field.name.lower(): field.dataType for field in schema}
    typed_cols: dict[str, Column] = {}
    rescued_cols: dict[str, Column] = {}
    temp_cols: dict[str, Column] = {}
    for index, field in enumerate(df.schema):
        source_col = col(quoted(field.name))
        target_type = expected_types.get(field.name.lower())
        if target_type is None:
            rescued_cols[field.name] = source_col
        elif target_type.simpleString() == field.dataType.simpleString():
            typed_cols[field.name.lower()] = source_col
        else:
            temp_cols[f"_typed_{index}"] = _convert(
                source_col, field.dataType, target_type
            )
            typed_cols[field.name.lower()] = col(f"_typed_{index}")
            rescued_cols[field.name] = when(isnull(f"_typed_{index}"), source_col)

    null_col = lit(None)
    output_cols = [
        typed_cols.get(field.name.lower(), null_col)
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return df.withColumns(temp_cols).select(
        *output_cols, _as_json(rescued_cols).alias(RESCUED_DATA_COLUMN)
    )


def get_rescued_column_names() -> Column:
    """Return a row's rescued column names as a comma-separated string, or null if there are none."""
    return array_join(json_object_keys(RESCUED_DATA_COLUMN), ",")


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    # Parse via string so that 2.5 is rescued in an integer column; a cast would truncate it to 2.
    if isinstance(source_type, AtomicType) and isinstance(target_type, AtomicType):
        return parse_as(value.cast("string"), target_type)
    return lit(None).cast(target_type)


def _as_json(values: dict[str, Column]) -> Column:
    if not values:
        return lit(None).cast("string")
    has_non_null = coalesce(
        *[when(value.isNotNull(), True) for value in values.values()]
    )
    record = struct(*[value.alias(name) for name, value in values.items()])
    return when(has_non_null, to_json(record, {"ignoreNullFields": "true"}))
