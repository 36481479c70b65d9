"""Incrementally ingest Parquet files from a landing directory into a bronze table."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.times import instant, resolve_load_time, to_micros
from starloom.operators.rescue import RESCUED_DATA_COLUMN, cast_with_rescue
from starloom.operators.shapes import union_by_name
from starloom.sources import files
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark
from starloom.streaming.batches import drain

# Lineage columns of a bronze row: source file, ingestion timestamp and batch ID.
LINEAGE_COLUMNS = SOURCE_FILE, INGESTED_AT, INGEST_BATCH = (
    "_source_file",
    "_ingested_at",
    "_ingest_batch",
)

# Field metadata key for when a column was first seen, in microseconds since the Unix epoch.
FIRST_SEEN = "first_seen_micros"

_STREAM_OPTIONS = {
    **files.MAX_FILE_AGE_OPTIONS,
    "pathGlobFilter": "*.parquet",
    "recursiveFileLookup": "true",
    "maxFilesPerTrigger": "10000",
}
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STREAM_NAME = "ingest"


def ingest_files(
    landing_path: str,
    bronze: VersionedTable,
    expected_schema: StructType | None = None,
    *,
    new_columns: bool = True,
    now: datetime | None = None,
) -> int:
    """Append each new file once, with lineage columns, and return the number of rows added.

    A column's type comes from the table, then ``expected_schema``, then the files that introduce
    it, falling back to string if those files conflict. Values that cannot be cast are rescued; see
    `cast_with_rescue`. Columns are never dropped. If ``new_columns`` is False, only columns in
    ``expected_schema`` are added, and the values of other new columns are rescued too.

    A Parquet stream fails on a file whose types differ from the stream's schema, so this streams
    the directory listing instead and opens only the files in each batch.
    """
    spark, now = bronze.spark, resolve_load_time(now)
    if not files.list_matching_names(spark, landing_path):
        return 0

    def append_batch(files_df: DataFrame, mark: Watermark) -> None:
        current = bronze.current()
        if current.has_reached(mark) or not (
            source_dfs := _scan_batch_files(spark, files_df)
        ):
            return
        schema = _evolve_schema(
            get_landing_schema(current.schema), [expected_schema or StructType()], now
        )
        if new_columns:
            schema = _evolve_schema(
                schema, [get_landing_schema(df.schema) for df in source_dfs], now
            )
        schema = StructType([*schema, StructField(SOURCE_FILE, StringType())])
        batch_df = union_by_name(
            cast_with_rescue(
                df.withColumn(SOURCE_FILE, col("_metadata.file_path")), schema
            )
            for df in source_dfs
        )
        batch_id = lit(mark.position).cast("bigint")
        bronze.append(
            batch_df.withColumns({INGESTED_AT: instant(now), INGEST_BATCH: batch_id}),
            mark=mark,
        )

    initial_version = bronze.current()
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    stream_df = reader.options(**_STREAM_OPTIONS).load(landing_path)
    drain(
        stream_df.select("path", "_metadata.file_path"),
        _STREAM_NAME,
        bronze,
        append_batch,
    )
    return bronze.current().rows_total - initial_version.rows_total


def get_landing_schema(bronze_schema: StructType) -> StructType:
    """Return a bronze schema without the lineage and rescued data columns."""
    return StructType(
        [
            field
            for field in bronze_schema
            if field.name not in (*LINEAGE_COLUMNS, RESCUED_DATA_COLUMN)
        ]
    )


def is_loaded_into(target: VersionedTable) -> Column:
    """Return a predicate for rows whose ingestion batch is already loaded into ``target``."""
    return col(INGEST_BATCH) <= target.current().marks.get(_STREAM_NAME, -1)


def get_pending_rows(
    source: VersionedTable, target: VersionedTable
) -> tuple[DataFrame, Watermark]:
    """Return the ``source`` rows not yet loaded into ``target``, and the watermark to commit."""
    version = source.version()
    mark = Watermark(_STREAM_NAME, version.marks[_STREAM_NAME])
    if target.current().marks.get(_STREAM_NAME, -1) > mark.position:
        raise RuntimeError(
            f"{source.location} was reloaded; drop {target.location} as well"
        )
    return source.read(version.number).where(~is_loaded_into(target)), mark


def _evolve_schema(
    base_schema: StructType, incoming_schemas: Sequence[StructType], now: datetime
) -> StructType:
    """Extend ``base_schema`` with new incoming columns, tagged as first seen at ``now``."""
    existing_names = {name.lower() for name in base_schema.names}
    new_fields = defaultdict(list)
    for field in (field for schema in incoming_schemas for field in schema):
        if field.name.lower() not in existing_names:
            new_fields[field.name.lower()].append(field)
    schema = StructType([*base_schema])
    for first, *rest in new_fields.values():
        types_match = all(field.dataType == first.dataType for field in rest)
        dtype = first.dataType if types_match else StringType()
        schema.add(first.name, dtype, metadata={FIRST_SEEN: to_micros(now)})
    return schema


def _scan_batch_files(spark: SparkSession, files_df: DataFrame) -> list[DataFrame]:
    """Read a batch's files as one DataFrame, or one per schema if their types conflict.

    The number of paths collected to the driver is bounded by ``maxFilesPerTrigger``.
    """
    paths = [files.escape_glob(row.path) for row in files_df.collect()]
    try:
        return [spark.read.parquet(*paths, mergeSchema=True)] if paths else []
    except (PySparkException, Py4JJavaError) as error:
        if "[CANNOT_MERGE_SCHEMAS]" not in str(error):
            raise
    return [
        spark.read.parquet(*path_group)
        for path_group in _group_paths_by_schema(files_df)
    ]


def _group_paths_by_schema(files_df: DataFrame) -> list[list[str]]:
    """Group a batch's files by schema, reading the Parquet footers on the executors."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def read_footers(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        def read_schema_key(uri: str) -> str:
            schema = pq.read_schema(re.sub(r"^s3[an]:", "s3:", uri))
            return repr([(field.name, str(field.type)) for field in schema])

        for batch in batches:
            schema_keys = pa.array(
                map(read_schema_key, batch["file_path"].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                [batch["path"], schema_keys], names=["path", "layout"]
            )

    paths_by_schema = defaultdict(list)
    for path, schema_key in files_df.mapInArrow(
        read_footers, "path string, layout string"
    ).collect():
        paths_by_schema[schema_key].append(files.escape_glob(path))
    return sorted(map(sorted, paths_by_schema.values()))
