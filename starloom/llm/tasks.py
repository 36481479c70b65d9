"""Shared helpers for corpus operators: input columns, Arrow batch processing and staging."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.names import quoted
from starloom.scratch import IterationCheckpoint, materialize, create_scratch_folder
from starloom.sources import files

# Tasks process text in slices of this size to bound memory usage.
SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns`` to avoid name conflicts."""
    doc_id = col(quoted(id_column)).cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_column).alias("text"), *extra_columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator:
    """Split batches into whole-row slices of at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and clean up its upstream shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, compression)


def stage_iteration(df: DataFrame, checkpoint: IterationCheckpoint) -> DataFrame:
    """Materialize one loop iteration like `stage`, and release the previous iteration's table."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return checkpoint.replace(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the library's source to the executors so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, package_dir.name)
    path = f"{folder}/{folder.rsplit('/', 1)[1]}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
