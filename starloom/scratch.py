"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for full rows. Key-only tables would compress enough to trigger oversized broadcasts.
ROW_CODEC = "zstd"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in the shared folder. It is removed when the application ends."""
    return files.TemporaryFolder(spark, get_shared_folder(spark), label).path


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch tables that this thread materialized inside the block."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), "step")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic
    values, and gives the optimizer the true size of the result. The table is kept until the
    enclosing `scratch_step` exits or, outside of one, until the application ends.
    """
    spark = df.sparkSession
    step_folder = _step_folder.get()
    folder = (
        f"{step_folder}/{uuid4().hex}"
        if step_folder
        else create_scratch_folder(spark, "stage")
    )
    return _written(df, folder, compression)


class IterationCheckpoint:
    """A checkpoint for loops in which each iteration reads only the previous iteration's result."""

    def __init__(self) -> None:
        self._folder: files.TemporaryFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and remove the old checkpoint, invalidating DataFrames that read it."""
        spark = df.sparkSession
        folder = files.TemporaryFolder(
            spark, _step_folder.get() or get_shared_folder(spark), "round"
        )
        checkpointed = _written(df, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpointed


def _written(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    df.write.mode("append").parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
