"""Helpers for small files and directories on any file system that Spark can read."""

import re
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream skips new files modified more than a week before the latest file.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this literal path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Join the paths in the JVM to avoid several Py4J calls per path.
    lines = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
        if paths
        else ""
    )
    return [line.rsplit("/", 1)[1] for line in lines.splitlines()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if the file already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    move(spark, temp_path, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Fails if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Cannot move {source} to {target}")


class TemporaryFolder:
    """A uniquely named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


@lru_cache(maxsize=8)
def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
