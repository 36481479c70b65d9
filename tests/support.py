"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources import files


def day(day_of_month: int) -> datetime:
    """Return midnight UTC on the given day of January 2024."""
    return datetime(2024, 1, day_of_month, tzinfo=timezone.utc)


def make_arrow_table(schema_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def write_parquet(path: Path, schema_ddl: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema_ddl, rows), path)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to UTC."""
    return list(
        zip(*(column.to_pylist() for column in _normalize_types(result).columns))
    )


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected``, including duplicate counts but ignoring order."""
    assert Counter(collect_rows(result)) == Counter(map(tuple, expected))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for dataset_path in Path(data_dir).glob("*.parquet"):
            pattern = (
                dataset_path / "*.parquet" if dataset_path.is_dir() else dataset_path
            )
            connection.read_parquet(str(pattern)).create_view(dataset_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, close: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match the SQL result, allowing rounding error in ``close`` columns."""
    actual = _normalize_types(result)
    expected = _normalize_types(run_sql(data_dir, sql))
    assert _columns(actual) == _columns(expected)
    actual_counts, expected_counts = (
        Counter(collect_rows(table.drop_columns(close))) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"

    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in close
    ]
    for name in close:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        # Use an absolute tolerance: a small difference of large terms inherits their rounding error.
        abs_tol = 16 * math.ulp(max(map(abs, expected_values), default=0))
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
            for a, b in zip(actual_values, expected_values)
        )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def crash_at_write(
    crash_index: int, job: Callable[[], object], *, committed: bool = False
) -> bool:
    """Run ``job`` and simulate a process crash at table write ``crash_index`` (zero-based).

    That write's data files are always written; its version is published only if ``committed`` is set.
    Return True if the job crashed, or False if it finished before reaching that write.
    """
    original_publish = files.publish_text
    write_counter = count()

    def failing_publish(*args) -> None:
        write_index = next(write_counter)
        if write_index < crash_index + committed:
            original_publish(*args)
        if write_index >= crash_index:
            raise RuntimeError("simulated stop")

    with mock.patch.object(files, "publish_text", failing_publish):
        try:
            job()
        except Exception as error:
            if "simulated stop" not in str(error):
                raise
            return True
    return False


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes written while it ran."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - initial_bytes


def _normalize_types(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    timestamp_type = pa.timestamp("us", "UTC")
    types = [
        timestamp_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.column_names, table.schema.types))
