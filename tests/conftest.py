import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sources.archive import SCHEMAS
from starloom.sources.tables import VersionedTable
from starloom.sources.warehouse import Warehouse
from tests.awkward_archive import make_edge_case_feeds
from tests.support import settings, write_parquet

# The JVM's optimizing compiler is not worth its overhead for thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def archive(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to an archive containing sample data, edge-case rows or no rows."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_folder") / "sf0.001")
    archive_dir = tmp_path_factory.mktemp(request.param)
    feeds = make_edge_case_feeds() if request.param == "awkward" else {}
    for feed, schema in SCHEMAS.items():
        write_parquet(
            archive_dir / f"{feed}.parquet" / "rows.parquet",
            schema,
            feeds.get(feed, []),
        )
    return str(archive_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.silver("table")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing to simulate large-input query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
