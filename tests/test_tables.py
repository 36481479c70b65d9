from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.operators.shapes import SchemaConflict
from starloom.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_step,
    get_shared_folder,
)
from starloom.sources.tables import SIGN_COLUMN, NoSuchVersion, VersionedTable
from starloom.sources.versions import Watermark, Version, VersionLog
from starloom.sources.warehouse import Warehouse
from tests.support import assert_rows, make_df, collect_rows, settings, crash_at_write

PAIR_SCHEMA = "id int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, PAIR_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), range_width=2)


@pytest.fixture
def three_files(table, pairs):
    """Load ids 0 to 5 into the table, two per key range, and return its three data file URIs."""
    table.upsert(pairs(*[(n, "old") for n in range(6)]), ["id"], latest_by=[])
    assert len(table.read().inputFiles()) == 3
    return set(table.read().inputFiles())


def test_each_write_creates_immutable_version(spark, table, pairs):
    table.overwrite(pairs((1, "a"), (2, "b")))
    table.update(col("id") == 1, {"value": lit("x")})
    table.update(col("id") == 9, {"value": lit("y")})
    table.merge(pairs((2, "m"), (3, "n")), ["id"])
    table.append(pairs((3, "o")))
    table.overwrite(pairs())

    reopened = VersionedTable(spark.newSession(), table.location)
    assert_rows(reopened.read(0), [(1, "a"), (2, "b")])
    assert_rows(reopened.read(2), [(1, "x"), (2, "b")])
    assert_rows(reopened.read(4), [(1, "x"), (2, "m"), (3, "n"), (3, "o")])
    assert_rows(reopened.read(), [])
    assert_rows(
        reopened.history().drop("committed_at"),
        [
            (0, "WRITE", 2, 0, 2),
            (1, "UPDATE", 0, 1, 2),
            (2, "UPDATE", 0, 0, 2),
            (3, "MERGE", 1, 1, 3),
            (4, "APPEND", 1, 0, 4),
            (5, "WRITE", 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("number", [-1, 1])
def test_missing_version_error_includes_version_number(table, pairs, number):
    table.overwrite(pairs())
    with pytest.raises(NoSuchVersion, match=f"no version {number}"):
        table.read(number)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    for read_method in (table.read, table.history, table.detail):
        with pytest.raises(NoSuchVersion, match="no table"):
            read_method()


def test_update_rewrites_only_matching_files(table, three_files):
    table.update(col("id") == 3, {"value": lit("new")})
    assert len(three_files & set(table.read().inputFiles())) == 2
    assert_rows(table.read(), [(n, "new" if n == 3 else "old") for n in range(6)])


@pytest.mark.parametrize("method", ["merge", "upsert"])
def test_merge_and_upsert_rewrite_only_matching_files(
    table, pairs, three_files, method
):
    getattr(table, method)(pairs((3, "new"), (7, "new")), ["id"], latest_by=[])
    assert len(three_files & set(table.read().inputFiles())) == 2
    unchanged_rows = [(n, "old", "kept") for n in (0, 1, 2, 4, 5)]
    assert_rows(
        table.read_merged(),
        [*unchanged_rows, (3, "new", "updated"), (7, "new", "inserted")],
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["few keys", "many keys"])
def test_merge_preserves_duplicates_and_null_keys(spark, table, threshold):
    def make_batch(*rows):
        return make_df(spark, "value string, id int", rows).coalesce(1)

    table.append(make_batch(("a", 1), ("b", None), ("c", 2)))
    table.append(make_batch(("d", 1), ("e", None)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        version = table.merge(make_batch(("x", 1), ("y", None)), ["id"])
    assert_rows(
        table.read(),
        [("x", 1), ("x", 1), ("c", 2), ("b", None), ("e", None), ("y", None)],
    )
    assert (version.rows_inserted, version.rows_updated, version.rows_total) == (
        1,
        2,
        6,
    )


def test_merge_casts_keys_to_target_type(spark, table, pairs):
    table.overwrite(
        make_df(spark, "id string, value string", [("7", "a"), ("07", "b"), ("x", "c")])
    )
    table.merge(pairs((7, "new")), ["id"])
    assert_rows(table.read(), [("7", "new"), ("07", "b"), ("x", "c")])


def test_empty_upsert_rewrites_no_files(table, pairs, three_files):
    table.upsert(pairs(), ["id"], latest_by=[])
    assert set(table.read().inputFiles()) == three_files


def test_read_changes_includes_only_changed_files(table, pairs, three_files):
    table.upsert(pairs((3, "new")), ["id"], latest_by=[])
    table.append(pairs((7, "new")))
    assert_rows(
        table.read_changes(0, 2),
        [(3, "old", -1), (2, "old", -1), (3, "new", 1), (2, "old", 1), (7, "new", 1)],
    )
    assert_rows(
        table.read_changes(None, 2).drop(SIGN_COLUMN), collect_rows(table.read())
    )


def test_upserting_recent_keys_does_not_rewrite_older_ranges(
    spark, tmp_path, as_if_large
):
    table = VersionedTable(spark, str(tmp_path), range_width=100)
    table.upsert(spark.range(1000).withColumn("load", lit(0)), ["id"], latest_by=[])
    initial_files = set(table.read().inputFiles())
    for load in (1, 2, 3):
        recent_df = spark.range(890 + 100 * load, 1000 + 100 * load).withColumn(
            "load", lit(load)
        )
        VersionedTable(spark, table.location).upsert(recent_df, ["id"], latest_by=[])
    assert len(initial_files & set(table.read().inputFiles())) == 9
    assert_rows(
        table.read(), [(n, min(max((n - 890) // 100, 0), 3)) for n in range(1300)]
    )
    assert (table.current().rows_total, len(table.current().parts)) == (1300, 13)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_upsert_preserves_existing_null_key(spark, table, pairs, threshold):
    table.append(pairs((None, "a"), (1, "b")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        table.upsert(pairs((1, "c")), ["id"], latest_by=[])
    assert_rows(table.read(), [(None, "a"), (1, "c")])


def test_merge_matches_rows_after_key_value_or_merge_key_changes(
    table, pairs, three_files
):
    table.update(col("id") == 0, {"id": lit(9), "value": lit("moved")})
    assert table.merge(pairs((9, "v7")), ["id"]).rows_updated == 1
    assert table.merge(pairs((-8, "v7")), ["value"]).rows_updated == 1
    assert_rows(table.read(), [(-8, "v7"), *[(n, "old") for n in range(1, 6)]])


def test_delete_rewrites_only_matching_ranges(table, three_files):
    delete_version = table.delete(col("id") > 2)
    assert (delete_version.rows_deleted, delete_version.rows_total) == (3, 3)
    assert table.delete(col("id") > 2) == delete_version
    assert len(three_files & set(table.read().inputFiles())) == 1
    assert_rows(table.read(), [(n, "old") for n in range(3)])


def test_detail_counts_only_current_files(table, three_files):
    table.update(col("id") < 4, {"value": lit("new")})
    paths = [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]
    size_bytes = sum(path.stat().st_size for path in paths)
    assert_rows(table.detail(), [("parquet", PAIR_SCHEMA, 6, len(paths), size_bytes)])


def test_append_evolves_schema_without_changing_earlier_versions(spark, table, pairs):
    table.overwrite(pairs((1, "a")))
    table.append(make_df(spark, "note string, ID int", [("n", 2)]))
    assert_rows(table.read(), [(1, "a", None), (2, None, "n")])
    assert table.read(0).columns == ["id", "value"]


def test_append_rejects_column_type_mismatch(spark, table, pairs):
    table.overwrite(pairs((1, "a")))
    with pytest.raises(SchemaConflict, match="id is int, not string"):
        table.append(make_df(spark, "id string", [("1",)]))


def test_create_is_noop_when_table_exists(table, pairs):
    table.create_as(pairs((1, "a")))
    table.create_as(pairs((2, "b")))
    table.create(StructType.fromDDL("other int"))
    assert table.current().number == 0
    assert_rows(table.read(), [(1, "a")])


def test_write_is_skipped_when_watermark_already_reached(table, pairs):
    table.append(pairs((1, "a")), mark=Watermark("feed", 5))
    table.append(pairs((2, "b")), mark=Watermark("other feed", 0))
    table.append(pairs((3, "c")), mark=Watermark("feed", 5))
    table.overwrite(pairs((4, "d")), mark=Watermark("feed", 4))
    table.upsert(pairs((1, "e")), ["id"], latest_by=[], mark=Watermark("feed", 5))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_failed_writes_leave_current_version_unchanged(spark, table, pairs):
    table.overwrite(pairs((1, "a")))
    assert crash_at_write(0, lambda: table.merge(pairs((1, "b")), ["id"]))
    with pytest.raises(PySparkException, match="broken row"):
        table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken row'), id) id")
        )
    with pytest.raises(ValueError, match="would have 1 rows, not 2"):
        table.overwrite(pairs((1, "c")), expected_rows=2)
    assert_rows(table.read(), [(1, "a")])

    table.merge(pairs((1, "b")), ["id"])
    assert_rows(table.read(1), [(1, "b")])


def test_write_fails_on_concurrent_commit(table, pairs):
    table.overwrite(pairs((1, "a")))

    def merge_with_concurrent_append(target_df, source_df):
        table.append(pairs((2, "b")))
        return target_df.withColumn("_action", lit("kept"))

    with pytest.raises(FileExistsError):
        table.rewrite(pairs((1, "a")), "id", merge_with_concurrent_append)
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_drop_resets_rows_watermarks_and_progress_but_keeps_history(
    spark, table, pairs
):
    table.drop()
    table.append(pairs((1, "a")), mark=Watermark("feed", 0))
    old_progress_folder = table.progress_folder("feed")
    table.drop()
    assert not table.exists()
    assert table.progress_folder("feed") != old_progress_folder

    table.append(make_df(spark, "id string", [("x",)]), mark=Watermark("feed", 0))
    assert_rows(table.read(), [("x",)])
    assert_rows(table.read(0), [(1, "a")])


def test_warehouse_exposes_tables_as_sql_views(warehouse, pairs):
    warehouse.gold("DimThings").overwrite(pairs((1, "a"), (2, "a")))
    warehouse.bronze("dropped").overwrite(pairs())
    warehouse.bronze("dropped").drop()
    assert list(warehouse.tables()) == ["gold_dimthings"]
    query = (
        "WITH kinds AS (SELECT DISTINCT value FROM gold_DimThings) SELECT * FROM kinds"
    )
    assert_rows(warehouse.sql(query), [("a",)])


def test_views_reflect_writes_and_drops_across_sessions(spark, warehouse, pairs):
    gold_table = warehouse.gold("things")
    other_session = spark.newSession()
    for rows in ([(1, "a")], [(2, "b")]):
        gold_table.overwrite(pairs(*rows))
        assert Warehouse(other_session, warehouse.location).register_views() == [
            "gold_things"
        ]
        assert_rows(other_session.table("gold_things"), rows)
    gold_table.drop()
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        Warehouse(other_session, warehouse.location).sql("SELECT * FROM gold_things")


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        [uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not Path(urlparse(uri).path).exists()
    assert outer_df.count() == 3


def test_iteration_checkpoint_keeps_only_latest_iteration(spark):
    checkpoint, state_df, uris = (
        IterationCheckpoint(),
        spark.range(3, numPartitions=1),
        [],
    )
    for _ in range(3):
        state_df = checkpoint.replace(state_df.selectExpr("2 * id AS id"))
        uris += state_df.inputFiles()
    assert [Path(urlparse(uri).path).exists() for uri in uris] == [False, False, True]
    assert_rows(state_df, [(0,), (8,), (16,)])


def test_version_log_reader_finds_latest_version_after_any_number_of_commits(
    spark, tmp_path
):
    reader, writer = (VersionLog(spark, str(tmp_path)) for _ in range(2))
    latest_version = Version()
    for num_commits in (0, 1, 0, 2, 3, 4, 7):
        for _ in range(num_commits):
            latest_version = writer.publish(latest_version, after=latest_version)
        assert (
            reader.newest()
            == VersionLog(spark, str(tmp_path)).newest()
            == latest_version
        )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
