import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from starloom.operators.rescue import RESCUED_DATA_COLUMN, cast_with_rescue
from starloom.sources.versions import Watermark
from starloom.streaming.batches import drain
from starloom.streaming.ingest import ingest_files, get_pending_rows
from tests.support import assert_rows, day, make_df, crash_at_write, write_parquet


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture(params=["inferred", "agreed"])
def ingest(request, landing, table):
    """Return a function that ingests files with an ``id`` column (inferred or explicit schema)."""
    schema = StructType.fromDDL("id int") if request.param == "agreed" else None
    return lambda now=None: ingest_files(str(landing), table, schema, now=now)


def test_ingests_nothing_without_parquet_files(ingest, landing, table):
    assert ingest() == 0
    landing.mkdir()
    (landing / "notes.txt").write_text("not data")
    assert ingest() == 0
    assert not table.exists()


def test_ingests_each_file_once_regardless_of_mtime(ingest, landing, table):
    write_parquet(landing / "a [1].parquet", "id int", [(1,), (1,), (None,)])
    (landing / "notes.txt").write_text("not data")
    assert ingest(day(1)) == 3
    assert ingest(day(2)) == 0

    write_parquet(landing / "late" / "b.parquet", "id int", [(2,)])
    os.utime(landing / "late" / "b.parquet", (1, 1))
    assert ingest(day(3)) == 1
    assert_rows(
        table.read().selectExpr(
            "id", "_ingested_at", "endswith(_source_file, '/late/b.parquet')"
        ),
        [
            (1, day(1), False),
            (1, day(1), False),
            (None, day(1), False),
            (2, day(3), True),
        ],
    )


def test_single_run_ingests_backlog_in_multiple_batches(ingest, landing, table):
    for i in range(3):
        write_parquet(landing / f"{i}.parquet", "id int", [(i,)])
    with mock.patch.dict(
        "starloom.streaming.ingest._STREAM_OPTIONS", maxFilesPerTrigger="2"
    ):
        assert ingest() == 3
    assert_rows(table.read().select("_ingest_batch"), [(0,), (0,), (1,)])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_resumes_after_crash_without_data_loss_or_duplicates(
    ingest, landing, table, committed
):
    write_parquet(landing / "a.parquet", "id int", [(1,)])
    assert crash_at_write(0, ingest, committed=committed)
    write_parquet(landing / "b.parquet", "id int", [(2,)])
    ingest()
    assert_rows(table.read().select("id"), [(1,), (2,)])


def test_lost_checkpoint_raises_instead_of_dropping_rows(spark, landing, table):
    table.append(make_df(spark, "id int", [(1,)]), mark=Watermark("ingest", 5))
    write_parquet(landing / "a.parquet", "id int", [(2,)])
    with pytest.raises(StreamingQueryException, match="progress of ingest is behind"):
        ingest_files(str(landing), table)


def test_checkpoint_lost_after_first_batch_raises(landing, table, tmp_path):
    write_parquet(landing / "a.parquet", "id int", [(1,)])
    ingest_files(str(landing), table)
    write_parquet(landing / "b.parquet", "id int", [(2,)])
    with mock.patch.object(
        table, "progress_folder", return_value=str(tmp_path / "empty")
    ):
        for _ in range(2):
            with pytest.raises(
                StreamingQueryException, match="progress of ingest was lost"
            ):
                ingest_files(str(landing), table)


def test_ingested_files_are_not_reopened(ingest, landing):
    write_parquet(landing / "a.parquet", "id int", [(1,)])
    ingest()
    # Corrupt the file so that any attempt to read its footer fails.
    (landing / "a.parquet").write_bytes(b"not parquet")
    write_parquet(landing / "b.parquet", "id int", [(2,)])
    assert ingest() == 1


def test_target_watermark_ahead_of_source_raises(spark, warehouse, table):
    df = make_df(spark, "_ingest_batch bigint", [(0,)])
    bronze = warehouse.bronze("reloaded")
    bronze.append(df, mark=Watermark("ingest", 0))
    table.append(df, mark=Watermark("ingest", 5))
    with pytest.raises(RuntimeError, match="was reloaded"):
        get_pending_rows(bronze, table)


def test_schema_evolution_adds_new_columns_and_keeps_missing_ones(landing, table):
    write_parquet(landing / "a.parquet", "id int, old string", [(1, "o")])
    ingest_files(str(landing), table)
    (landing / "a.parquet").unlink()
    write_parquet(landing / "b.parquet", "`new.note` string, id int", [("n", 2)])
    ingest_files(str(landing), table)
    assert_rows(
        table.read().select("id", "old", "`new.note`"), [(1, "o", None), (2, None, "n")]
    )


def test_type_mismatches_are_cast_or_rescued(landing, table):
    write_parquet(landing / "a.parquet", "id int", [(1,)])
    ingest_files(str(landing), table)
    write_parquet(
        landing / "b.parquet", "id string, note string", [("2", None), ("n/a", "x")]
    )
    write_parquet(landing / "c.parquet", "ID double", [(2.5,)])
    write_parquet(landing / "d.parquet", "id bigint", [(3,), (2**40,)])
    assert ingest_files(str(landing), table) == 5
    assert_rows(
        table.read().select("id", RESCUED_DATA_COLUMN),
        [
            (1, None),
            (2, None),
            (3, None),
            (None, '{"id":"n/a"}'),
            (None, '{"ID":2.5}'),
            (None, '{"id":1099511627776}'),
        ],
    )
    write_parquet(landing / "e.parquet", "id int, size int", [(4, 40)])
    ingest_files(str(landing), table)
    assert_rows(
        table.read().select("note", "size").dropna("all"), [("x", None), (None, 40)]
    )


@pytest.mark.parametrize("agreed, expected", [("", ["1", "2"]), ("id int", [1, 2])])
def test_initial_load_handles_conflicting_file_schemas(
    landing, table, agreed, expected
):
    write_parquet(landing / "a.parquet", "id int", [(1,)])
    write_parquet(landing / "b.parquet", "id string", [("2",)])
    ingest_files(str(landing), table, StructType.fromDDL(agreed) if agreed else None)
    assert_rows(table.read().select("id"), zip(expected))


def test_column_added_mid_run_is_preserved(landing, table):
    def write_late_file_and_drain(*args):
        write_parquet(landing / "b.parquet", "id int, note string", [(2, "n")])
        drain(*args)

    write_parquet(landing / "a.parquet", "id int", [(1,)])
    with mock.patch("starloom.streaming.ingest.drain", write_late_file_and_drain):
        ingest_files(str(landing), table)
    assert_rows(table.read().select("id", "note"), [(1, None), (2, "n")])


def test_rescue_preserves_nested_values_and_fills_missing_columns(spark):
    df = make_df(spark, "id array<int>, `a.b` string", [([1], ""), (None, None)])
    assert_rows(
        cast_with_rescue(df, StructType.fromDDL("absent date, id int")),
        [(None, None, '{"id":[1],"a.b":""}'), (None, None, None)],
    )
