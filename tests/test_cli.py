import shutil

import pytest

from starloom.cli import main
from starloom.queries import sales_sql
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def sample(data_folder):
    return data_folder / "sf0.001"


def test_loads_updates_merges_and_inspects_csv_table(table, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    changes_path = tmp_path / "changes.csv"
    export_path.write_text("Item No.,Units Sold\n1,2\n2,3\n")
    changes_path.write_text("Item No,Units Sold\n2,7\n2,8\n3,9\n")
    for command in (
        ["load-csv", str(export_path), table.location],
        [
            "update",
            table.location,
            "--where",
            "Item_No = 1",
            "--set",
            "Units_Sold",
            "2 * 25",
        ],
        [
            "merge-csv",
            str(changes_path),
            table.location,
            "--on",
            "Item_No",
            "--latest-by",
            "Units_Sold",
        ],
        ["describe", table.location],
    ):
        assert main(command) == 0
    assert "MERGE" in capsys.readouterr().out
    assert_rows(table.read(), [(1, 50), (2, 8), (3, 9)])
    assert main(["show", table.location, "--version", "3"]) == 1


def test_aborted_fact_load_returns_nonzero_exit_code(
    sample, warehouse, tmp_path, capsys
):
    (tmp_path / "orders").mkdir()
    shutil.copyfile(sample / "order_drops.parquet", tmp_path / "orders" / "all.parquet")
    assert main(["load-files", str(tmp_path), warehouse.location]) == 1

    assert main(["sql", warehouse.location, "SELECT count(*) FROM silver_orders"]) == 0
    assert (
        f"|{warehouse.bronze('orders').current().rows_total} "
        in capsys.readouterr().out
    )
    assert main(["reset", warehouse.location, "orders"]) == 0
    assert not warehouse.tables()


def test_sales_load_with_backfill_matches_full_rebuild(sample, warehouse):
    source_path = str(sample / "sales_source.parquet")
    assert main(["load-sales", source_path, warehouse.location, "--backfill"]) == 0
    assert_matches_sql(
        warehouse.gold("fact_sales").read(), sample, sales_sql.SALES_FACT_REBUILD
    )
