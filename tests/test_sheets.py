"""Tests for reading CSV exports and maintaining a table from them. All data is synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from starloom.plans.sheets import (
    Correction,
    apply_change_file,
    load_sheet,
    maintain_sheet_table,
)
from starloom.sources.csv_exports import read_export
from tests.support import assert_rows


@pytest.fixture
def export(tmp_path):
    def write_csv(text, name="export.csv"):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_csv


def test_types_are_inferred_from_all_values(spark, export):
    df = read_export(
        spark,
        export(
            "a,b,c,d,e,f\n1,1,1,2024-01-05,1,\n 2 ,2147483648,1.5, 2024-02-29,n/a,\n"
        ),
    )
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["int", "bigint", "double", "date", "string", "string"]
    assert_rows(
        df,
        [
            (1, 1, 1.0, date(2024, 1, 5), "1", None),
            (2, 2**31, 1.5, date(2024, 2, 29), "n/a", None),
        ],
    )


def test_handles_bom_and_crlf_line_endings(spark, export):
    df = read_export(spark, export('﻿Id.,"Name, ""full"""\r\n\r\n1,"Lee, Ada"\r\n'))
    assert df.columns == ["Id", 'Name,_"full"']
    assert_rows(df, [(1, "Lee, Ada")])


@pytest.mark.parametrize("header", ["a b,A-b", "a b,a b"])
def test_column_name_collision_fails_load(export, table, header):
    with pytest.raises(ValueError, match="both clean to"):
        load_sheet(export(f"{header}\n1,2\n"), table)
    assert not table.exists()


def test_header_mismatch_across_files_fails_load(export, tmp_path, table):
    export("a,b\n1,2\n", "parts/1.csv")
    export("b,a\n2,1\n", "parts/2.csv")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load_sheet(str(tmp_path / "parts"), table)


def test_append_supports_new_columns(export, table):
    load_sheet(export("id,units\n1,2\n"), table)
    table.append(table.read().withColumn("Country", lit("Ostland")))
    assert_rows(table.read(), [(1, 2, None), (1, 2, "Ostland")])


def test_change_file_requires_all_columns(export, table):
    load_sheet(export("id,units\n1,2\n"), table)
    with pytest.raises(ValueError, match="units"):
        apply_change_file(export("id\n1\n", "changes.csv"), table, ["id"])


def test_each_maintenance_step_creates_readable_version(export, table):
    maintain_sheet_table(
        export("Cust ID,Units Sold\na,1\nb,2\n"),
        export(" Units-Sold ,Cust. ID\n12 pcs,b\n3,c\n", "changes.csv"),
        table,
        on=["Cust_ID"],
        corrections=[Correction(col("Cust_ID") == "a", {"Units_Sold": lit(50)})],
    )
    assert_rows(table.read(0), [("a", 1), ("b", 2)])
    assert_rows(table.read(1), [("a", 50), ("b", 2)])
    assert_rows(table.read(), [("a", 50), ("b", None), ("c", 3)])
