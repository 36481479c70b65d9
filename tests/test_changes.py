import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit

from starloom.operators.changes import (
    ACTION,
    diff_rows,
    merge_rows,
    update_rows,
    upsert_rows,
)
from starloom.operators.latest import (
    prune_columns_for_dedup,
    get_latest_per_key,
    filter_new_rows,
)
from starloom.operators.shapes import create_empty_df
from tests.support import make_arrow_table, assert_rows, make_df, get_physical_plan

PAIR_SCHEMA = "id int, value string"
VERSION_SCHEMA = "id int, value string, at int"

values = st.none() | st.sampled_from(["", "a", "B", "é"])
pairs = st.lists(st.tuples(st.none() | st.integers(0, 4), values), max_size=10)
times = st.none() | st.integers(0, 2)
versions = st.lists(st.tuples(st.integers(0, 3), values, times), max_size=10)
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def reference_latest_records(rows):
    def sort_key(row):
        return [(value is not None, value) for value in (row[2], row[1])]

    return list({row[0]: row for row in sorted(rows, key=sort_key)}.values())


@few_examples
@given(rows=versions)
def test_latest_per_key_selects_max_row_with_nulls_lowest(spark, rows):
    repartitioned_df = make_df(spark, VERSION_SCHEMA, rows).repartition(3)
    assert_rows(
        get_latest_per_key(repartitioned_df, ["id"], ["at"]),
        reference_latest_records(rows),
    )


def test_latest_per_key_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        get_latest_per_key(
            make_df(spark, VERSION_SCHEMA, [(1, "a", 1)]), ["id"], ["at"]
        )
    )
    assert plan.index("Exchange") < plan.index("partial_max")


def test_pruning_drops_columns_after_last_requested_column(spark):
    df = make_df(
        spark, "id int, a int, b int, c int, at int", [(1, 2, 1, 1, 5), (1, 1, 9, 9, 5)]
    )
    pruned_df = prune_columns_for_dedup(df, ["id"], ["at"], wanted=["b"])
    assert pruned_df.columns == ["id", "a", "b", "at"]
    assert_rows(get_latest_per_key(pruned_df, ["id"], ["at"]), [(1, 2, 1, 5)])


def test_initial_load_skips_join(spark):
    source_df = make_df(spark, PAIR_SCHEMA, [(1, "a")])
    empty_df = create_empty_df(spark, source_df.schema)
    for load in (upsert_rows, merge_rows):
        assert "Join" not in get_physical_plan(load(empty_df, source_df, ["id"]))
    assert "Join" not in get_physical_plan(filter_new_rows(source_df, empty_df))


@few_examples
@given(target=pairs, source=pairs)
def test_merge_matches_sql_merge(spark, target, source):
    source = [row for row in source if row[0] is None] + [
        row for row in dict(source).items() if row[0] is not None
    ]
    with duckdb.connect() as connection:
        connection.from_arrow(make_arrow_table(PAIR_SCHEMA, target)).create("stored")
        connection.from_arrow(make_arrow_table(PAIR_SCHEMA, source)).create("offered")
        connection.sql(
            "MERGE INTO stored USING offered ON stored.id = offered.id "
            "WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT"
        )
        expected = connection.sql("SELECT * FROM stored").fetchall()
    merged_df = merge_rows(
        make_df(spark, PAIR_SCHEMA, target), make_df(spark, PAIR_SCHEMA, source), ["id"]
    )
    assert_rows(merged_df.drop(ACTION), expected)


def test_merge_updates_all_duplicates_and_never_matches_null_keys(spark, as_if_large):
    target_df = make_df(spark, PAIR_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    source_df = make_df(
        spark, PAIR_SCHEMA, [(1, None), (3, "x"), (3, "y"), (None, "e"), (None, "e")]
    )
    assert_rows(
        merge_rows(target_df, source_df, ["id"], latest_by=["value"]),
        [(1, None, "updated")] * 2
        + [(2, "c", "kept"), (None, "d", "kept"), (3, "y", "inserted")]
        + [(None, "e", "inserted")] * 2,
    )


def test_merge_rejects_duplicate_source_keys(spark):
    source_df = make_df(spark, PAIR_SCHEMA, [(1, "a"), (1, "b")])
    with pytest.raises(PySparkException, match='Several rows have the key {"id":1}'):
        merge_rows(make_df(spark, PAIR_SCHEMA, [(1, "x")]), source_df, ["id"]).collect()


def test_merge_resolves_columns_by_name_and_casts_to_target_types(spark):
    source_df = make_df(
        spark, "extra int, VALUE int, id bigint", [(0, 5, 1), (9, 4, 1)]
    )
    merged_df = merge_rows(
        make_df(spark, PAIR_SCHEMA, [(1, "x")]), source_df, ["ID"], latest_by=["Value"]
    )
    assert_rows(merged_df, [(1, "5", "updated")])


@few_examples
@given(first=versions, second=versions)
def test_upsert_with_newer_by_is_order_independent(spark, first, second):
    target_df, source_df = (
        make_df(spark, VERSION_SCHEMA, reference_latest_records(rows))
        for rows in (first, second)
    )
    upserted_df = upsert_rows(target_df, source_df, ["id"], newer_by=["at"])
    assert_rows(upserted_df.drop(ACTION), reference_latest_records(first + second))


def test_upsert_overwrites_with_nulls_and_applies_column_rules(spark):
    target_df = make_df(spark, VERSION_SCHEMA, [(1, "a", 5), (2, "b", 5)])
    source_df = make_df(spark, VERSION_SCHEMA, [(2, None, 9), (3, "c", 9)])
    assert_rows(
        upsert_rows(target_df, source_df, ["id"], rules={"at": least}),
        [(1, "a", 5, "kept"), (2, None, 5, "updated"), (3, "c", 9, "inserted")],
    )


def test_upsert_rejects_null_keys(spark):
    with pytest.raises(PySparkException, match="null key"):
        upsert_rows(
            make_df(spark, PAIR_SCHEMA, []),
            make_df(spark, PAIR_SCHEMA, [(None, "a")]),
            ["id"],
        ).collect()


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped_df = update_rows(df, col("a") == 1, {"A": col("b"), "b": col("a")})
    assert swapped_df.columns == ["a", "b"]
    assert_rows(swapped_df, [(2, 1), (5, 6), (None, 7)])


def test_update_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="not among the columns"):
        update_rows(make_df(spark, PAIR_SCHEMA, []), lit(True), {"other": lit(1)})


def test_diff_counts_duplicates_across_different_schemas(spark):
    before_df = make_df(spark, "id int", [(1,), (1,), (None,), (2,)])
    after_df = make_df(spark, PAIR_SCHEMA, [(1, None), (None, None), (2, "new")])
    assert_rows(
        diff_rows(before_df, after_df),
        [(1, None, 2, 1), (2, None, 1, 0), (2, "new", 0, 1)],
    )


def test_filter_new_rows_uses_null_safe_equality(spark):
    incoming_df = make_df(
        spark, PAIR_SCHEMA, [(None, None), (1, "a"), (1, "b"), (1, "b")]
    )
    existing_df = make_df(spark, PAIR_SCHEMA, [(None, None), (1, "a")])
    assert_rows(filter_new_rows(incoming_df.distinct(), existing_df), [(1, "b")])
