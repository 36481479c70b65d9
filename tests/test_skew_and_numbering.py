"""Tests for operators that avoid single-task bottlenecks, using their large-scale query plans."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from starloom.operators import ranking
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import lookup_join
from starloom.operators.numbering import number_rows, number_runs
from starloom.operators.ranking import SortColumn
from tests.support import assert_rows, make_df, get_physical_plan, collect_rows


def make_skewed_df(spark, hot):
    """Build a DataFrame with half its rows on the ``hot`` key and the rest spread over 100 keys."""
    key = when(col("id") % 2 == 0, lit(hot)).otherwise(col("id") % 200)
    return spark.range(60_000, numPartitions=32).select(
        "id", key.cast("int").alias("key")
    )


def largest_partition_share(df, partition_col):
    sizes = [
        size
        for _, size in collect_rows(
            df.select(partition_col.alias("place")).groupBy("place").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, hot=7)
    lookup_df = make_df(
        spark, "key bigint, label string", [(7, "hot"), (9, "cold"), (None, "none")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(
        joined_df,
        collect_rows(df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


@pytest.mark.parametrize("hot", [8, None])
def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large, hot):
    lookup_df = make_df(spark, "key int, label string", [(hot, "hot")])
    joined_df = lookup_join(
        make_skewed_df(spark, hot), lookup_df, ["key"], nulls_match=True
    )
    assert largest_partition_share(joined_df, spark_partition_id()) < 0.3
    assert_rows(joined_df.groupBy("label").count(), [("hot", 30_000), (None, 30_000)])


def test_small_table_is_broadcast_without_salting(spark):
    lookup_df = make_df(spark, "key int, label string", [(7, "hot")])
    plan = get_physical_plan(
        lookup_join(make_skewed_df(spark, hot=7), lookup_df, ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_row_numbers_follow_sort_order_across_partitions(spark, as_if_large):
    df = (
        spark.range(5000)
        .select((col("id") * 7919 % 5000).alias("value"))
        .repartition(5)
    )
    numbered_df = number_rows(df, [desc("value")], "key", start=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert_rows(numbered_df, [(value, 2**40 + 4999 - value) for value in range(5000)])


def test_numbering_splits_identical_rows_across_partitions(spark, as_if_large):
    numbered_df = number_rows(
        make_skewed_df(spark, hot=7).drop("id"), ["key"], "number"
    )
    assert largest_partition_share(numbered_df, input_file_name()) < 0.3
    sorted_rows = sorted(collect_rows(numbered_df))
    assert [number for _, number in sorted_rows] == list(range(1, 60_001))


def test_number_runs_assigns_starting_row_numbers(spark, as_if_large):
    df = make_df(spark, "name string, size bigint", [("c", 2), ("a", 3), ("b", 1)])
    assert_rows(
        number_runs(df, ["name"], "first", length="size"),
        [("a", 3, 1), ("b", 1, 4), ("c", 2, 5)],
    )


@pytest.mark.parametrize("groups", [["year"], []], ids=["grouped", "global"])
@pytest.mark.parametrize("name", ["row_number", "rank", "dense_rank"])
def test_rankings_match_window_functions(spark, as_if_large, name, groups):
    choice = Random(1).choice
    amounts = [None, 0.0, -0.0, float("inf"), *[9.0] * 20, *map(float, range(30))]
    rows = [
        (choice([None, 2021, 2022, 2022, 2022]), choice(amounts)) for _ in range(600)
    ]
    df = make_df(spark, "year int, amount double", rows).select(*groups, "amount")
    window = Window.partitionBy(*groups).orderBy(desc_nulls_last("amount"))
    expected_df = df.withColumn("place", getattr(F, name)().over(window))
    ranked_df = getattr(ranking, name)(
        df, groups, [SortColumn("amount", descending=True)], "place"
    )
    assert_rows(ranked_df, collect_rows(expected_df))


def test_connected_components_match_reference_implementation(spark):
    rng = Random(2)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        (5, 5),
    ]
    edges += [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(110)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]

    assert Counter(root for _, root in expected)[1000] == 299
    assert_rows(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )
