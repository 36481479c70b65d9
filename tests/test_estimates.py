"""Test sketches against exact statistics, and models against held-out labels and brute-force results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import avg

from starloom.models.amounts import fit_linear_models
from starloom.models.categories import predict_categories
from starloom.models.segments import segment_customers_by_value
from starloom.queries import analytics, analytics_sql
from starloom.reports.profiles import find_frequent_values
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_rows,
    run_sql,
)

PRODUCT_SCHEMA = "product_id bigint, product_name string, brand string, category string"


def assert_profile_is_close(spark, data_dir):
    exact_table = run_sql(data_dir, analytics_sql.EXACT_COLUMN_PROFILE)
    exact_profile = {row[:2]: row[2:] for row in collect_rows(exact_table)}
    approx_profile = {
        row[:2]: row[2:]
        for row in collect_rows(analytics.approx_column_profile(spark, data_dir))
    }
    assert set(exact_profile) <= set(approx_profile)
    assert sum(delivery is None for delivery, _ in approx_profile) == 6
    for key, (row_count, null_count, approx_distinct) in approx_profile.items():
        *expected_counts, exact_distinct = exact_profile.get(key, (0, 0, 0))
        assert [row_count, null_count] == expected_counts
        assert abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def assert_percentiles_are_close(spark, data_dir):
    amounts_by_year = dict(
        collect_rows(run_sql(data_dir, analytics_sql.SORTED_AMOUNTS_PER_YEAR))
    )
    estimates = collect_rows(analytics.approx_amount_quantiles(spark, data_dir))
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 5 * len(amounts_by_year)
    )
    for year, percentile, count, amount in estimates:
        assert count == len(amounts_by_year[year])
        min_rank = bisect_left(amounts_by_year[year], amount) + 1
        max_rank = bisect_right(amounts_by_year[year], amount)
        rank_tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_column_profile_is_within_tolerance(spark, archive):
    assert_profile_is_close(spark, archive)


def test_approx_percentiles_are_within_tolerance(spark, archive):
    assert_percentiles_are_close(spark, archive)


def test_sketches_stay_within_tolerance_after_compression(spark, data_folder):
    assert_profile_is_close(spark, str(data_folder / "sf0.1"))
    assert_percentiles_are_close(spark, str(data_folder / "sf0.1"))


def test_finds_frequent_value_spread_across_high_cardinality_partitions(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(100_000, numPartitions=37).selectExpr(f"{key_expr} AS key")
    assert_rows(find_frequent_values(df, ["key"], 0.01), [("key", -1, 1000)])


def test_predicts_category_from_training_set_for_every_product(spark, archive):
    predictions_df = analytics.product_category_fill(spark, archive)
    sql = analytics_sql.PRODUCT_DATA_SPLITS
    assert_matches_sql(predictions_df.drop("predicted_category"), archive, sql)
    rows = collect_rows(predictions_df)
    training_categories = {
        category for _, category, split, _ in rows if split == "train"
    }
    assert {predicted for *_, predicted in rows} <= training_categories


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.55), ("sf0.1", 0.80)])
def test_category_holdout_accuracy_meets_threshold(spark, data_folder, scale, accuracy):
    rows = collect_rows(
        analytics.product_category_fill(spark, str(data_folder / scale))
    )
    is_correct = [
        category == predicted
        for _, category, split, predicted in rows
        if split == "test"
    ]
    assert np.mean(is_correct) >= accuracy


def test_category_predictions_ignore_case_padding_and_held_out_labels(spark):
    products = [
        (1, "Steel Kettle", "Brew", "Kitchen"),
        (2, "Box Kite", "Sky", "Toys"),
        (3, "Stunt Kite", "Sky", "Toys"),
        (5, "steel kettle", "brew", "Held Out"),
        (6, " STEEL KETTLE ", " BREW", None),
        (7, None, None, None),
    ]
    predictions_df, accuracy = predict_categories(
        make_df(spark, PRODUCT_SCHEMA, products)
    )
    assert_rows(
        predictions_df.select("product_id", "predicted_category"),
        [
            (1, "Kitchen"),
            (2, "Toys"),
            (3, "Toys"),
            (5, "Kitchen"),
            (6, "Kitchen"),
            (7, "Toys"),
        ],
    )
    assert accuracy == 0


def test_category_predictions_are_null_without_training_data(spark):
    predictions_df, accuracy = predict_categories(
        make_df(spark, PRODUCT_SCHEMA, [(1, "Kite", "Sky", None)])
    )
    assert_rows(predictions_df, [(1, None, "unlabelled", None)])
    assert accuracy is None


def test_linear_fit_matches_numpy_and_has_zero_slope_for_constant_feature(spark):
    points = [(1.0, 3.1), (2.0, 4.9), (3.0, 7.4), (10.0, 20.0)]
    samples = [(None, x, y) for x, y in points] + [
        ("flat", 0.1, y) for y in (1.0, 2.0, 6.0)
    ]
    df = make_df(
        spark, "category string, list_value double, total_amount double", samples
    )
    coefficients = {
        row.category: (row.slope, row.intercept)
        for row in fit_linear_models(df).collect()
    }
    assert coefficients[None] == pytest.approx(np.polyfit(*zip(*points), 1))
    assert coefficients["flat"] == (0.0, 3.0)


def test_segments_are_numbered_by_mean_revenue(spark, archive):
    segments_df = analytics.customer_value_segments(spark, archive)
    assert_matches_sql(
        segments_df.drop("value_group"), archive, analytics_sql.CUSTOMER_VALUES
    )
    mean_revenues = sorted(
        collect_rows(segments_df.groupBy("value_group").agg(avg("revenue")))
    )
    assert [segment for segment, _ in mean_revenues] == list(
        range(1, len(mean_revenues) + 1)
    )
    assert mean_revenues == sorted(mean_revenues, key=lambda row: row[1])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, data_folder, scale):
    customers = collect_rows(
        analytics.customer_value_segments(spark, str(data_folder / scale))
    )
    features = np.log1p(np.array([row[1:3] for row in customers], dtype=float))
    labels = np.array([row[3] for row in customers]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares


def test_customers_with_identical_features_share_a_segment(spark):
    amounts = [(1, 5.0), (2, 5.0), (3, 90.0)]
    orders_df = make_df(spark, "customer_id bigint, total_amount double", amounts)
    assert_rows(
        segment_customers_by_value(orders_df).select("customer_id", "value_group"),
        [(1, 1), (2, 1), (3, 2)],
    )


def test_single_customer_forms_one_segment(spark):
    orders_df = make_df(spark, "customer_id bigint, total_amount double", [(1, 0.004)])
    assert_rows(segment_customers_by_value(orders_df), [(1, 1, 0, 1)])
