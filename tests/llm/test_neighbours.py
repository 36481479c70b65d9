import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.neighbours import NeighbourIndex
from tests.llm.corpus import nulls_last, with_conflicting_columns
from tests.support import make_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_rows, k):
    ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows], float)
    for query_id, vector in query_rows:
        similarities = (matrix * vector).sum(axis=1) / np.linalg.norm(matrix, axis=1)
        similarities /= np.linalg.norm(vector)
        candidates = [pair for pair in zip(ids, similarities) if pair[0] != query_id]
        candidates.sort(key=lambda pair: (-round(pair[1], 13), nulls_last(pair[0])))
        yield from (
            (query_id, rank, *pair) for rank, pair in enumerate(candidates[:k], 1)
        )


def recall(actual, expected) -> float:
    scores = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row[0], row[2]) in scores]
    assert len(actual) == len(scores)
    assert all(
        row[3] == pytest.approx(scores[row[0], row[2]], abs=1e-12) for row in hits
    )
    return len(hits) / len(scores)


def test_search_finds_neighbours_across_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    query_rows = [
        *enumerate(rng.normal(size=(60, 12)).tolist(), 5000),
        rows[3],
        rows[300],
    ]
    index = NeighbourIndex(
        make_df(spark, VECTOR_SCHEMA, rows), degree=10, block_size=400
    )
    actual = sorted(
        collect_rows(
            index.search(make_df(spark, VECTOR_SCHEMA, query_rows), k=5, beam=24)
        )
    )
    assert recall(actual, brute_force_neighbours(rows, query_rows, 5)) >= 0.97
    assert [row[2] for row in actual[:10]] == [0, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_widens_beam_when_recall_is_below_target(spark, caplog):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(1500, 48)).tolist()))
    query_df = make_df(spark, VECTOR_SCHEMA, rows[:40])
    expected = list(brute_force_neighbours(rows, rows[:40], 5))
    index = NeighbourIndex(make_df(spark, VECTOR_SCHEMA, rows), degree=6, max_rounds=1)

    narrow_recall = recall(
        collect_rows(index.search(query_df, k=5, beam=24, max_beam=24)), expected
    )
    assert index.measured_recall == narrow_recall < 0.8
    assert "A beam of 24 finds" in caplog.text

    widened_recall = recall(
        collect_rows(index.search(query_df, k=5, beam=24, least_recall=0.8)), expected
    )
    assert index.measured_recall == widened_recall >= 0.8


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1, 0]),
        (2, [2, 0]),
        (9, [1, 0]),
        (None, [4, 0]),
        (4, [0, 1]),
        (3, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        *valid_rows[:-1],
        (3, [-1e300]),
        valid_rows[0],
        *enumerate(invalid_vectors, 20),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    actual = collect_rows(NeighbourIndex(vectors_df).search(vectors_df, k=7))
    assert sorted(actual, key=str) == sorted(
        (
            (*row[:3], float(row[3]) + 0)
            for row in brute_force_neighbours(valid_rows, valid_rows, 7)
        ),
        key=str,
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    query_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    assert (
        NeighbourIndex(make_df(spark, VECTOR_SCHEMA, rows))
        .search(query_df, k=5)
        .count()
        == 0
    )


def test_search_without_queries_returns_no_rows(spark):
    index = NeighbourIndex(
        make_df(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0]), (2, [2.0, 1.0])])
    )
    assert index.search(make_df(spark, VECTOR_SCHEMA, []), k=5).count() == 0


def test_nearest_neighbours_query_meets_recall_target(spark, data_folder):
    data_dir = str(data_folder / "sf0.1")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )
    assert (
        recall(collect_rows(queries.nearest_neighbours(spark, data_dir)), expected)
        >= 0.97
    )
