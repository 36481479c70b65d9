import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.attention import Architecture, AttentionModel
from starloom.llm.lm_scoring import (
    LanguageScorer,
    TrainingSchedule,
    _split_into_blocks,
    _sum_blocks,
)
from starloom.llm.queries import vocabulary_path
from starloom.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_rows, measure_shuffle_bytes, write_parquet

TINY_ARCHITECTURE = Architecture(
    width=8, heads=2, hidden=6, stride=4, overlap=3, classes=3, max_vectors=9
)
COUNTS = np.array([9, 0, 4, 7, 1, 1, 30, 2, 0, 5, 3, 6])


def to_ragged(*sequences) -> Ragged:
    return Ragged(
        np.array(sum(sequences, []), int),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )


def reference_unigram_scores(train_rows, rows):
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_words(text, lower=True), ""]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text, lower=True), ""]]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), score


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        *(sorted(rows, key=by_id) for rows in (actual, expected)), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-9),
        )


def by_id(row):
    return str(row[0]), row[-1]


def test_gradient_matches_finite_differences():
    model = AttentionModel(COUNTS, TINY_ARCHITECTURE)
    rng = np.random.default_rng(1)
    model.parameters = initial = rng.normal(0, 0.5, len(model.parameters))
    sequences = to_ragged(rng.integers(12, size=23).tolist(), [3, 11])
    gradient = model.gradient(model.windows(sequences))

    def compute_loss(parameters):
        model.parameters = parameters
        return -model.log_probabilities(sequences).values.sum()

    steps = np.eye(len(initial)) * 1e-6
    numerical_grad = [
        (compute_loss(initial + step) - compute_loss(initial - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-5)


def test_gradient_skips_unused_embeddings():
    model = AttentionModel(COUNTS, TINY_ARCHITECTURE)
    windows = model.windows(to_ragged([6, 0, 3, 6, 6, 0, 11]))
    expected = model.gradient(windows)
    unused_ids = np.setdiff1d(np.arange(TINY_ARCHITECTURE.max_vectors), windows)
    model._named(model.parameters).embedding[unused_ids] = np.inf
    with np.errstate(invalid="raise"):
        assert model.gradient(windows) == pytest.approx(expected)


@pytest.mark.parametrize(
    "shape",
    [TINY_ARCHITECTURE, replace(TINY_ARCHITECTURE, width=9, heads=3), Architecture()],
)
def test_batched_results_match_unbatched(shape, monkeypatch):
    monkeypatch.setattr("starloom.llm.attention._MOST_LOGITS", 50)
    model = AttentionModel(COUNTS, shape)
    rng = np.random.default_rng(2)
    model.parameters = rng.normal(0, 0.2, len(model.parameters))
    sequences = [rng.integers(12, size=length).tolist() for length in range(1, 50)]
    batched = to_ragged(*sequences)
    unbatched = [to_ragged(seq) for seq in sequences]
    expected_log_probs = np.concatenate(
        [model.log_probabilities(seq).values for seq in unbatched]
    )
    expected_grad = sum(model.gradient(model.windows(seq)) for seq in unbatched)
    assert model.log_probabilities(batched).values == pytest.approx(
        expected_log_probs, abs=1e-9
    )
    assert model.gradient(model.windows(batched)) == pytest.approx(
        expected_grad, abs=1e-9
    )


def test_descend_matches_reference_adam_over_all_windows(monkeypatch):
    monkeypatch.setattr("starloom.llm.attention._CACHED_NUMBERS", 100)
    model = AttentionModel(COUNTS, TINY_ARCHITECTURE)
    reference = AttentionModel(COUNTS, TINY_ARCHITECTURE)
    model.parameters, reference.parameters = np.array([model.parameters] * 2, float)
    windows = model.windows(
        to_ragged(np.random.default_rng(3).integers(12, size=430).tolist())
    )
    exp_avg = exp_avg_sq = 0
    for step, learning_rate in enumerate([0.04, 0.03, 0.02, 0.01], 1):
        grad = reference.gradient(windows[32 * (step - 1) : 32 * step])
        exp_avg = 0.9 * exp_avg + 0.1 * grad
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * grad**2
        step_size = learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        reference.parameters -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 0.05)
    model.descend(windows, (0.04, 0.01), steps=4)
    assert model.parameters == pytest.approx(reference.parameters, abs=1e-9)


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(length):
    context = list(range(length))
    sequences = to_ragged(*[[*context, token] for token in range(len(COUNTS))])
    log_probs = (
        AttentionModel(COUNTS, TINY_ARCHITECTURE)
        .log_probabilities(sequences)
        .values.reshape(len(COUNTS), -1)
    )
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :-1], log_probs[0, :-1], atol=1e-6)


def test_token_affects_only_own_and_overlapping_windows():
    original = [0, 2, 3, 6, 9, 10, 7, 6, 3, 2, 0, 6, 9, 3]
    modified = [*original[:2], 9, *original[3:]]
    log_probs = AttentionModel(COUNTS, TINY_ARCHITECTURE).log_probabilities(
        to_ragged(original, [], modified), batch=3
    )
    assert np.flatnonzero(abs(log_probs.row(0) - log_probs.row(2)) > 1e-6).tolist() == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_model_learns_word_order_from_multiple_shards(spark):
    rng = Random(0)
    cycle = "one two three four five six seven eight nine ten".split() * 9
    train_rows = [(n, " ".join(cycle[n % 10 :][: 40 + n % 30])) for n in range(200)]
    schedule = TrainingSchedule(epochs=2, rounds=2, shard_tokens=3_000)
    scorer = LanguageScorer(
        make_documents_df(spark, train_rows), vocabulary_path(), schedule=schedule
    )
    test_rows = [(1, " ".join(cycle[:80])), (2, " ".join(rng.sample(cycle[:80], 80)))]
    ordered, shuffled = (
        scorer.score(make_documents_df(spark, test_rows)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 10 > shuffled.score


def test_parameter_update_shuffle_size_is_bounded(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100)]
    )
    schedule = TrainingSchedule(rounds=1, shard_tokens=250)
    scorers = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: scorers.append(
            LanguageScorer(docs_df, vocabulary_path(), schedule=schedule)
        ),
    )
    num_shards = scorers[0].train_tokens // schedule.shard_tokens + 1
    assert shuffle_bytes < 1.5 * num_shards * scorers[0].model.parameters.nbytes


@pytest.mark.parametrize("size", [1, 512, 1300])
def test_sums_arrays_across_block_boundaries(spark, size):
    arrays = np.random.default_rng(4).integers(-99, 99, (3, size)).astype(np.float32)
    blocks_df = spark.createDataFrame(pa.concat_tables(map(_split_into_blocks, arrays)))
    assert np.array_equal(_sum_blocks(blocks_df, size), arrays.sum(axis=0))


@pytest.mark.parametrize(
    "training", [make_edge_case_rows()[3:], []], ids=["awkward", "empty"]
)
def test_word_counts_are_exact_including_rare_words(spark, training):
    schedule = TrainingSchedule(rounds=1)
    scorer = LanguageScorer(
        make_documents_df(spark, training),
        vocabulary_path(),
        schedule=schedule,
        frequent_words=20,
    )
    scores = collect_rows(scorer.score(make_documents_df(spark, make_edge_case_rows())))
    assert_close(
        [row[:4] for row in scores],
        reference_unigram_scores(training, make_edge_case_rows()),
    )
    assert all(-math.inf < row[4] < 0 for row in scores)
    assert scorer.score(make_documents_df(spark, [])).count() == 0


def test_model_is_independent_of_broadcast_word_limit(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    schedule = TrainingSchedule(rounds=1)
    no_broadcast_model, broadcast_model = (
        LanguageScorer(
            docs_df, vocabulary_path(), schedule=schedule, frequent_words=limit
        ).model
        for limit in (0, 200)
    )
    assert np.array_equal(no_broadcast_model.parameters, broadcast_model.parameters)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} only{doc_id}") for doc_id in range(40)
    ]
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores = collect_rows(queries.language_scores(spark, str(tmp_path)))
    assert {row[0] for row in scores if not row[1]} == {
        doc_id for doc_id, _ in train_rows
    }
    assert {row[4] for row in scores} == {32 * len(train_rows)}
    assert_close(
        [(row[0], *row[2:4], row[5]) for row in scores],
        reference_unigram_scores(train_rows, rows),
    )
