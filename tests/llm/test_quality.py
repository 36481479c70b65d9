import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.quality import QualitySample, hash_ngrams
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text
from tests.support import assert_rows, make_df, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text: uppercased, pipe-separated or with repeated words."""
    words = generate_text(seed, 80).split()
    repeated_words = [word for word in words[:6] for _ in range(12)]
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(repeated_words)][
        seed % 3
    ]


CORPUS = [
    (n, make_corrupted_text(n) if n % 5 == 0 else generate_text(n, 20 + n % 300))
    for n in range(100, 700)
]
HALF_LABELLED = [(doc_id, int(doc_id % 5 > 0)) for doc_id, _ in CORPUS[:300]]


def test_selection_generalizes_to_unlabelled_documents(spark):
    docs_df = make_documents_df(spark, CORPUS)
    sample = QualitySample(docs_df, make_df(spark, LABEL_SCHEMA, HALF_LABELLED))
    assert_rows(
        sample.scores().select("doc_id", "kept"), [(n, n % 5 > 0) for n, _ in CORPUS]
    )
    assert sample.selected().dtypes == docs_df.dtypes
    assert_rows(
        sample.selected().select("doc_id", "text"), [r for r in CORPUS if r[0] % 5]
    )


def test_selects_top_k_by_likelihood_ratio_with_gumbel_noise(spark):
    labels_df = make_df(spark, LABEL_SCHEMA, HALF_LABELLED)
    sample = QualitySample(
        make_documents_df(spark, CORPUS), labels_df, size=123, buckets=512
    )
    _, log_weights, keys, is_selected = map(
        np.array, zip(*sorted(collect_rows(sample.scores())))
    )

    doc_ngrams = [
        hash_ngrams(pa.array([text]), 512).values.tolist() for _, text in CORPUS
    ]
    raw_counts = Counter(bucket for ngrams in doc_ngrams for bucket in ngrams)
    target_counts = Counter(
        b
        for ngrams, (_, label) in zip(doc_ngrams, HALF_LABELLED)
        if label
        for b in ngrams
    )
    p_raw = [(raw_counts[b] + 1) / (raw_counts.total() + 512) for b in range(512)]
    p_target = [
        (target_counts[b] + 512 * p_raw[b]) / (target_counts.total() + 512)
        for b in range(512)
    ]
    log_ratios = [math.log(p / q) for p, q in zip(p_target, p_raw)]
    expected = [
        sum(log_ratios[b] for b in ngrams) * min(1, 256 / len(ngrams))
        for ngrams in doc_ngrams
    ]

    assert log_weights == pytest.approx(expected)
    assert (
        is_selected.sum() == 123 and keys[is_selected].min() > keys[~is_selected].max()
    )
    noise = keys - log_weights
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.15
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows()
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(6, 1), (6, 1), (7, 1), (7, 0), (None, 1), (4, None), (99, 0)],
    )
    sample = QualitySample(make_documents_df(spark, rows), labels_df)
    scores = collect_rows(sample.scores())
    assert Counter(row[0] for row in scores) == Counter(doc_id for doc_id, _ in rows)
    assert {row[1] for row in scores if row[0] in (1, 2, 3)} == {0}
    assert len({row for row in scores if row[0] == 6}) == 1
    assert_rows(
        sample.selected().select("doc_id"), [row[:1] for row in scores if row[3]]
    )


@pytest.mark.parametrize("rows", [[], CORPUS[:20]])
def test_selects_all_documents_when_labels_are_empty(spark, rows):
    sample = QualitySample(
        make_documents_df(spark, rows), make_df(spark, LABEL_SCHEMA, [])
    )
    assert sample.selected().count() == len(rows)


def test_predicts_held_out_labels_on_sample_corpus(spark, data_folder):
    data_dir = str(data_folder / "sf0.01")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = QualitySample(docs_df, labels_df.where("doc_id % 2 = 0")).scores()
    held_out_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    results = collect_rows(held_out_df.select("kept", "quality"))
    assert np.mean([prediction == label for prediction, label in results]) > 0.98
