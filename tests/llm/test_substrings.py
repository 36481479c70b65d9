from itertools import groupby
from random import Random

import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    nulls_last,
    split_words,
)
from tests.support import assert_matches_sql, collect_rows


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        words = split_words(text)
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(ngram)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        duplicate_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated_text = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(words), sum(
            duplicate_mask
        ), duplicate_spans, deduplicated_text


def assert_matches_brute_force(spark, rows, window, bundle_bytes):
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeated_passages(
        docs_df, window=window, bundle_bytes=bundle_bytes
    )
    assert sorted(collect_rows(result_df), key=repr) == sorted(
        brute_force_dedup(rows, window), key=repr
    )


def test_detects_shared_passages_at_any_offset_and_length(spark):
    rng = Random(0)
    passage = [f"shared{i}" for i in range(400)]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(100, 1000), 200):
        start = rng.randrange(380)
        unique_words = [f"own{doc_id}.{i}" for i in range(25)]
        excerpt = passage[start : start + rng.choice([10, 19, 20, 21, 29, 45])]
        rows.append(
            (
                doc_id,
                "\n".join(
                    unique_words[: doc_id % 23] + excerpt + unique_words[: doc_id % 3]
                ),
            )
        )
    assert_matches_brute_force(spark, rows, 20, bundle_bytes=8_000)


@pytest.mark.parametrize("window", [1, 7, 8])
def test_removes_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("aAb", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(999), 80), texts)), window, 300
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_input_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 20, bundle_bytes=1_000)


def test_query_matches_reference_sql(spark, data_folder):
    data_dir = str(data_folder / "sf0.001")
    result_df = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.REPEATED_PASSAGES)
