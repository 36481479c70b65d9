from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm.tasks import stage
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, write_parquet

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def add_document_metadata(rows):
    return [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]


def test_pipeline_applies_all_stages(spark, tmp_path, library_tokenizer):
    clean = {doc_id: generate_text(doc_id, 600) for doc_id in range(40)}
    # The low-quality text and the password are synthetic test data.
    low_quality = {
        doc_id: "!! ".join(generate_text(doc_id, 200).upper().split())
        for doc_id in range(40, 50)
    }
    duplicates = {50: clean[1].replace(" ", "\n"), 51: clean[2].replace("ka", "Ka", 1)}
    with_secret = {
        52: f"{generate_text(52, 300)} password=made-up-for-the-test {generate_text(53, 9)}"
    }
    texts = clean | low_quality | duplicates | with_secret
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        add_document_metadata(texts.items()),
    )
    write_parquet(
        tmp_path / "labels.parquet",
        LABEL_SCHEMA,
        [(n, int(n < 40)) for n in range(0, 50, 2)],
    )

    token_ids = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.tokens, "<u4").tolist()
        )
    masked = {52: with_secret[52].replace("made-up-for-the-test", "<SECRET>")}
    assert {
        n: library_tokenizer.decode(ids[:-1]) for n, ids in token_ids.items()
    } == clean | masked


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_all_stages_handle_edge_case_input(spark, tmp_path, rows):
    write_parquet(
        tmp_path / "labels.parquet", LABEL_SCHEMA, [(6, 1), (None, 0), (7, None)]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, add_document_metadata(rows))
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, transform), num_dropped in zip(filters, [0, 4, 5, 0]):
        result_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(result_df.collect()) <= Counter(docs_df.collect())
        assert result_df.count() == max(len(rows) - num_dropped, 0)
    assert pack(spark, docs_df, str(tmp_path)).where("start = 0").count() == len(rows)


def test_masking_updates_n_chars(spark):
    # The token is a fake credential.
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        add_document_metadata([(1, "token: not-a-real-token-at-all")]),
    )
    (row,) = corpus_pipeline.mask_secrets(spark, docs_df, "").collect()
    assert (row.text, row.n_chars) == ("token: <SECRET>", 15)
