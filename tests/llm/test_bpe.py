import hashlib
import os
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.bpe import (
    Tokenizer,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from starloom.llm.bpe_automaton import Merge, TokenAutomaton
from starloom.llm.queries import vocabulary_path
from starloom.llm.ragged import Ragged
from tests.llm.corpus import make_edge_case_rows, make_documents_df
from tests.support import assert_rows, make_df, collect_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "l",
    "e",
    "S",
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x85",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "1",
    "½",
    "é",
    "́",
    "😀",
    "!",
    "aaaa",
    "====",
    "the",
]


def random_merges(seed: int) -> tuple[list[bytes], list[Merge]]:
    """Generate BPE merges over two letters, including pairs like ``a a`` and unreachable rules."""
    rng = Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    tokens, merges = [*b"ab"], []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: rng.randint(2, len(tokens))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            tokens.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    return vocab, merges


def apply_merges_sequentially(word: bytes, merges: list[Merge]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_merges(seed):
    vocab, merges = random_merges(seed)
    automaton = TokenAutomaton(vocab, merges)
    words = [
        bytes(chars) for length in range(10) for chars in product(b"ab", repeat=length)
    ]
    encoded = (
        automaton.encode(Ragged.from_binary(pa.array(words))).to_lists().to_pylist()
    )
    assert encoded == [apply_merges_sequentially(word, merges) for word in words]
    for tokens in product([*b"ab", *range(256, 263)], repeat=3):
        word = b"".join(vocab[token] for token in tokens)
        assert automaton.accepts(tokens) == (
            apply_merges_sequentially(word, merges) == list(tokens)
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer(spark, library_tokenizer, texts):
    tokenizer = load_tokenizer(spark, vocabulary_path()).value
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == [
        library_tokenizer.encode(text).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_encode_decode_round_trip(spark, library_tokenizer, rows):
    encoded_df = encode_documents(
        make_documents_df(spark, rows), Path(vocabulary_path()).as_uri()
    )
    assert collect_rows(encoded_df) == [
        (n, library_tokenizer.encode(text or "").ids) for n, text in rows
    ]
    assert_rows(
        decode_documents(encoded_df, vocabulary_path()),
        [(n, text or "") for n, text in rows],
    )


def test_decodes_invalid_utf8_and_unknown_ids_like_reference(spark, library_tokenizer):
    malformed_ids = library_tokenizer.encode("a😀").ids[:-1] + [60_000, 64]
    rows = [(1, malformed_ids), (2, None), (3, [None, 64, -1])]
    encoded_df = make_df(spark, "doc_id int, token_ids array<int>", rows)
    decoded_df = decode_documents(encoded_df, vocabulary_path())
    assert_rows(
        decoded_df, [(1, library_tokenizer.decode(malformed_ids)), (2, ""), (3, "a")]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_round_trip_query_returns_digests(spark, data_folder, library_tokenizer):
    def compute_digests(doc_id, text):
        ids = library_tokenizer.encode(text).ids
        payloads = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(payload.encode()).hexdigest() for payload in payloads],
        )

    data_dir = str(data_folder / "sf0.001")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_rows(
        queries.token_round_trip(spark, data_dir),
        [compute_digests(*row) for row in rows],
    )
