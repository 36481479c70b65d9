"""Encode and decode a corpus with a pretrained byte-level BPE vocabulary.

The merges are compiled once into a `TokenAutomaton`, which is broadcast; its size depends only on
the vocabulary. Encoding and decoding need no shuffle. Token IDs match the output of the tokenizers
library without added special tokens, truncation or padding.
"""

import json
import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from starloom.functions.names import quoted
from starloom.llm.bpe_automaton import Merge, TokenAutomaton
from starloom.llm.bpe_split import find_word_offsets
from starloom.llm.ragged import Ragged
from starloom.llm.tasks import Batches, select_id_and_text, map_batches, slice_batches
from starloom.sources import files

# Each distinct word is encoded once per slice, so larger slices than usual are more efficient.
ENCODING_SLICE_BYTES = 6 << 20


class Tokenizer:
    """A byte-level BPE tokenizer. Each of ``special_tokens`` is always encoded as one token."""

    def __init__(self, automaton: TokenAutomaton, special_tokens: Mapping[bytes, int]):
        self.automaton = automaton
        self._specials = dict(special_tokens)
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = (
            re.compile(b"|".join(longest_first)) if special_tokens else None
        )

    @classmethod
    def from_json(cls, text: str) -> "Tokenizer":
        """Compile the contents of a ``tokenizer.json``, rejecting unsupported tokenizer types."""
        spec = json.loads(text)
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        unicode_to_byte = _build_unicode_to_byte_map()
        special_tokens = {
            entry["content"].encode(): entry["id"] for entry in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: content for content, token_id in special_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(unicode_to_byte.__getitem__, token))
        rules = spec["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        merges = [
            Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(TokenAutomaton(token_bytes, merges), special_tokens)

    @property
    def vocabulary_size(self) -> int:
        return len(self.automaton.labels.offsets) - 1

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts into token IDs. The texts must not be null."""
        content = Ragged.from_binary(texts)
        word_offsets = find_word_offsets(content, self._special_pattern)
        words = Ragged(content.values, word_offsets).to_binary().dictionary_encode()
        encoded = self.automaton.encode(
            Ragged.from_binary(words.dictionary)
        ).to_binary()
        special_indices = pc.index_in(
            words.dictionary, pa.array(list(self._specials), pa.binary())
        )
        special_ids = pa.array(
            [np.int32(i).tobytes() for i in self._specials.values()], pa.binary()
        )
        ids_by_word = pc.coalesce(special_ids.take(special_indices), encoded).take(
            words.indices
        )
        text_bounds = np.searchsorted(word_offsets, content.offsets)
        return Ragged.from_binary(ids_by_word, np.int32).merge_rows(text_bounds)

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.vocabulary_size))
        raw_texts = (
            self.automaton.labels.take(valid_ids.values)
            .merge_rows(valid_ids.offsets)
            .to_binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.tolist()], pa.string()
        )


@lru_cache(maxsize=4)
def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Compile and broadcast a ``tokenizer.json`` from a local path or a URI."""
    if "://" in path:
        return spark.sparkContext.broadcast(
            Tokenizer.from_json(files.read_text(spark, path))
        )
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Tokenizer.from_json(file.read()))


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize every row, including duplicates, returning its ``doc_id`` and ``token_ids``.

    Null and empty texts produce no tokens. With ``round_trip``, the token IDs are also decoded
    into a ``decoded`` column, which avoids a second pass when verifying the encoding.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
            ids = tokenizer.value.encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "token_ids": ids.to_lists()}
            if round_trip:
                columns["decoded"] = tokenizer.value.decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(
        select_id_and_text(docs, id_column, text_column), encode_batches, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token IDs, including special tokens, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown token IDs are skipped.
    """
    tokenizer = load_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            text = tokenizer.value.decode(Ragged.from_lists(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    doc_id = col(quoted(id_column)).cast("bigint").alias("doc_id")
    ids_df = encoded_df.select(doc_id, array_compact(quoted(ids_column)).alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map the characters used in vocabulary files back to byte values.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only a plain byte-level BPE without a normalizer can be compiled"
        )
