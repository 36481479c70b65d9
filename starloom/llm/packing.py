"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention masked per document, a piece of n tokens has a linear cost for the dense layers plus
a quadratic cost for attention. Pieces are processed in descending order of cost, and each is
assigned to the lowest-cost sequence with enough remaining capacity. Pieces are first
hash-partitioned into pools of bounded size, each a representative sample of the corpus, and every
pool is packed by one task. The tokens are shuffled only once.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from starloom.llm.bpe import ENCODING_SLICE_BYTES, load_tokenizer
from starloom.llm.ragged import Ragged, ranges
from starloom.llm.tasks import Batches, select_id_and_text, map_batches, slice_batches

_PIECES_SCHEMA = (
    "doc_id long, start long, doc_tokens long, checksum long, copy long, tokens binary"
)
_PLACEMENTS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, tokens binary"
)
# Per-row overhead, added to the text size when sizing pools.
_ROW_BYTES = 100


@dataclass(frozen=True)
class CostModel:
    """Compute cost of n tokens. Defaults model a width w = 1024 transformer: 24 w^2 n + 4 w n^2."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, tokens):
        return self.linear * tokens + self.quadratic * tokens * tokens


class Placement(NamedTuple):
    """Assigns ``length`` tokens of ``item``, from ``start``, to ``offset`` in ``sequence``."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: CostModel, slack: float
) -> Iterator[Placement]:
    """Assign each item to the lowest-cost sequence it fits in. Items must be sorted longest first.

    Allocates the minimum number of sequences, plus an extra fraction ``slack``. An item that does
    not fit in any sequence is split across those with the most remaining capacity.
    """
    num_sequences = -(-sum(lengths) // capacity)
    num_sequences += int(num_sequences * slack)
    remaining = [capacity] * num_sequences
    costs = [0.0] * num_sequences
    # Sequences known to fit the current item are ordered by cost, the rest by most free capacity.
    cost_heap = []
    capacity_heap = [(-capacity, sequence) for sequence in range(num_sequences)]
    for item, length in enumerate(lengths):
        while capacity_heap and -capacity_heap[0][0] >= length:
            _, sequence = heappop(capacity_heap)
            heappush(cost_heap, (costs[sequence], sequence))
        start = 0
        while start < length:
            _, sequence = heappop(cost_heap or capacity_heap)
            piece_length = min(length - start, remaining[sequence])
            yield Placement(
                item, start, piece_length, sequence, capacity - remaining[sequence]
            )
            start += piece_length
            remaining[sequence] -= piece_length
            costs[sequence] += cost_model(piece_length)
            heappush(capacity_heap, (-remaining[sequence], sequence))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_token: int,
    capacity: int = 2048,
    cost_model: CostModel = CostModel(),
    slack: float = 0.005,
    pool_bytes: int = 12 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_token``; null or empty text yields only
    that token. Every row is packed, including duplicates and rows with a null id. Ties are broken
    by id and position, so the result does not depend on row order. The output columns are:

    - ``doc_id``, ``doc_tokens``: the document's id and token count.
    - ``start``, ``length``, ``tokens``: the piece, with token ids as little-endian 32-bit integers.
    - ``sequence_id``, ``offset``: its position. Offsets are contiguous, but sequence ids are not.
    - ``cost``: its estimated cost.

    ``slack`` is the fraction of padding allowed so that fewer short documents are split.
    ``pool_bytes`` is the approximate amount of text per pool.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    if capacity < 1 or end_token < 0:
        raise ValueError(
            "The capacity must be positive and the end token must not be negative"
        )
    token_dtype = np.min_scalar_type(max(tokenizer.value.vocabulary_size, end_token))
    texts = select_id_and_text(docs, id_column, text_column)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 0
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        copy_counts = Counter()
        for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
            token_ids = tokenizer.value.encode(batch["text"])
            token_ids = Ragged(
                token_ids.values.astype(token_dtype), token_ids.offsets
            ).append_to_rows(end_token)
            yield _split_to_capacity(batch["doc_id"], token_ids, capacity, copy_counts)

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_pool(
            key[0].as_py(), pieces, token_dtype, capacity, cost_model, slack
        )

    pool_id = pmod(
        xxhash64("doc_id", "start", "checksum", "copy"),
        lit(total_bytes // pool_bytes + 1),
    )
    pieces = map_batches(texts, tokenize_and_split, _PIECES_SCHEMA).withColumn(
        "pool", pool_id
    )
    return pieces.groupBy("pool").applyInArrow(pack, _PLACEMENTS_SCHEMA)


def _split_to_capacity(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, copy_counts: Counter
) -> pa.RecordBatch:
    """Split documents into pieces, numbering a task's duplicates to spread them across pools."""
    checksums = [zlib.crc32(token_ids.row(row)) for row in range(len(doc_ids))]
    copy_numbers = []
    for doc_key in zip(doc_ids.to_pylist(), checksums):
        copy_numbers.append(copy_counts[doc_key])
        copy_counts[doc_key] += 1
    piece_counts = -(-token_ids.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    tokens = Ragged(
        token_ids.values,
        np.append(token_ids.offsets[doc_indices] + starts, len(token_ids.values)),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "doc_tokens": token_ids.lengths[doc_indices],
            "checksum": np.array(checksums)[doc_indices],
            "copy": np.array(copy_numbers)[doc_indices],
            "tokens": tokens.to_binary(),
        }
    )


def _pack_pool(
    pool_id: int,
    pieces: pa.Table,
    token_dtype: np.dtype,
    capacity: int,
    cost_model: CostModel,
    slack: float,
) -> pa.Table:
    tokens = Ragged.from_binary(pieces["tokens"], token_dtype)
    tiebreakers = [
        pieces[name].fill_null(0).to_numpy() for name in ("checksum", "start", "doc_id")
    ]
    order = np.lexsort([*tiebreakers, -tokens.lengths])
    placements = np.array(
        list(pack_balanced(tokens.lengths[order].tolist(), capacity, cost_model, slack))
    )
    placements[:, 0] = order[placements[:, 0]]
    # Restore input order so that the placements slice the token buffer without reordering it.
    item, start, length, sequence, offset = placements[
        np.lexsort([placements[:, 1], placements[:, 0]])
    ].T
    token_offsets = np.append(tokens.offsets[item] + start, len(tokens.values))
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(item),
            "start": pieces["start"].to_numpy()[item] + start,
            "length": length,
            "doc_tokens": pieces["doc_tokens"].take(item),
            "sequence_id": (pool_id << 32) + sequence,
            "offset": offset,
            "cost": cost_model(length.astype(float)),
            "tokens": Ragged(tokens.values.astype("<u4"), token_offsets).to_binary(),
        }
    )
