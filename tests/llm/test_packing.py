import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np

from starloom.llm import queries
from starloom.llm.packing import CostModel, pack_balanced, pack_documents
from starloom.llm.queries import vocabulary_path
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text
from tests.support import collect_rows


def get_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and within capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_assigns_items_to_lowest_cost_sequence_with_capacity():
    rng, cost_model = Random(3), CostModel(1, 0.05)
    lengths = sorted((rng.randint(20, 100) for _ in range(300)), reverse=True)
    remaining = [100] * -(-sum(lengths) // 100)
    costs = [0.0] * len(remaining)
    packed_lengths = Counter()
    for item, start, length, sequence, offset in pack_balanced(
        lengths, 100, cost_model, slack=0
    ):
        candidates = [i for i in range(len(remaining)) if remaining[i] >= lengths[item]]
        if candidates:
            assert (length, sequence) == (
                lengths[item],
                min(candidates, key=costs.__getitem__),
            )
        else:
            assert remaining[sequence] == max(remaining)
        assert (start, offset) == (packed_lengths[item], 100 - remaining[sequence])
        packed_lengths[item] += length
        remaining[sequence] -= length
        costs[sequence] += cost_model(length)
    assert list(packed_lengths.values()) == lengths and min(remaining) >= 0


def test_balances_long_items_across_sequences():
    lengths_by_sequence = defaultdict(list)
    for placement in pack_balanced([40] * 4 + [10] * 16, 80, CostModel(1, 1), slack=0):
        lengths_by_sequence[placement.sequence].append(placement.length)
    assert list(lengths_by_sequence.values()) == [[40, 10, 10, 10, 10]] * 4


def test_packs_every_token_exactly_once(spark, library_tokenizer):
    rows = make_edge_case_rows() + [(50, generate_text(1, 200))] * 60
    pieces = pack_documents(
        make_documents_df(spark, rows),
        vocabulary_path(),
        end_token=70_000,
        capacity=256,
        pool_bytes=50_000,
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.tokens, "<u4").tolist(), piece.start
        )
    )
    assert packed_tokens == Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*library_tokenizer.encode(text or "").ids, 70_000]
        )
    )
    assert sum(get_sequence_lengths(pieces, 256)) == packed_tokens.total()
    assert (
        len({p.sequence_id >> 32 for p in pieces if (p.doc_id, p.start) == (50, 0)}) > 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), vocabulary_path(), end_token=1
        ).count()
        == 0
    )


def test_packing_query_has_low_padding_overhead(spark, data_folder, library_tokenizer):
    data_dir = str(data_folder / "sf0.001")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    token_ids = {
        n: np.array([*library_tokenizer.encode(text).ids, 1], "<u4") for n, text in rows
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.985 * 2048 * len(lengths)
    )
