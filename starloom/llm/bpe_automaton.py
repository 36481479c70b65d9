"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop for every byte, and applies a gadget
for each merge ``left right -> joined`` in order:

1. Every state with an arc for ``left`` gains an arc for ``joined`` to the target of ``right``.
2. ``left`` is redirected to a new copy of its old target, which has no arc for ``right``.

All arcs with the same label share a target, so the transition table only stores the labels that
each state disallows. Columns are ordered so that a gadget closes (disallows) one contiguous range:
``right`` and the tokens that later gadgets build by appending to it. Each row is therefore a short
sorted list of range bounds.

Every byte string corresponds to exactly one path. Encoding finds that path; decoding emits the
labels of its arcs.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import Ragged, lengths_to_offsets

START = 0
NO_ARC = -1
_FEW_WORDS = 16


class Merge(NamedTuple):
    """A BPE rule that merges two adjacent tokens into a new one. All fields are token ids."""

    left: int
    right: int
    joined: int


class LabelTrie:
    """A trie for longest-prefix matching of token labels.

    Nodes are numbered breadth-first, so a node's children are consecutive. Four 64-bit masks per
    node mark the bytes that have a child, and a popcount up to a byte's bit locates that child.
    """

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = {label[:end] for label in tokens for end in range(len(label) + 1)}
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        masks = [0] * (4 * len(node_ids))
        longest = [NO_ARC]
        for prefix in filter(None, node_ids):
            parent = node_ids[prefix[:-1]]
            masks[4 * parent + prefix[-1] // 64] |= 1 << prefix[-1] % 64
            longest.append(tokens.get(prefix, longest[parent]))
        self._masks = np.array(masks, np.uint64)
        self._children_before = lengths_to_offsets(
            np.bitwise_count(self._masks)
        ).astype(np.int32)
        self._longest = np.array(longest, np.int32)

    def longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that is a prefix of each ``data[start:end]``, or `NO_ARC`."""
        last_node = np.zeros(len(starts), np.int32)
        active = np.flatnonzero(starts < ends)
        node = last_node[active]
        pos = starts[active]
        end = ends[active]
        while len(active):
            byte = data.take(pos, mode="clip")
            slot = 4 * node + (byte >> 6)
            shifted_mask = self._masks.take(slot) << (63 - (byte & 63))
            found = np.flatnonzero((shifted_mask.view(np.int64) < 0) & (pos < end))
            node = self._children_before.take(slot[found]) + np.bitwise_count(
                shifted_mask[found]
            )
            active = active[found]
            pos = pos[found] + 1
            end = end[found]
            last_node[active] = node
        return self._longest.take(last_node)


class TokenAutomaton:
    """A DFA built from ``merges`` (highest priority first) and ``labels`` (each token's bytes)."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]):
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len({labels[byte_token] for byte_token in byte_tokens}) < 256:
            raise ValueError("Every byte must have a token")
        columns, closed_ranges = _assign_token_columns(len(labels), byte_tokens, merges)
        targets, rows = _apply_gadgets(byte_tokens, merges, closed_ranges)
        states = {
            state: index
            for index, state in enumerate(sorted({START, *targets.values()}))
        }

        self.labels = Ragged.from_binary(pa.array(labels, pa.binary()))
        self._length = self.labels.lengths
        self._column = np.array(columns)
        self._target = np.array(
            [states.get(targets.get(t), NO_ARC) for t in range(len(labels))]
        )
        self._closed = np.array(
            [
                new * len(labels) + bound
                for old, new in states.items()
                for bound in rows[old]
            ],
            int,
        )
        self._trie = LabelTrie({labels[token]: token for token in targets})
        data, offsets = self.labels
        self._shorter = self._trie.longest(data, offsets[:-1], offsets[1:] - 1)

    def has_arc(self, state, token):
        """Return whether ``state`` has an arc for ``token``. Both may be arrays."""
        cell = state * len(self._column) + self._column[token]
        return self._closed.searchsorted(cell, "right") & 1 == 0

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the bytes it decodes to."""
        tokens = np.array(tokens, int)
        states = np.append(START, self._target[tokens])
        return NO_ARC not in states and bool(self.has_arc(states[:-1], tokens).all())

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word as the tokens on its unique path through the automaton.

        The search tries the longest label first and backtracks at dead ends. Each prefix also has
        a unique path, so no position is reached twice and the search runs in linear time. It is
        vectorized across words until only a few long ones remain.
        """
        data, offsets = words
        # Store each token on the path at the index of its last byte.
        path = np.full(len(data), NO_ARC, np.int32)
        non_empty = words.lengths > 0
        pos = start = offsets[:-1][non_empty]
        end = offsets[1:][non_empty]
        token = self._trie.longest(data, pos, end)
        while len(token) > _FEW_WORDS:
            state = np.where(pos == start, START, self._target[path[pos - 1]])
            advancing = np.flatnonzero(self.has_arc(state, token))
            pos = pos.copy()
            consumed = token[advancing]
            token = self._shorter[token]
            pos[advancing] = next_pos = pos[advancing] + self._length[consumed]
            path[next_pos - 1] = consumed
            token[advancing] = self._trie.longest(data, next_pos, end[advancing])
            active = np.flatnonzero(pos < end)
            pos = pos[active]
            start = start[active]
            end = end[active]
            token = token[active]
            while len(dead_ends := np.flatnonzero(token == NO_ARC)):
                prev_token = path[pos[dead_ends] - 1]
                path[pos[dead_ends] - 1] = NO_ARC
                pos[dead_ends] -= self._length[prev_token]
                token[dead_ends] = self._shorter[prev_token]
        for word_start, word_end in zip(start, end):
            path[word_start:word_end] = self._walk(data[word_start:word_end])
        token_ends = np.flatnonzero(path != NO_ARC)
        return Ragged(path[token_ends], np.searchsorted(token_ends, offsets))

    def _walk(self, word: np.ndarray) -> list[int]:
        """Run the `encode` search on one word, where vectorization would only add overhead."""
        starts = np.arange(len(word))
        longest = self._trie.longest(
            word, starts, np.full_like(starts, len(word))
        ).tolist()
        path, pos = [NO_ARC] * len(word), 0
        while pos < len(word):
            token = longest[pos]
            while not self.has_arc(
                self._target[path[pos - 1]] if pos else START, token
            ):
                while self._shorter[token] == NO_ARC:
                    token, path[pos - 1] = path[pos - 1], NO_ARC
                    pos -= self._length[token]
                token = self._shorter[token]
            pos += self._length[token]
            path[pos - 1] = token
        return path


def _apply_gadgets(
    byte_tokens: Sequence[int],
    merges: Sequence[Merge],
    closed_ranges: Sequence[tuple[int, int]],
) -> tuple[dict[int, int], list[array]]:
    """Return each token's target state and the bounds of each state's disallowed ranges."""
    targets = dict.fromkeys(byte_tokens, START)
    rows = [array("i")]
    for (left, right, joined), (start, end) in zip(merges, closed_ranges):
        if (
            not {left, right} <= targets.keys()
            or bisect_right(rows[targets[left]], start) % 2
        ):
            continue  # These two tokens are never adjacent after the earlier merges.
        row = rows[targets[left]]
        lo, hi = bisect_left(row, start), bisect_right(row, end)
        bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
        targets[joined] = targets[right]
        targets[left] = len(rows)
        rows.append(row[:lo] + array("i", bounds) + row[hi:])
    return targets, rows


def _assign_token_columns(
    tokens: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column and the range of columns that each merge disallows.

    Each token is followed by all tokens built by appending to it, in reverse merge order.
    """
    widths = [1] * tokens
    for left, _, joined in reversed(merges):
        widths[left] += widths[joined]
    columns, ends, next_column = [0] * tokens, {}, 0
    for byte_token in byte_tokens:
        columns[byte_token] = next_column
        next_column = ends[byte_token] = next_column + widths[byte_token]
    closed_ranges = []
    for left, right, joined in merges:
        if left not in ends or right not in ends or joined in ends:
            raise ValueError("Every merge must join two earlier tokens into a new one")
        closed_ranges.append((columns[right], ends[right]))
        ends[joined] = ends[left]
        columns[joined] = ends[left] = ends[left] - widths[joined]
    return columns, closed_ranges
