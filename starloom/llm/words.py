"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.ragged import Ragged, lengths_to_offsets

SPACE = 0x20


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """A batch of tokenized texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Each row of ``spaced`` holds one space followed by a word's UTF-8 bytes, so a space-separated
    run of consecutive words is a contiguous slice of its values.
    """

    spaced: Ragged
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = Ragged.from_binary(texts)
        data = np.insert(data, offsets[:-1], SPACE)
        is_space = is_whitespace(data)
        precedes_word = is_space & np.append(~is_space[1:], False)
        starts = np.flatnonzero(precedes_word)
        ends = np.flatnonzero(~is_space & np.append(is_space[1:], True))
        spaced = Ragged(
            data[~is_space | precedes_word], lengths_to_offsets(ends - starts + 1)
        )
        spaced.values[spaced.offsets[:-1]] = SPACE
        return cls(spaced, np.searchsorted(starts, offsets + np.arange(len(offsets))))

    def distinct(self) -> tuple[pa.BinaryArray, Ragged]:
        """Return the vocabulary of space-prefixed words and each text as indices into it."""
        encoded = self.spaced.to_binary().dictionary_encode()
        return encoded.dictionary, Ragged(encoded.indices.to_numpy(), self.bounds)


def hash128(strings: pa.BinaryArray) -> np.ndarray:
    """Return a 128-bit hash of each string, as two rows of 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, strings.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit can affect every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position. Windows near the end are truncated."""
    factors = mix64(np.arange(1, window_size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros_like(hashes)
    for shift, factor in enumerate(factors[: len(hashes)]):
        total[: len(hashes) - shift] += hashes[shift:] * factor
    return mix64(total)
