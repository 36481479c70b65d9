"""Substring deduplication: remove repeated passages using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so any window-length passage
contains a complete block. The algorithm has three steps:

1. **Probe.** Index the blocks, and look up the block-length n-gram at every word position.
2. **Extend.** Extending every probe-block pair would take quadratic time on a passage shared by
   many documents. Instead, extend each hit to every window that contains it, and compare each
   extension with the earliest one that has the same words.
3. **Chain.** Merge overlapping or adjacent duplicate extensions into maximal repeats and remove
   them.

Documents are processed in bundles of bounded size. A bundle emits each distinct hash once, packed
into one row per bucket, so a frequent passage counts once per bundle. Anchors use short hashes,
since a false positive only costs an extension. Extensions are compared by 128-bit hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starloom.llm.ragged import Ragged, lengths_to_offsets, ranges, mark_run_starts
from starloom.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    slice_batches,
    stage,
)
from starloom.llm.words import Words, hash128, rolling_hashes

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# An anchor's two lowest bits flag whether it is a block and whether it repeats within its bundle.
_IS_BLOCK = np.uint32(1)
_IS_REPEATED = np.uint32(2)
_FLAGS = np.uint32(3)

_ANCHORS_SCHEMA = "bucket long, bundle long, anchors binary"
_EXTENSIONS_SCHEMA = "bucket long, bundle long, low binary, high binary, doc_ids binary, starts binary, known binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bundle_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id (nulls last), then by position in the document.
    Duplicates are detected on the original input, and words are compared without normalization.
    Rows that share an id are ranked in input order, so only one copy of a duplicate row keeps its
    text. Null and blank texts have no words.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats``
    as ranges of word positions, and the ``text`` of the remaining words, joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")

    def assign_bundles(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        for bundle_id, batch in enumerate(
            slice_batches(batches, size=bundle_bytes), first_id
        ):
            batch = batch.append_column(
                "bundle", pa.array(np.full(len(batch), bundle_id))
            )
            yield batch.append_column("row", pa.array(np.arange(len(batch))))

    texts = select_id_and_text(docs, id_column, text_column)
    observation = Observation()
    bundled_docs = map_batches(
        texts, assign_bundles, "doc_id long, text string, bundle long, row long"
    )
    observed_docs = bundled_docs.observe(
        observation, F.sum(octet_length("text")).alias("bytes")
    )
    bundles = stage(observed_docs, compression="zstd").groupBy("bundle")
    search = _RepeatedPassageSearch(
        window, buckets=(observation.get["bytes"] or 0) // (2 * bundle_bytes) + 1
    )

    anchors = bundles.applyInArrow(lambda rows: search.anchors(rows), _ANCHORS_SCHEMA)
    hits = stage(
        anchors.groupBy("bucket").applyInArrow(_find_repeated_anchors, _ANCHORS_SCHEMA)
    )
    extensions = bundles.cogroup(hits.groupBy("bundle")).applyInArrow(
        lambda rows, bundle_hits: search.extend(rows, bundle_hits), _EXTENSIONS_SCHEMA
    )
    duplicates = stage(
        extensions.groupBy("bucket").applyInArrow(
            _find_duplicate_extensions, "bundle long, starts binary"
        )
    )
    return bundles.cogroup(duplicates.groupBy("bundle")).applyInArrow(
        lambda rows, bundle_duplicates: search.cut(rows, bundle_duplicates),
        _RESULT_SCHEMA,
    )


class _Bundle(NamedTuple):
    """Tokenized documents sorted by id, then input order. Word positions are bundle-wide."""

    doc_ids: pa.ChunkedArray
    words: Words

    @classmethod
    def of(cls, rows: pa.Table) -> "_Bundle":
        rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        return cls(rows["doc_id"], Words.split(rows["text"]))

    def word_hashes(self) -> np.ndarray:
        vocabulary, indices = self.words.distinct()
        return hash128(vocabulary).take(indices.values, axis=1)

    def starts(self, width: int) -> Ragged:
        """Return the start positions of all n-grams of ``width`` words in each document."""
        counts = np.maximum(np.diff(self.words.bounds) - width + 1, 0)
        return Ragged(
            ranges(self.words.bounds[:-1], counts), lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The deduplication steps that operate on a bundle's tokenized text."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def anchors(self, rows: pa.Table) -> pa.Table:
        bundle = _Bundle.of(rows)
        starts = bundle.starts(self.block)
        keys = self._anchor_keys(bundle.word_hashes()[0], starts.values)
        flagged_keys = np.sort(keys | (starts.position_in_row % self.block == 0))
        run_starts = np.flatnonzero(mark_run_starts(flagged_keys | _FLAGS))
        counts = np.diff(run_starts, append=len(flagged_keys))
        distinct_keys = (
            flagged_keys[run_starts + counts - 1] | (counts > 1) * _IS_REPEATED
        )
        buckets, bounds = _find_runs(distinct_keys >> 32)
        anchors = Ragged(distinct_keys.astype(np.uint32), bounds).to_binary()
        return _addressed(buckets, rows, anchors=anchors)

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        bundle = _Bundle.of(rows)
        hashes = bundle.word_hashes()
        probes = bundle.starts(self.block).values
        hit_anchors = Ragged.from_binary(hits["anchors"], np.uint32)
        hit_keys = (
            hits["bucket"].to_numpy()[hit_anchors.row_of_value] << 32
            | hit_anchors.values
        ).view("u8")
        is_hit = pc.is_in(self._anchor_keys(hashes[0], probes), pa.array(hit_keys))
        hit_positions = probes[is_hit.to_numpy(zero_copy_only=False)]
        contains_hit = _coverage_mask(
            hit_positions - (self.window - self.block),
            hit_positions + 1,
            hashes.shape[1],
        )
        window_starts = bundle.starts(self.window)
        window_starts = window_starts.where(contains_hit[window_starts.values])

        low, high = (
            rolling_hashes(half, self.window)[window_starts.values] for half in hashes
        )
        order = np.lexsort([high, low := self._bucketed(low)])
        low = low[order]
        high = high[order]
        starts = window_starts.values[order].astype(np.uint32)
        doc_ids = bundle.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        is_first = mark_run_starts(low, high)
        buckets, bounds = _find_runs(low >> 32)

        def pack_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            return Ragged(values, bounds).where(mask).to_binary()

        return _addressed(
            buckets,
            rows,
            low=pack_by_bucket(low.astype(np.uint32), is_first),
            high=pack_by_bucket(high, is_first),
            doc_ids=pack_by_bucket(
                doc_ids[window_starts.row_of_value[order]], is_first
            ),
            starts=pack_by_bucket(starts, is_first),
            known=pack_by_bucket(starts, ~is_first),
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        doc_ids, (space_prefixed_words, bounds) = _Bundle.of(rows)
        starts = Ragged.from_binary(duplicates["starts"], np.uint32).values.astype(
            np.int64
        )
        is_repeat = _coverage_mask(starts, starts + self.window, bounds[-1])
        positions = Ragged(np.arange(bounds[-1]), bounds)
        retained = positions.where(~is_repeat)
        removed = positions.where(is_repeat)
        text = (
            space_prefixed_words.take(retained.values)
            .merge_rows(retained.offsets)
            .to_binary()
        )

        doc_indices = removed.row_of_value
        run_starts = np.flatnonzero(
            mark_run_starts(doc_indices, removed.values - np.arange(len(doc_indices)))
        )
        span_starts = removed.values[run_starts] - bounds[doc_indices[run_starts]]
        spans = [
            span_starts,
            span_starts + np.diff(run_starts, append=len(doc_indices)),
        ]
        repeats = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(run_starts, removed.offsets), pa.int32()),
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": positions.lengths,
                "n_removed": removed.lengths,
                "repeats": repeats,
                "text": pc.ascii_ltrim(text.cast(pa.string()), " "),
            }
        )

    def _anchor_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._bucketed(rolling_hashes(hashes, self.block)[starts]) & ~np.uint64(
            _FLAGS
        )

    def _bucketed(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each hash with its bucket id."""
        return (hashes >> 32) * np.uint64(
            self.buckets
        ) & ~_LOW_32_BITS_MASK | hashes & _LOW_32_BITS_MASK


def _find_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return each bundle's anchors that repeat in the corpus and occur at least once as a block."""
    flagged_anchors = Ragged.from_binary(bucket["anchors"], np.uint32)
    anchors = flagged_anchors.values & ~_FLAGS
    sorted_anchors = np.sort(flagged_anchors.values)
    run_starts = np.flatnonzero(mark_run_starts(sorted_anchors | _FLAGS))
    merged = np.bitwise_or.reduceat(sorted_anchors, run_starts)
    merged |= (np.diff(run_starts, append=len(sorted_anchors)) > 1) * _IS_REPEATED
    is_hit = pc.is_in(anchors, pa.array(merged[merged & _FLAGS == _FLAGS] & ~_FLAGS))
    hits = Ragged(anchors, flagged_anchors.offsets).where(
        is_hit.to_numpy(zero_copy_only=False)
    )
    result = bucket.select(["bucket", "bundle"]).append_column(
        "anchors", hits.to_binary()
    )
    return result.filter(hits.lengths > 0)


def _find_duplicate_extensions(bucket: pa.Table) -> pa.Table:
    """Return, per bundle, the start positions of extensions that duplicate an earlier one."""
    starts = Ragged.from_binary(bucket["starts"], np.uint32)
    low, high, doc_ids = (
        Ragged.from_binary(bucket[name], dtype).values
        for name, dtype in (
            ("low", np.uint32),
            ("high", np.uint64),
            ("doc_ids", np.int64),
        )
    )
    order = np.lexsort(
        [bucket["bundle"].to_numpy()[starts.row_of_value], doc_ids, low, high]
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~mark_run_starts(low[order], high[order])
    duplicate_starts = pc.binary_join_element_wise(
        starts.where(is_duplicate).to_binary(), bucket["known"], b""
    )
    return pa.table({"bundle": bucket["bundle"], "starts": duplicate_starts})


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any ``[start, end)`` range."""
    start_counts = np.bincount(np.maximum(starts, 0), minlength=size + 1)
    return np.cumsum(start_counts - np.bincount(ends, minlength=size + 1))[:-1] > 0


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(mark_run_starts(sorted_values))
    return sorted_values[run_starts].astype(np.int64), np.append(
        run_starts, len(sorted_values)
    )


def _addressed(buckets: np.ndarray, rows: pa.Table, **columns: pa.Array) -> pa.Table:
    bundle_ids = pa.repeat(rows["bundle"][0], len(buckets))
    return pa.table({"bucket": buckets, "bundle": bundle_ids, **columns})
