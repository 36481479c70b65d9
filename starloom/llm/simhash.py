"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two
fingerprints within the Hamming radius agree on all bits of at least one mask, so they share a
bucket. Fingerprints are deduplicated first. A bucket that is still too large for one task is split
with new covering masks over the bits in which its members differ, which preserves the guarantee.
Buckets emit spanning edges rather than all pairs, and connected components turns those edges into
clusters.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.ragged import Ragged, ranges
from starloom.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    ship_package,
    slice_batches,
    stage,
)
from starloom.llm.words import Words
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import lookup_join
from starloom.operators.shapes import union_by_name

HASH_SEED = 42
ALL_BITS = -1
# Approximate number of edges each task merges before the distributed connected components step.
_LINKS_PER_TASK = 1_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    (data, offsets), bounds = Words.split(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices = np.repeat(np.arange(len(word_counts)), shingle_counts)
    starts = ranges(bounds[:-1], shingle_counts)
    ends = starts + np.minimum(word_counts, shingle_words)[doc_indices]
    content = data.tobytes()
    spans = zip((offsets[starts] + 1).tolist(), offsets[ends].tolist())
    hashes = np.array(
        [xxh64_intdigest(content[a:b], HASH_SEED) for a, b in spans], "<u8"
    )

    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(word_counts) * 256)
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


@lru_cache(maxsize=4096)
def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any ``radius`` bits are disjoint from at least one.

    Each bit is assigned a non-zero vector of length ``radius + 1`` over GF(2). Each non-zero vector
    ``v`` defines a mask of the bits whose dot product with ``v`` is 1. For any ``radius`` vectors,
    some ``v`` is orthogonal to all of them. Masks are signed 64-bit integers.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [
        value for value in (*(1 << bit for bit in range(63)), -1 << 63) if bits & value
    ]
    labelled_bits = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(bit_values)
    ]
    return [
        sum(value for value, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest id in the connected component. Null and blank texts have fingerprint 0, which
    is matched like any other. Duplicate rows are preserved. ``component_id`` is null only if every
    id in the component is null.
    """
    fingerprints = _stage_fingerprints(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )
    return group_fingerprints(fingerprints.drop("checksum"), radius)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, nulls last."""
    rows = select_id_and_text(docs, id_column, text_column, struct("*").alias("row"))
    fingerprints = _stage_fingerprints(rows, shingle_words)
    # The text checksum breaks ties between rows with duplicate or null ids.
    key_exprs = ["doc_id IS NULL AS unnamed", "coalesce(doc_id, 0) AS id", "checksum"]
    min_key = F.min(struct(*map(expr, key_exprs)))
    canonical_keys = (
        _with_component_roots(fingerprints, min_key, radius)
        .groupBy("root")
        .agg(F.min("least").alias("first"))
    )
    canonical_keys = canonical_keys.select("first.*")
    return (
        rows.withColumn("checksum", xxhash64("text"))
        .selectExpr("row", *key_exprs)
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy(canonical_keys.columns).orderBy("id")),
        )
        .where("copy = 1")
        .join(canonical_keys, canonical_keys.columns, "left_semi")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 512
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    ``bucket_limit`` is the maximum number of fingerprints compared pairwise in one bucket. It
    affects how the work is partitioned, never the result.
    """
    with_roots = stage(
        _with_component_roots(fingerprints, F.min("doc_id"), radius, bucket_limit)
    )
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    assignments = lookup_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, assignments, ["fingerprint"])


def _stage_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], size=1 << 19)
        return pa.array(
            np.concatenate(
                [
                    compute_fingerprints(batch["text"], shingle_words)
                    for batch in batches
                ]
            )
        )

    ship_package(texts.sparkSession)
    checksum = xxhash64("text").alias("checksum")
    return stage(
        texts.select("doc_id", fingerprint("text").alias("fingerprint"), checksum)
    )


def _with_component_roots(
    fingerprints: DataFrame, min_key: Column, radius: int, bucket_limit: int = 512
) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``min_key`` as ``least`` and component ``root``."""
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            f"Buckets of {bucket_limit} cannot serve a radius of {radius} bits"
        )
    distinct = stage(fingerprints.groupBy("fingerprint").agg(min_key.alias("least")))
    buckets = union_by_name(
        _build_candidate_buckets(distinct.select("fingerprint"), radius, bucket_limit)
    )
    edges = stage(
        map_batches(buckets, partial(_link_buckets, radius), "node long, root long")
    )
    coalesced = edges.coalesce(edges.count() // _LINKS_PER_TASK + 1)
    roots = find_connected_components(
        map_batches(coalesced, _merge_links, "node long, root long")
    )
    joined = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate buckets, each bucket with 2 to ``bucket_limit`` fingerprints.

    Every pair of fingerprints within ``radius`` shares at least one bucket.
    """

    @arrow_udf("array<long>")
    def refine_masks(varying_bits: pa.Array) -> pa.Array:
        encoded = varying_bits.dictionary_encode()
        masks = [
            [~bits | mask for mask in covering_masks(bits, radius)]
            for bits in encoded.dictionary.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64())).take(encoded.indices)

    masks = lit(covering_masks(ALL_BITS, radius)).cast("array<long>")
    while True:
        entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        bucket_stats = entries.groupBy("mask", "key").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_buckets = stage(
            bucket_stats.where(col("size") > bucket_limit).drop("size")
        )
        tagged = lookup_join(entries, oversized_buckets, ["mask", "key"])
        small_buckets = tagged.where("varying IS NULL").groupBy("mask", "key")
        members = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).select("members")
        yield members.where("size(members) > 1")
        if oversized_buckets.count() == 0:
            return
        fingerprints = stage(
            tagged.select("fingerprint", "varying").dropna().distinct()
        )
        masks = refine_masks("varying")


def _link_buckets(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        buckets = Ragged.from_lists(batch["members"])
        nodes, node_indices = np.unique(buckets.values, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = buckets.values.view(np.uint64)
        ends = np.repeat(buckets.offsets[1:], buckets.lengths)
        left = np.arange(len(bits))
        for offset in range(1, buckets.lengths.max(initial=0)):
            left = left[left + offset < ends[left]]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        yield _links_to_roots(nodes, roots)


def _merge_links(batches: Batches) -> Batches:
    """Compress paths by replacing each chunk of edges with direct node-to-root edges."""
    batches = iter(batches)
    while True:
        buffered_edges, edge_count = [], 0
        while (
            edge_count < _LINKS_PER_TASK and (batch := next(batches, None)) is not None
        ):
            buffered_edges.append(np.column_stack([batch["node"], batch["root"]]))
            edge_count += len(batch)
        if not buffered_edges:
            return
        nodes, endpoints = np.unique(
            np.concatenate(buffered_edges).ravel(), return_inverse=True
        )
        yield _links_to_roots(
            nodes,
            _union_components(np.arange(len(nodes)), endpoints[::2], endpoints[1::2]),
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each ``left``/``right`` pair with a vectorized union-find.

    Returns the root of every node, which is the smallest node in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _links_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})
