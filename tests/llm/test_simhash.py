from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from starloom.llm import queries
from starloom.llm.simhash import (
    ALL_BITS,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    nulls_last,
    generate_text,
    split_words,
)
from tests.support import assert_rows, make_df, collect_rows

NEAR_DUPLICATES = [
    *make_edge_case_rows(),
    *[(100 + n, f"{generate_text(n % 3, 300)} {n}") for n in range(30)],
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(fingerprints: list[tuple], radius: int = 3) -> list[list[tuple]]:
    clusters = []
    for row in fingerprints:
        connected = [
            cluster
            for cluster in clusters
            if any((row[1] ^ fp).bit_count() <= radius for _, fp in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in connected] + [
            sum(connected, [row])
        ]
    return [sorted(cluster, key=lambda row: nulls_last(row[0])) for cluster in clusters]


def reference_cluster_assignments(
    fingerprints: list[tuple], radius: int = 3
) -> list[tuple]:
    return [
        (doc_id, to_signed_int64(fp), cluster[0][0])
        for cluster in classes(fingerprints, radius)
        for doc_id, fp in cluster
    ]


@pytest.mark.parametrize(
    "bits, radius", [(ALL_BITS, 3), (ALL_BITS, 0), (0b1011010110, 3), (15, 2)]
)
def test_bit_flips_within_hamming_radius_leave_a_matching_mask(bits, radius):
    masks = covering_masks(bits, radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(masks)
    for flipped_bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_clusters_match_pairwise_reference(spark):
    expected = reference_cluster_assignments(
        [(doc_id, simhash(text)) for doc_id, text in NEAR_DUPLICATES]
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_rows(
        find_near_duplicates(make_documents_df(spark, NEAR_DUPLICATES)), expected
    )


@pytest.mark.parametrize("bucket_limit", [16, 512])
def test_clustering_handles_skewed_buckets_and_long_chains(spark, bucket_limit):
    rng = Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    neighbours = [
        centre ^ sum(1 << 3 * bit for bit in rng.sample(range(22), 5))
        for _ in range(500)
    ]
    fingerprints = list(enumerate(neighbours + chain))
    df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(fp)) for doc_id, fp in fingerprints],
    )
    assert_rows(
        group_fingerprints(df, 3, bucket_limit),
        reference_cluster_assignments(fingerprints),
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(spark, NEAR_DUPLICATES)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_clusters = classes(
        [(doc_id, simhash(text)) for doc_id, text in NEAR_DUPLICATES]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [cluster[0][:1] for cluster in expected_clusters],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_formats_fingerprints_as_hex(spark, data_folder):
    data_dir = str(data_folder / "sf0.001")
    documents = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = reference_cluster_assignments(
        [(doc_id, simhash(text)) for doc_id, text in documents]
    )
    expected_hex = [
        (doc_id, f"{fp % 2**64:016x}", cluster_id)
        for doc_id, fp, cluster_id in expected
    ]
    assert_rows(queries.near_duplicates(spark, data_dir), expected_hex)
