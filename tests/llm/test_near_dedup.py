"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kerbsight.llm import hamming, near_dedup, queries
from tests.building import read_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    lowered,
    create_edge_case_documents,
)


def reference_fingerprint(text: str | None) -> int:
    words = lowered(text).encode().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within(fingerprints: dict, radius: int) -> dict:
    return connected_components(
        list(fingerprints),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= radius,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_combination_is_excluded_by_some_mask(radius):
    for masks in (
        hamming.covering_masks(radius),
        hamming.pigeonhole_masks(radius, radius + 2),
    ):
        for bits in combinations(range(64), radius):
            difference = sum(1 << bit for bit in bits)
            assert not all(difference & mask for mask in masks)
    assert all(
        (mask % 2**64).bit_count() >= 32 for mask in hamming.covering_masks(radius)
    )


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in within(fingerprints, 2).items()
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )


def test_edge_case_documents(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    actual = collect_sorted_tuples(
        near_dedup.find_near_duplicates(create_edge_case_documents(spark))
    )
    assert {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {doc_id: group_id for doc_id, _, group_id in actual} == within(
        fingerprints, 2
    )


def test_hot_buckets_preserve_connected_components(spark):
    rng = random.Random(1)
    centre = -rng.getrandbits(63)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(18), rng.choice([1, 2, 7])))
        for _ in range(500)
    }
    fingerprints = dict(enumerate(cluster))
    items = spark.createDataFrame(
        list(fingerprints.items()), "node long, fingerprint long"
    ).coalesce(2)
    edges = set(
        collect_sorted_tuples(
            hamming.find_near_edges(items, hamming.covering_masks(2), 2, cell_rows=4)
        )
    )
    assert connected_components(
        list(fingerprints), lambda a, b: (a, b) in edges
    ) == within(fingerprints, 2)
    assert len(edges) < 8 * len(fingerprints)


def test_simhash_bit_requires_strict_majority():
    hashes = np.array([1, 2] + [3] * 300 + [1] * 300, np.uint64)
    assert hamming.compute_simhashes(hashes, np.array([0, 0, 2, 602])).tolist() == [
        0,
        0,
        1,
    ]
