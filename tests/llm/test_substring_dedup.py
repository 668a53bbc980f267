"""Repeated spans match a brute-force reference that counts every sliding window."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbsight.execution import checkpoint_to_parquet
from kerbsight.llm import queries, substring_dedup
from kerbsight.llm.corpus import lean_steps
from kerbsight.llm.suffix_sorting import deep_shallow_sort, compute_ranks_and_lcp
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    random_text,
)

PARTS = [b"a", b"\x00", b"\xff", b"ab" * 20, b"a" * 33]


def duplicate_byte_masks(texts: dict, width: int) -> dict[int, np.ndarray]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + width]
        for data in encoded.values()
        for start in range(len(data) - width + 1)
    )
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in encoded.items()}
    for doc_id, data in encoded.items():
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                masks[doc_id][start : start + width] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def reference_spans(texts: dict, width: int) -> list[tuple]:
    return sorted(
        (doc_id, *span)
        for doc_id, mask in duplicate_byte_masks(texts, width).items()
        for span in mask_to_spans(mask)
    )


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


@given(st.lists(st.sampled_from(PARTS), max_size=9), st.sampled_from([0, 8, 32]))
def test_deep_shallow_sort_returns_suffix_array(parts, shallow_depth):
    text = b"".join(parts)
    suffixes = [text[start:] for start in range(len(text) + 1)] * 2
    order = deep_shallow_sort(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes))) and [
        suffixes[n] for n in order
    ] == sorted(suffixes)


def test_ranks_and_lcp_of_banana():
    ranks, lcp = compute_ranks_and_lcp([b"banana"[start:] for start in range(6)])
    assert (ranks.tolist(), lcp.tolist()) == ([3, 2, 5, 1, 4, 0], [0, 1, 3, 0, 0, 2])


def test_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            sha256(remove_masked_bytes(texts[doc_id], mask)).hexdigest(),
        )
        for doc_id, mask in sorted(duplicate_byte_masks(texts, 200).items())
    ]
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, sample_dir)) == expected
    )


def test_edge_case_documents(spark):
    expected = {
        n: remove_masked_bytes(EDGE_CASE_TEXTS[n], mask)
        for n, mask in duplicate_byte_masks(EDGE_CASE_TEXTS, 200).items()
    }
    actual = collect_dicts(
        substring_dedup.drop_repeated_spans(create_edge_case_documents(spark))
    )
    assert (
        len(actual) == len(expected)
        and {row["doc_id"]: row["kept"] for row in actual} == expected
    )


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    short, long, split = (
        random_text(seed, 99).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"1{short[:199]}2",
        f"3{short[:199]}4",
        f"5{long[:200]}6",
        f"77{long[:200]}",
        split[:300],
        split[:150],
    ]
    spans = substring_dedup.find_repeated_spans(
        documents(spark, dict(enumerate([*texts, split[150:300], "z" * 201])))
    )
    assert collect_sorted_tuples(spans) == [(2, 1, 201), (3, 2, 202), (7, 0, 201)]


@pytest.mark.parametrize("width", [11, 30])
def test_splitting_hot_buckets_and_long_texts_preserves_spans(spark, width):
    rng = random.Random(width)
    texts = {
        n: "".join(
            rng.choices(["a", "b", "ab" * 3, random_text(1, 4)], [9, 9, 1, 1], k=70)
        )
        for n in range(25)
    }
    spans = substring_dedup.find_repeated_spans(
        documents(spark, texts), width, bucket_rows=16, piece_bytes=64
    )
    assert collect_sorted_tuples(spans) == reference_spans(texts, width)


def test_checkpoint_cleans_up_shuffle_data(spark):
    shuffles = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    count_before = shuffles.size()
    with lean_steps(spark):
        checkpointed_df = checkpoint_to_parquet(spark.range(99).repartition("id"))
    assert shuffles.size() <= count_before and checkpointed_df.count() == 99
