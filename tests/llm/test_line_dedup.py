"""Fuzzy line deduplication produces the same groups as a brute-force all-pairs comparison."""

import operator
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kerbsight.llm import hamming, line_dedup, queries
from kerbsight.llm.batches import mix64
from kerbsight.llm.corpus import materialize
from kerbsight.llm.edit_distance import edit_distance, edit_similar
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    edited,
    create_edge_case_documents,
    random_text,
)


def normal_form(line: str) -> str:
    return " ".join(re.findall("[0-9a-z\x80-\U0010ffff]+", line.lower()))


def reference_fingerprint(line: str) -> int:
    data, sums = f" {line} ".encode(), [0] * 64
    ngrams = [
        int.from_bytes(data[start : start + 5], "little")
        for start in range(max(len(data) - 4, 1))
    ]
    for value in mix64(np.array(ngrams, np.uint64)).tolist():
        for bit_offset in range(0, 64, 16):
            vote = value >> bit_offset & 0xFFFF
            bit, rank, sign_bit = vote & 15, (vote >> 4 & 2047) + 1, vote >> 15
            sums[bit_offset + bit] += (-1) ** sign_bit * (2048**3 // rank**3)
    digest = xxhash.xxh3_64_intdigest(data)
    return sum(
        (total > 0 if total else digest >> bit & 1) << bit
        for bit, total in enumerate(sums)
    )


def reference_seeded_fingerprint(line: str, seed: int) -> int:
    data, sums = f" {line} ".encode(), [0] * 64
    ngrams = [
        int.from_bytes(data[start : start + 5], "little")
        for start in range(max(len(data) - 4, 1))
    ]
    factor, *hashes = mix64(np.array([seed, *ngrams], np.uint64)).tolist()
    values = [value * (factor | 1) % 2**64 for value in hashes]
    for value in values:
        bit, rank, sign_bit = (
            value >> 24 & 63,
            (value >> 30 & 2047) + 1,
            value >> 41 & 1,
        )
        sums[bit] += (-1) ** sign_bit * (2048**3 // rank**3)
    tie_breaker = mix64(np.array([min(values)], np.uint64)).item()
    return sum(
        (total > 0 if total else tie_breaker >> bit & 1) << bit
        for bit, total in enumerate(sums)
    )


@given(st.text("abé", max_size=40), st.text("abé", max_size=40))
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right) == row[-1]


@given(
    st.text("ab ", max_size=12),
    st.text("ab ", max_size=12),
    st.sampled_from([0.25, 0.5, 0.75]),
)
def test_upper_bounds_do_not_change_similarity_result(left, right, threshold):
    max_distance = (1 - threshold) * max(len(left), len(right))
    assert edit_similar(left, right, threshold) == (
        edit_distance(left, right) <= max_distance
    )


def test_long_texts_with_word_edits_match_full_dp_table():
    # The texts and their edits are synthetic.
    rng = np.random.default_rng(1)
    for seed in range(300):
        left = random_text(seed, int(rng.integers(1, 250)))
        words = left.split(" ")
        for position, n_deleted, n_inserted in rng.integers(
            0, [len(words), 9, 9], (rng.integers(1, 9), 3)
        ).tolist():
            words[position : position + n_deleted] = random_text(
                position + 999, 9
            ).split(" ")[:n_inserted]
        right = " ".join(words)
        columns = np.arange(len(left) + 1)
        left_chars = np.array(list(left))
        row = columns
        for position, right_char in enumerate(right, 1):
            row = np.append(
                position, np.minimum(row[1:] + 1, row[:-1] + (left_chars != right_char))
            )
            row = np.minimum.accumulate(row - columns) + columns
        distance = int(row[-1])
        max_length = max(len(left), len(right))
        assert (
            edit_distance(left, right)
            == edit_distance(left, right, distance)
            == distance
        )
        assert edit_similar(left, right, 1 - distance / max_length)
        assert not edit_similar(left, right, 1 - (distance - 1) / max_length)


def test_edit_distance_exits_early_past_limit():
    assert 10 < edit_distance("a" * 5000, "b" * 5000, 10) < 100


def test_fingerprints_match_reference():
    # The lines are synthetic, with enough text to span several chunks.
    lines = [
        "a",
        "",
        "ÉCOLE Two",
        "...",
        random_text(0, 9000),
        *(random_text(n, n) for n in range(1, 60)),
        "Z",
    ]
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["\n".join(lines), ""]})
    actual = pa.Table.from_batches(
        line_dedup._hash_lines([batch[:1], batch[1:]], 5, 3)
    )["fingerprints"].to_pylist()
    assert [[value % 2**64 for value in fingerprints] for fingerprints in actual] == [
        [
            reference_fingerprint(line),
            reference_seeded_fingerprint(line, 1),
            reference_seeded_fingerprint(line, 2),
        ]
        for line in filter(None, map(normal_form, lines))
    ]


def test_similarity_threshold_is_inclusive():
    assert edit_similar("abcde", "abcdx", 0.8) and not edit_similar("abcd", "abcx", 0.8)


def test_long_line_similarity_uses_exact_distance():
    long = random_text(1, 200_000)
    short = random_text(2, 900)
    assert edit_similar(long, edited(long, 1, 500)[3000:], 0.99)
    assert edit_similar(
        short, re.sub("(.{9}).", r"\1#", short), 0.89
    ) and not edit_similar(short, short[::-1], 0.8)


def test_duplicate_groups_match_brute_force(spark):
    boilerplate = random_text(1, 150)
    config = line_dedup.LineMatchConfig(min_similarity=0.992)
    texts = {
        n: f"{random_text(n + 10, 12)}\n{edited(boilerplate, n)}\n---\nAll Rights{'.' * n}  reserved"
        for n in range(60)
    }
    lines = {
        (doc_id, line_index): normal_form(line)
        for doc_id, text in texts.items()
        for line_index, line in enumerate(text.split("\n"))
        if normal_form(line)
    }
    fingerprints = {
        key: [
            reference_fingerprint(line),
            *(
                reference_seeded_fingerprint(line, seed)
                for seed in range(1, config.seeds)
            ),
        ]
        for key, line in lines.items()
    }

    def is_candidate(a, b) -> bool:
        diff_bits = (
            [bit for bit in range(64) if (x ^ y) >> bit & 1]
            for x, y in zip(fingerprints[a], fingerprints[b])
        )
        return any(
            len(bits) <= 8 and len({bit * 5 // 64 for bit in bits}) <= 3
            for bits in diff_bits
        )

    groups = connected_components(
        list(lines),
        lambda a, b: is_candidate(a, b) and edit_similar(lines[a], lines[b], 0.992),
    )
    assert groups != connected_components(
        list(lines), is_candidate
    ), "the edit similarity decides nothing"
    expected = sorted(
        (*key, *canonical_key)
        for key, canonical_key in groups.items()
        if key != canonical_key
    )
    assert {row[1] for row in expected} == {1, 3}
    assert (
        collect_sorted_tuples(
            line_dedup.find_duplicate_lines(documents(spark, texts), config)
        )
        == expected
    )


def mistyped(line: str) -> str:
    return f"{line[:70]}q{line[71:]}"


@pytest.mark.parametrize(
    ("words", "change", "share"),
    [(45, mistyped, 0.95), (45, partial(edited, seed=1), 0.85), (16, mistyped, 0.7)],
)
def test_finds_most_edited_lines_without_false_positives(spark, words, change, share):
    lines = [random_text(seed, words) for seed in range(200)]
    texts = {doc_id: f"{line}\n{change(line)}" for doc_id, line in enumerate(lines)}
    actual = set(
        collect_sorted_tuples(line_dedup.find_duplicate_lines(documents(spark, texts)))
    )
    assert actual <= {(doc_id, 1, doc_id, 0) for doc_id in texts} and len(
        actual
    ) >= share * len(texts)


def test_finds_lines_with_replaced_words_down_to_threshold(spark):
    # The lines and their edits are synthetic.
    cases = [(8, 1), (16, 1), (16, 2), (45, 4)] * 100
    pairs = {
        n: (random_text(n, words), edited(random_text(n, words), n, edits))
        for n, (words, edits) in enumerate(cases)
    }
    expected = {
        (n, 1, n, 0)
        for n, pair in pairs.items()
        if 5 * edit_distance(*pair) <= max(map(len, pair))
    }
    actual = set(
        collect_sorted_tuples(
            line_dedup.find_duplicate_lines(
                documents(spark, {n: "\n".join(p) for n, p in pairs.items()})
            )
        )
    )
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_unions_pairs_across_seeds(spark):
    rng = np.random.default_rng(1)
    masks = hamming.pigeonhole_masks(1, 3)
    nodes = list(range(300))
    bit_flips = np.bitwise_or.reduce(1 << rng.integers(0, 63, (2, 300, 3)))
    fingerprints = (
        rng.integers(0, 2**63, 60)[np.minimum(rng.integers(0, 70, (300, 3)), 59)]
        ^ bit_flips
    ).tolist()

    def is_match(a, b) -> bool:
        differences = [x ^ y for x, y in zip(fingerprints[a], fingerprints[b])]
        return a % 2 == b % 2 and any(
            d.bit_count() <= 4 and not d & mask for d in differences for mask in masks
        )

    items = spark.createDataFrame(
        pa.table(
            {"node": nodes, "fingerprints": fingerprints, "text": ["even", "odd"] * 150}
        )
    )
    items = materialize(
        items.join(
            hamming.find_candidate_tables(items, 3, masks, 4, cell_rows=4), "node"
        )
    )
    edges = set(
        collect_sorted_tuples(
            hamming.find_multi_seed_edges(items, 3, masks, 4, operator.eq, cell_rows=4)
        )
    )
    assert edges and connected_components(
        nodes, lambda a, b: (a, b) in edges
    ) == connected_components(nodes, is_match)


def test_pair_matched_by_all_seeds_is_assigned_to_one_table(spark):
    items = spark.createDataFrame(
        pa.table({"node": [1, 2, 3], "fingerprints": [[7] * 10, [7] * 10, [-8] * 10]})
    )
    candidates = hamming.find_candidate_tables(
        materialize(items), 10, hamming.pigeonhole_masks(3, 5), 8
    )
    assert {row["node"]: row["tables"] for row in collect_dicts(candidates)} == {
        1: [0],
        2: [0],
    }


@pytest.mark.parametrize("shard_rows", [16, 200])
def test_shared_and_separate_shard_routing_preserves_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(2)
    masks = hamming.pigeonhole_masks(3, 5)
    nodes = list(range(500))
    bit_flips = np.bitwise_or.reduce(1 << rng.integers(0, 64, (5, 500, 3)))
    fingerprints = (
        rng.integers(-(2**63), 2**63, (151, 3))[np.minimum(np.arange(500) // 3, 150)]
        ^ bit_flips
    ).tolist()

    def is_match(a, b) -> bool:
        differences = [
            (x ^ y) % 2**64 for x, y in zip(fingerprints[a], fingerprints[b])
        ]
        return any(
            not d & mask for d in differences if d.bit_count() <= 9 for mask in masks
        )

    items = materialize(
        spark.createDataFrame(
            pa.table(
                {"node": nodes, "fingerprints": fingerprints, "text": ["same"] * 500}
            )
        )
    )
    items = materialize(
        items.join(
            hamming.find_candidate_tables(
                items, 3, masks, 9, cell_rows=3, shard_rows=shard_rows
            ),
            "node",
        )
    )
    edges = set(
        collect_sorted_tuples(
            hamming.find_multi_seed_edges(items, 3, masks, 9, operator.eq)
        )
    )
    assert edges and connected_components(
        nodes, lambda a, b: (a, b) in edges
    ) == connected_components(nodes, is_match)


def create_similar_fingerprints(spark, texts: list[str], **layout):
    """Create items with ten fingerprints of at most three set bits each, so that they collide in many hash tables."""
    fingerprints = np.bitwise_or.reduce(
        1 << np.random.default_rng(3).integers(0, 64, (3, len(texts), 10))
    ).tolist()
    items = materialize(
        spark.createDataFrame(
            pa.table(
                {"node": range(len(texts)), "fingerprints": fingerprints, "text": texts}
            )
        )
    )
    return materialize(
        items.join(
            hamming.find_candidate_tables(
                items, 10, hamming.pigeonhole_masks(3, 5), 8, **layout
            ),
            "node",
        )
    )


@pytest.mark.parametrize(
    "layout", [{}, {"cell_rows": 16}, {"cell_rows": 16, "shard_rows": 64}]
)
def test_cluster_colliding_in_many_tables_gets_one_edge_per_duplicate(spark, layout):
    items = create_similar_fingerprints(spark, ["same"] * 300, **layout)
    edges = collect_sorted_tuples(
        hamming.find_multi_seed_edges(
            items, 10, hamming.pigeonhole_masks(3, 5), 8, operator.eq
        )
    )
    assert len(edges) == 299 and set(edges) == {(node, 0) for node in range(1, 300)}


def test_similar_nodes_connect_when_first_candidate_fails_verification(spark):
    items = create_similar_fingerprints(spark, ["unlike any", *["odd", "even"] * 20])
    nodes = list(range(41))
    edges = set(
        collect_sorted_tuples(
            hamming.find_multi_seed_edges(
                items, 10, hamming.pigeonhole_masks(3, 5), 8, operator.eq
            )
        )
    )
    assert connected_components(nodes, lambda a, b: (a, b) in edges) == dict(
        enumerate([0, *[1, 2] * 20])
    )


def test_hot_fingerprint_is_fully_verified(spark):
    texts = [f"{prefix}{i:02}" for prefix in ("a" * 8, "b" * 8) for i in range(30)] + [
        "aaaaaaxx07",
        "unlike any",
    ]
    rows = [(node, 5, text) for node, text in enumerate(texts)]
    items = spark.createDataFrame(
        rows, "node long, fingerprint long, text string"
    ).coalesce(1)
    is_similar = partial(edit_similar, min_similarity=0.8)
    nodes = list(range(len(texts)))
    edges = set(
        collect_sorted_tuples(
            hamming.find_near_edges(
                items, hamming.pigeonhole_masks(1, 2), 1, is_similar, cell_rows=5
            )
        )
    )
    expected = connected_components(nodes, lambda a, b: is_similar(texts[a], texts[b]))
    assert connected_components(nodes, lambda a, b: (a, b) in edges) == expected


def test_edge_case_documents(spark):
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(
            line_dedup.drop_duplicate_lines(create_edge_case_documents(spark))
        )
    }
    changed_texts = {
        4: "",
        6: "\r",
        8: "",
        10: f"{random_text(3, 50)}\n\n{random_text(4, 9)}\n",
        2**63 - 1: "",
        -4: "",
    }
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == EDGE_CASE_TEXTS | changed_texts
    assert [actual[10][name] for name in ("n_lines", "n_removed", "removed_lines")] == [
        5,
        1,
        [3],
    ]


def test_query_deduplicates_lines_and_drops_only_near_duplicates(spark, sample_dir):
    def normalize_lines(rows: list[dict]) -> list[str]:
        return [
            normalized
            for row in rows
            for line in row["text"].split("\n")
            if (normalized := normal_form(line))
        ]

    before = normalize_lines(read_rows(sample_dir, "documents"))
    after = normalize_lines(collect_dicts(queries.distinct_lines(spark, sample_dir)))
    assert set(after) < set(before) and len(set(after)) == len(after)

    words = {line: set(line.split()) for line in before}

    def is_similar(line: str, other: str) -> bool:
        return 2 * len(words[line] & words[other]) >= len(words[line]) and edit_similar(
            line, other, 0.8
        )

    unmatched, frontier = set(before) - set(after), set(after)
    while frontier := {
        line for line in unmatched if any(is_similar(line, other) for other in frontier)
    }:
        unmatched -= frontier
    assert not unmatched
