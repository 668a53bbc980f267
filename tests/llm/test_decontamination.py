"""Tests for benchmark decontamination, including Wu-Manber search checked against a brute-force scan."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from kerbsight.llm import queries, wu_manber
from kerbsight.llm.batches import offsets
from kerbsight.llm.decontamination import detect_contamination
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    random_text,
    run_reference_sql,
)

PHRASES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"abba" * 5, b"b" * 70]), max_size=8
).map(b"".join)


def create_benchmark_df(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


@given(
    st.lists(PHRASES.filter(len), max_size=6),
    st.lists(PHRASES, max_size=6),
    st.sampled_from([0, 2030]),
)
def test_wu_manber_matches_brute_force_search(patterns, fillers, prefix_length):
    text = b"z" * prefix_length + b"".join(
        filler + pattern for filler, pattern in zip(fillers, patterns * 6)
    )
    bounds = offsets([len(pattern) for pattern in patterns])
    index = wu_manber.build_index(
        np.frombuffer(b"".join(patterns), np.uint8), bounds[:-1], bounds[1:]
    )
    positions = range(prefix_length, len(text))
    expected = [
        (pos, i)
        for pos in positions
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert (
        sorted(wu_manber.find_occurrences(index, np.frombuffer(text, np.uint8)))
        == expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_reference_sql("benchmark_overlap", **tables)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_dicts(queries.benchmark_overlap(spark, sample_dir)), expected
    )


def test_ngram_windows_and_thresholds_with_sharded_benchmark(spark):
    words = random_text(1, 20).split()
    items = [
        (10, " ".join(words)),
        (9, "Red, fox!"),
        (9, "red fox"),
        (None, "owl"),
        (3, None),
        (4, "?!"),
    ]
    texts = {
        1: f"{', '.join(words[2:15])} {random_text(2, 247)}",
        2: f"{' '.join(words[2:15])} {random_text(2, 248)}",
        3: " ".join(words[:12]),
        4: f"{' '.join(words[12:])} bred fox, red foxes, red",
        5: f"fox: RED_FOX {' '.join(words[:14])}",
        6: "an owl",
    }
    result_df = detect_contamination(
        documents(spark, texts), create_benchmark_df(spark, *items), shard_bytes=100
    )
    assert collect_sorted_tuples(result_df.drop("hit_words")) == [
        (1, 260, 13, ["10"], True),
        (2, 261, 13, ["10"], False),
        (3, 12, 0, [], False),
        (4, 13, 0, [], False),
        (5, 17, 16, ["10", "9"], True),
        (6, 2, 1, [], True),
    ]


def test_handles_edge_case_rows(spark):
    benchmark_df = create_benchmark_df(
        spark, (1, "two words"), (2, "école"), (3, random_text(2, 14))
    )
    result_df = detect_contamination(create_edge_case_documents(spark), benchmark_df)
    expected_hits = {
        3: [0, 1],
        4: [0, 1],
        6: [0],
        7: list(range(14)),
        8: list(range(14)),
    }
    assert collect_sorted_tuples(result_df, "doc_id", "hit_words") == [
        (doc_id, expected_hits.get(doc_id, [])) for doc_id in EDGE_CASE_TEXTS
    ]
    assert collect_sorted_tuples(result_df.filter("contaminated"), "doc_id") == [
        (3,),
        (4,),
        (6,),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_sorted_tuples(
        detect_contamination(documents(spark, {1: "a b"}), create_benchmark_df(spark))
    ) == [(1, 2, 0, [], [], False)]
