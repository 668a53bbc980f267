"""Tests that block-based exact deduplication groups documents if and only if their texts are equal."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kerbsight.llm import exact_dedup, queries
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    create_edge_case_documents,
    run_reference_sql,
)


def reference_duplicate_groups(texts: dict, normalize=lowered) -> list[tuple]:
    groups = {
        doc_id: [
            other_id
            for other_id in texts
            if normalize(texts[other_id]) == normalize(text)
        ]
        for doc_id, text in texts.items()
    }
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in groups.items()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "exact_duplicate_groups",
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_same_rows(
        collect_dicts(queries.exact_duplicate_groups(spark, sample_dir)), expected
    )


def test_handles_edge_case_rows(spark):
    assert collect_sorted_tuples(
        exact_dedup.find_exact_duplicates(create_edge_case_documents(spark), 1 << 16)
    ) == reference_duplicate_groups(EDGE_CASE_TEXTS)


def test_handles_reordered_blocks_and_hot_key_spanning_tasks(spark, monkeypatch):
    variants = [
        "abab",
        "ababa",
        "ababab",
        "abba",
        "baab",
        "ABAB",
        "ab",
        "a",
        "ab\x00",
        "abababab",
        "abababa",
    ]
    texts = dict(enumerate(variants * 2 + ["ababab"] * 200))
    # Limit the hash to two values so that distinct blocks collide in every task.
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda column: F.pmod(original_xxhash64(column), 2)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = collect_sorted_tuples(
            exact_dedup.find_exact_duplicates(
                documents(spark, texts), block_bytes=2, ignore_case=False
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == reference_duplicate_groups(texts, str)
