"""Queries that run the text operators on the tables in a data directory, replacing large outputs with digests."""

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.llm import (
    decontamination,
    exact_dedup,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    substring_dedup,
    token_counts,
    toxicity,
)
from kerbsight.llm.batches import Batches
from kerbsight.llm.corpus import read_text_table, select_texts
from kerbsight.llm.tokenizer import tokenizer_path


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the named query's expected result independently of Spark."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out a third for evaluation."""
    labels = read_text_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit_toxicity(_read_documents(spark, data_dir), labels)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _lower_case_digests(batches: Batches) -> Batches:
    for batch in batches:
        digests = [
            hashlib.sha256(text.as_buffer().to_pybytes().lower()).hexdigest()
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_sha256": pa.array(digests, pa.string())}
        )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document, and the SHA-256 of its lowercased text."""
    docs = _read_documents(spark, data_dir)
    digests = select_texts(docs).mapInArrow(
        _lower_case_digests, "doc_id long, text_sha256 string"
    )
    return exact_dedup.find_exact_duplicates(docs).join(digests, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.withColumn("held_out", _is_holdout()).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(toxic) AS predicted",
        "size(clauses) AS n_clauses",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and the SHA-256 of the rest."""
    return substring_dedup.drop_repeated_spans(
        _read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlap = decontamination.detect_contamination(
        _read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_text.extract_main_text(
        read_text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    return with_checksums(
        packing.pack_documents(_read_documents(spark, data_dir), tokenizer_path())
    ).drop("ids")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier corpus lines removed."""
    return line_dedup.drop_duplicate_lines(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_dedup.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = token_counts.compute_token_counts(
        _read_documents(spark, data_dir), tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)


QUERIES = {
    query.__name__: query
    for query in (
        page_articles,
        toxicity_scores,
        exact_duplicate_groups,
        near_duplicate_groups,
        distinct_lines,
        repeated_passages,
        benchmark_overlap,
        document_token_counts,
        packed_pieces,
    )
}
