"""Text table access and the input handling rules shared by all document operators.

* Null text is treated as an empty string. Invalid UTF-8 bytes are treated as U+FFFD.
* Results identify documents by their integer ``doc_id``, so rows with a null id are dropped.
* Rows with the same ``doc_id`` are deduplicated, keeping the one with the lexicographically greatest text.
* Operators read only ``doc_id`` and ``text``. Filters pass all other columns through, regardless of their names.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_to_parquet, repartition_small_scan
from kerbsight.sources.tables import resolve_table_path

# Write options for high-cardinality data (hashes, distinct texts), where Parquet would build and discard dictionaries.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small Arrow batches and eager shuffle file cleanup, for steps that persist their results."""
    original_conf = {
        key: original
        for key, value in _LOW_FOOTPRINT_CONF.items()
        if (original := spark.conf.get(key)) != value
    }
    try:
        for key in original_conf:
            spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
        yield
    finally:
        for key, original in original_conf.items():
            spark.conf.set(key, original)


def materialize(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Checkpoint a DataFrame to shared storage under :func:`lean_steps`, so that it survives executor loss."""
    with lean_steps(df.sparkSession):
        return checkpoint_to_parquet(df, options=options)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table_name))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Only rows with duplicate ids are shuffled."""
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = lookup(duplicate_ids)
    packed_df = docs.selectExpr("doc_id", "text", "struct(*) AS row")
    max_text_row = F.expr("max_by(row, struct(text, to_json(row))) AS row")
    deduplicated_df = (
        packed_df.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return (
        packed_df.join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    df = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return repartition_small_scan(
        df.selectExpr(
            "bigint(doc_id) AS doc_id",
            "make_valid_utf8(coalesce(string(text), '')) AS text",
        )
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    excluded_df = lookup(excluded_df.select("doc_id"))
    packed_df = deduplicate_by_doc_id(docs).selectExpr("doc_id", "struct(*) AS row")
    return packed_df.join(excluded_df, "doc_id", "anti").select("row.*")
