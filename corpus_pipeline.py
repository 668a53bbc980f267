"""Training corpus pipeline: toxicity filtering, exact and near deduplication, decontamination and sequence packing.

Each stage takes the previous stage's output and a data directory containing the labels and benchmark. The four
filter stages preserve the input schema. Null texts are treated as empty, rows without a ``doc_id`` are dropped,
rows sharing a ``doc_id`` are treated as one document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.execution import tidy_step
from kerbsight.llm.corpus import read_text_table
from kerbsight.llm.decontamination import drop_contaminated
from kerbsight.llm.exact_dedup import drop_exact_duplicates
from kerbsight.llm.near_dedup import drop_near_duplicates
from kerbsight.llm.packing import pack_documents
from kerbsight.llm.queries import train_toxicity_model, with_checksums
from kerbsight.llm.tokenizer import tokenizer_path
from kerbsight.llm.toxicity import drop_toxic
from kerbsight.session import new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.7 or higher."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per segment, with its ids."""
    return with_checksums(pack_documents(docs, tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's result is written to ``output/<stage name>`` and read back. ``output`` defaults to a new path in
    the shared directory. A stage's intermediate tables are deleted before the next stage starts.
    """
    df = read_text_table(spark, sf_dir, "documents")
    output = output or new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        with tidy_step(spark):
            stage(spark, df, sf_dir).write.parquet(f"{output}/{name}")
        df = spark.read.parquet(f"{output}/{name}")
    return df
