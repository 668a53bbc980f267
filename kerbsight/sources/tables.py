"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbsight.schemas import SCHEMAS
from kerbsight.storage import Location

# Approximate input size per micro-batch when processing a backlog.
BATCH_BYTES = 1 << 30


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return an input table's path: ``<table_name>.parquet``, falling back to ``<table_name>`` if a job wrote it there."""
    parquet_path, warehouse_path = (
        f"{str(data_dir).rstrip('/')}/{table_name}{suffix}"
        for suffix in (".parquet", "")
    )
    return (
        parquet_path
        if Location(spark, parquet_path).exists()
        or not Location(spark, warehouse_path).exists()
        else warehouse_path
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a file or directory, selecting only the columns in its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return (
        spark.read.schema(schema)
        .parquet(resolve_table_path(spark, data_dir, table_name))
        .selectExpr(*schema.names)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first. ``files_per_batch`` overrides ``bytes_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    path_glob = path.removesuffix("t") + "[t]" if path.endswith(".parquet") else path
    return reader.parquet(path_glob).selectExpr(*StructType.fromDDL(schema).names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(
        spark,
        resolve_table_path(spark, data_dir, table_name),
        SCHEMAS[table_name],
        bytes_per_batch=bytes_per_batch,
    )
