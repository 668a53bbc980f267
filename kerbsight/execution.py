"""Execution helpers for checkpointing, caching, broadcast joins and repartitioning."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbsight.session import new_temp_path, get_shared_dir
from kerbsight.storage import Location

BROADCAST_LIMIT_BYTES = 64 << 20

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_step_temp_dirs: ContextVar[list[str]] = ContextVar("folders_of_step")


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit.

    The block must write or show its own result, since DataFrames created in it must not be used afterwards.
    Tables written by other threads are not affected.
    """
    temp_dirs = []
    token = _step_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _step_temp_dirs.reset(token)
        for folder in temp_dirs:
            Location(spark, folder).discard()


def new_temp_dir(spark: SparkSession) -> str:
    """Return an unused path in the shared directory, to be cleaned up by the enclosing :func:`tidy_step`, if any."""
    folder = new_temp_path(spark, "intermediate")
    _step_temp_dirs.get([]).append(folder)
    return folder


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(
    rows: DataFrame, folder: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialise a DataFrame as Parquet, so the planner sees its actual size. ``options`` are passed to the writer.

    Use this instead of :func:`checkpoint_rows` in iterative algorithms: a checkpoint inherits its plan's size
    estimate, which each self-join iteration would square.
    """
    spark = rows.sparkSession
    folder = folder or new_temp_dir(spark)
    rows.write.options(**options or {}).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary :func:`checkpoint_to_parquet` table, for multiple consumers that each read a few columns."""
    spark = rows.sparkSession
    folder = new_temp_dir(spark)
    try:
        yield checkpoint_to_parquet(rows, folder)
    finally:
        Location(spark, folder).discard()


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Apply :func:`checkpoint_rows` and return the result with a conservative (high) size estimate in bytes."""
    stats = Observation()
    rows = checkpoint_rows(
        rows.observe(
            stats, F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0) AS bytes")
        )
    )
    return rows, stats.get["bytes"]


def lookup(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Checkpoint the small side of a join and add a broadcast hint if its size is within ``limit_bytes``.

    Larger inputs get no hint, so adaptive query execution uses a shuffle join and handles skewed keys.
    """
    rows, size_bytes = checkpoint_with_size(rows)
    return F.broadcast(rows) if size_bytes <= limit_bytes else rows


def repartition_small_scan(
    rows: DataFrame, task_bytes: int = 128 << 10, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a Parquet scan before expensive per-row work if it would leave at least half the cores idle.

    ``task_bytes`` is the minimum input size per task. Large inputs already have enough splits and are not shuffled.
    For a streaming DataFrame, pass a comparable batch scan as ``like`` to estimate its size.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = (rows if like is None else like).inputFiles()
    if len(paths) * 2 > num_cores or not all(
        path.endswith(".parquet") for path in paths
    ):
        return rows
    files = [Location(spark, unquote(path)) for path in paths]
    num_tasks = min(num_cores, sum(file.size() for file in files) // task_bytes)
    num_splits = sum(
        min(file.row_groups(), file.size() // _MIN_SPLIT_BYTES + 1) for file in files
    )
    return rows.repartition(num_tasks) if 0 < num_splits * 2 <= num_tasks else rows


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated exactly once per row.

    Predicate pushdown duplicates an ordinary derived column's expression in the filter. A generator prevents this.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
