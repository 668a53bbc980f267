"""Queries on the send log and on the progress of the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators import progress, sends
from kerbsight.sources.tables import read_table


def _read_latest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.get_latest_reports(read_table(spark, data_dir, "progress_log"))


def camera_send_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return send latency and blocking statistics per camera."""
    return sends.camera_send_stats(read_table(spark, data_dir, "send_log"))


def overall_send_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest throughput, send latency and blocking statistics across all cameras."""
    return sends.overall_send_stats(read_table(spark, data_dir, "send_log"))


def send_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p95 and p99 send latency across all cameras."""
    return sends.exact_percentiles(read_table(spark, data_dir, "send_log"))


def approx_send_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 send latency per camera."""
    return sends.approx_percentiles(read_table(spark, data_dir, "send_log"))


def progress_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main phase durations and the number of partitions read for each micro-batch."""
    return progress.progress_fields(_read_latest_progress(spark, data_dir))


def phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the duration of each non-empty micro-batch by phase."""
    return progress.phase_timings(_read_latest_progress(spark, data_dir))


def falling_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return micro-batches whose processing rate was well below their input rate."""
    return progress.falling_behind(_read_latest_progress(spark, data_dir))


def first_data_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten non-empty micro-batches of each run, to show warm-up behaviour."""
    return progress.first_data_batches(_read_latest_progress(spark, data_dir))


def cumulative_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative row count, elapsed time and overall rate after every micro-batch."""
    return progress.cumulative_progress(
        _read_latest_progress(spark, data_dir),
        read_table(spark, data_dir, "stream_runs"),
    )


def stream_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise batch and row counts, throughput, phase durations and processing rates per run."""
    return progress.summarize_runs(
        _read_latest_progress(spark, data_dir),
        read_table(spark, data_dir, "stream_runs"),
    )


def stream_run_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's termination reason, restart downtime and replayed batches."""
    return progress.summarize_run_terminations(
        _read_latest_progress(spark, data_dir),
        read_table(spark, data_dir, "stream_runs"),
    )
