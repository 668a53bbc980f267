"""Queries that run a streaming job over all available input and return its stored output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.execution import lookup
from kerbsight.functions.numbers import total
from kerbsight.jobs import serving
from kerbsight.operators.messages import describe_messages, parse_frames
from kerbsight.plans.inputs import (
    create_temp_warehouse,
    road_pixels,
    read_repartitioned_stream,
)
from kerbsight.sources.tables import stream_table
from kerbsight.sources.warehouse import Warehouse
from kerbsight.streaming import (
    activity,
    detection,
    landing,
    monitor,
    recorder,
    status,
    windows,
)
from kerbsight.streaming.runner import StreamConfig


def _create_warehouse_and_schedule(
    spark: SparkSession, purpose: str
) -> tuple[Warehouse, StreamConfig]:
    output = create_temp_warehouse(spark, purpose)
    return output, StreamConfig(
        str(output.root / "checkpoint"),
        drain=True,
        name=f"{purpose}-{uuid.uuid4().hex}",
    )


def _run_monitor_stream(spark: SparkSession, data_dir: str) -> Warehouse:
    output, config = _create_warehouse_and_schedule(spark, "live-monitor")
    records = read_repartitioned_stream(spark, data_dir, "frame_log")
    monitor.start_monitor(
        records, road_pixels(spark, data_dir), output, config
    ).awaitTermination()
    return output


def live_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monitor's counts, speeds, density and congestion status for every frame in the topic."""
    return (
        _run_monitor_stream(spark, data_dir)
        .read(monitor.REALTIME_MONITOR)
        .drop(*monitor.STORAGE_COLUMNS)
    )


def live_monitor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the live monitor rows within 30 seconds of each camera's first congestion alert of each day."""
    warehouse = _run_monitor_stream(spark, data_dir)
    leading_cols = "camera_id, alert_time, topic_partition, log_offset, event_time"
    return serving.look_up_monitor_rows(
        warehouse, lookup(serving.build_first_alert_lookups(warehouse))
    ).selectExpr(
        *leading_cols.split(", "),
        f"* EXCEPT ({leading_cols}, first_time, last_time, timestamp, appended_at)",
    )


def stream_land_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed table, quarantine invalid records, and return record counts by destination."""
    output, config = _create_warehouse_and_schedule(spark, "landing")
    landing.start_landing(
        read_repartitioned_stream(spark, data_dir, "frame_log"), output, config
    ).awaitTermination()
    return landing.summarize_landed_records(output)


def stream_drop_resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent frames, regardless of how often or how late the duplicates arrive."""
    output, config = _create_warehouse_and_schedule(spark, "unique-frames")
    frames = stream_table(spark, data_dir, "frames", bytes_per_batch=None)
    landing.start_dropping_resent(frames, output, config).awaitTermination()
    return output.read(landing.UNIQUE_FRAMES).select(
        "camera_id", "image_id", "time_text", "frame_id"
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boxes, frames and unique vehicles per one-minute sliding window and camera, including all late data."""
    output, config = _create_warehouse_and_schedule(spark, "live-windows")
    windows.start_window_stats(
        stream_table(spark, data_dir, "detector_boxes"), output, config
    ).awaitTermination()
    return output.read(windows.LIVE_WINDOWS).drop("date", "hour")


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each camera, for a live dashboard."""
    output, config = _create_warehouse_and_schedule(spark, "latest-status")
    frames = read_repartitioned_stream(spark, data_dir, "frames")
    status.start_latest_status(
        frames, road_pixels(spark, data_dir), output, config
    ).awaitTermination()
    return output.read(status.LATEST_STATUS)


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each change in a camera's congestion status."""
    output, config = _create_warehouse_and_schedule(spark, "status-alerts")
    frames = read_repartitioned_stream(spark, data_dir, "frames")
    status.start_alerts(
        frames, road_pixels(spark, data_dir), output, config
    ).awaitTermination()
    return output.read(status.STATUS_ALERTS).drop("batch")


def stream_camera_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each camera was sending frames."""
    output, config = _create_warehouse_and_schedule(spark, "camera-sessions")
    activity.start_sessions(
        stream_table(spark, data_dir, "frames"), output, config
    ).awaitTermination()
    return activity.camera_sessions(output)


def stream_retrain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each day whether enough new messages have arrived to trigger retraining."""
    output, config = _create_warehouse_and_schedule(spark, "daily-arrivals")
    activity.start_counting_arrivals(
        stream_table(spark, data_dir, "frame_log"), output, config
    ).awaitTermination()
    return activity.compute_retrain_checks(output.read(activity.DAILY_ARRIVALS))


def stream_progress_recorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whole topic into a no-op sink while recording query progress, and summarise the run's metrics."""
    output, config = _create_warehouse_and_schedule(spark, "recorded-run")
    parsed = describe_messages(
        parse_frames(
            read_repartitioned_stream(spark, data_dir, "frame_log"), with_image=True
        )
    )
    recorder.ProgressRecorder(output, config.name).record(
        lambda: config.start(parsed.writeStream.format("noop"))
    )
    batch_stats = (
        output.read(recorder.PROGRESS_LOG)
        .groupBy("run_id", "batch_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum("num_input_rows").alias("input_rows"),
            F.sum("duration_ms.triggerExecution").alias("ms"),
        )
    )
    return (
        output.read(recorder.STREAM_RUNS)
        .join(batch_stats, "run_id", "left")
        .groupBy("run_id")
        .agg(
            total("input_rows").alias("total_rows"),
            F.expr(
                "bool_and(ended_at IS NOT NULL AND error_text IS NULL) AS ended_cleanly"
            ),
            F.expr("count_if(reports > 1) AS duplicate_batches"),
            F.expr("count_if(input_rows > 0) AS data_batches"),
            total(F.expr("if(input_rows > 0, ms, 0)")).alias("trigger_ms"),
        )
    )
