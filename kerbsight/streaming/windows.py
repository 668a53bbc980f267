"""Distinct vehicle counts per one-minute sliding window, updated incrementally from the detection stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import checkpoint_rows
from kerbsight.functions import times
from kerbsight.operators.detections import filter_valid_boxes
from kerbsight.operators.reports import (
    WINDOW_KEY,
    explode_sliding_windows,
    with_window_bounds,
)
from kerbsight.session import run_concurrently
from kerbsight.settings import REPORT_CLASSES
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import MicroBatch, StreamConfig, start_foreach_batch

# Partial aggregates per batch and 30-second slot: one row per frame (with a `timestamp`) and one per class and track ID.
WINDOW_SIGHTINGS = Table(
    "window_sightings",
    "camera_id string, slot timestamp, timestamp timestamp, class_id int, track_id int, boxes bigint, hour bigint, "
    "date date, batch string",
    partition_by=("date", "hour", "batch"),
    cluster_by=("hour",),
)
LIVE_WINDOWS = Table(
    "live_window_stats",
    "window_start timestamp, window_end timestamp, camera_id string, boxes bigint, frame_count bigint, "
    + "".join(f"unique_{name}_count bigint, " for name in REPORT_CLASSES)
    + "date date, hour bigint",
    key=tuple(WINDOW_KEY),
    partition_by=("date", "hour"),
    cluster_by=("hour",),
)


def _aggregate_sightings(boxes: DataFrame) -> DataFrame:
    slot_key = ["camera_id", "slot"]
    frame_key = ["timestamp"]
    vehicle_key = ["class_id", "track_id"]
    return (
        boxes.withColumn("slot", times.period_start("timestamp", times.SLIDE_SECONDS))
        .groupingSets(
            [slot_key + frame_key, slot_key + vehicle_key],
            *slot_key,
            *frame_key,
            *vehicle_key,
        )
        .agg(F.count("*").alias("boxes"))
        .withColumns(times.date_and_hour_columns("slot"))
    )


def _aggregate_window_counts(sightings: DataFrame) -> DataFrame:
    distinct_counts = [
        F.expr(f"count_if(class_id = {class_id}) AS unique_{name}_count")
        for class_id, name in enumerate(REPORT_CLASSES)
    ]
    return (
        sightings.groupBy(*WINDOW_KEY, "timestamp", "class_id", "track_id")
        .agg(F.sum("boxes").alias("boxes"))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.expr("sum(boxes) FILTER (WHERE timestamp IS NOT NULL) AS boxes"),
            F.count("timestamp").alias("frame_count"),
            *distinct_counts,
        )
        .withColumns(times.date_and_hour_columns("window_start"))
    )


def start_window_stats(
    detector_boxes: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert every window affected by a batch into :data:`LIVE_WINDOWS`, however late its boxes arrive.

    Exact distinct counts require a window's full history, and windows are never finalized, so that state is stored in
    :data:`WINDOW_SIGHTINGS`. A batch reads only the affected hour partitions of either table.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sightings = checkpoint_rows(_aggregate_sightings(batch_df))
        affected_windows = explode_sliding_windows(sightings, "slot").select(
            *WINDOW_KEY
        )
        window_bounds = affected_windows.select(
            F.explode(F.array("window_start", times.window_end("window_start"))).alias(
                "end"
            )
        )
        stored_sightings = output.read_near(
            WINDOW_SIGHTINGS,
            window_bounds.withColumns(times.date_and_hour_columns("end")),
        )
        combined_sightings = (
            stored_sightings.filter(F.col("batch") != batch.label)
            .drop("batch")
            .unionByName(sightings)
        )
        windowed_sightings = explode_sliding_windows(combined_sightings, "slot").join(
            affected_windows.distinct(), WINDOW_KEY, "left_semi"
        )
        run_concurrently(
            output.spark,
            lambda: output.append(WINDOW_SIGHTINGS, sightings, batch.label),
            lambda: output.upsert(
                LIVE_WINDOWS,
                with_window_bounds(_aggregate_window_counts(windowed_sightings)),
            ),
        )

    boxes = filter_valid_boxes(detector_boxes).select(
        "camera_id", "timestamp", "class_id", "track_id"
    )
    return start_foreach_batch(boxes, process_batch, schedule)
