"""Streaming jobs that track each camera's latest congestion status and emit alerts when it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import cached
from kerbsight.operators.congestion import vehicle_count_column
from kerbsight.operators.monitor import compute_valid_frame_density
from kerbsight.operators.ordered import with_balanced_chunk, with_preceding_aggregates
from kerbsight.session import run_concurrently
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import (
    MicroBatch,
    BatchStateStore,
    StreamConfig,
    repartition_batch,
    start_foreach_batch,
)

LATEST_STATUS = Table(
    "latest_status",
    "camera_id string, frame_id bigint, event_time timestamp, traffic_status string, density double, vehicles int, "
    "frames_seen bigint",
    key=("camera_id",),
)
STATUS_ALERTS = Table(
    "status_alerts",
    "frame_id bigint, camera_id string, event_time timestamp, old_status string, new_status string, density double, "
    "batch string",
    key=("frame_id",),
    partition_by=("batch",),
)

# The minimum of this struct is a camera's latest frame by event time, with ties broken by earliest arrival.
_STATUS_STATE_SQL = (
    "struct(-unix_micros(event_time) AS age, frame_id, traffic_status) AS standing"
)
_STATUS_STATE_SCHEMA = "camera_id string, standing struct<age bigint, frame_id bigint, traffic_status string>"


def start_latest_status(
    frames: DataFrame, road_pixels: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert each camera's latest valid frame into :data:`LATEST_STATUS`. Late frames only add to ``frames_seen``."""
    latest_frame = F.max(
        F.struct(
            "event_time",
            "frame_id",
            "traffic_status",
            "density",
            vehicle_count_column().alias("vehicles"),
        )
    )
    statuses = (
        compute_valid_frame_density(frames, road_pixels)
        .groupBy("camera_id")
        .agg(latest_frame.alias("newest"), F.count("*").alias("frames_seen"))
        .select("camera_id", "newest.*", "frames_seen")
    )
    return start_foreach_batch(
        statuses,
        lambda batch_df, _: output.upsert(LATEST_STATUS, batch_df),
        schedule,
        mode="update",
    )


def start_alerts(
    frames: DataFrame, road_pixels: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Append an alert to :data:`STATUS_ALERTS` when a frame is its camera's latest so far and changes its status.

    Cameras start as ``NORMAL``. Each camera's frames must arrive in ``frame_id`` order across batches.
    """
    state_store = BatchStateStore(output.spark, schedule, _STATUS_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        select_exprs = (
            "frame_id",
            "camera_id",
            "event_time",
            "density",
            _STATUS_STATE_SQL,
        )
        with cached(
            compute_valid_frame_density(
                repartition_batch(batch_df), road_pixels
            ).selectExpr(*select_exprs)
        ) as status_df:
            combined_df = status_df.unionByName(
                state_store.before(batch), allowMissingColumns=True
            )
            chunked_df = with_balanced_chunk(combined_df, ["camera_id", "frame_id"])
            alerts = (
                with_preceding_aggregates(
                    chunked_df,
                    ["camera_id"],
                    ["frame_id"],
                    F.col("chunk"),
                    until_now=(F.min, F.col("standing")),
                )
                .filter(
                    "frame_id IS NOT NULL AND (until_now IS NULL OR standing.age < until_now.age)"
                )
                .selectExpr(
                    "*", "coalesce(until_now.traffic_status, 'NORMAL') AS old_status"
                )
                .selectExpr("*", "standing.traffic_status AS new_status")
                .filter("old_status != new_status")
            )
            run_concurrently(
                output.spark,
                lambda: output.append(STATUS_ALERTS, alerts, batch.label),
                lambda: state_store.leave(
                    batch,
                    combined_df.groupBy("camera_id").agg(
                        F.min("standing").alias("standing")
                    ),
                ),
            )

    return start_foreach_batch(frames, process_batch, schedule)
