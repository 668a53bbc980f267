"""Topic audits: volume per camera, partition routing, and late, duplicate or missing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.functions.cameras import camera_partition
from kerbsight.functions.numbers import total
from kerbsight.operators.monitor import timed_frames
from kerbsight.operators.ordered import (
    chunk_by_counter,
    with_balanced_chunk,
    with_preceding_aggregates,
)
from kerbsight.settings import TOPIC_PARTITIONS


def frame_census(frames: DataFrame, boxes: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count frames and detections per camera id, including inactive cameras, unregistered cameras and the null id."""
    frame_counts = frames.groupBy("camera_id").agg(
        F.count("*").alias("frames"), F.count_distinct("image_id").alias("images")
    )
    box_counts = boxes.groupBy("camera_id").agg(F.count("*").alias("boxes"))
    return (
        frame_counts.unionByName(box_counts, allowMissingColumns=True)
        .unionByName(
            cameras.selectExpr("camera_id", "true AS listed"), allowMissingColumns=True
        )
        .groupBy("camera_id")
        .agg(
            F.expr("count(listed) > 0 AS registered"),
            total("frames").alias("frame_rows"),
            total("images").alias("distinct_images"),
            total("boxes").alias("detections"),
        )
    )


def partition_load(
    records: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Count records, cameras, bytes and misrouted records per topic partition."""
    expected_partition = camera_partition(
        F.col("msg_key").cast("string"), num_partitions
    )
    return (
        records.groupBy("topic_partition", "msg_key")
        .agg(F.count("*").alias("sent"), F.sum(F.length("msg_value")).alias("bytes"))
        .groupBy("topic_partition")
        .agg(
            F.sum("sent").alias("records"),
            F.count("msg_key").alias("cameras"),
            total("bytes").alias("value_bytes"),
            total(
                F.when(expected_partition != F.col("topic_partition"), F.col("sent"))
            ).alias("misrouted"),
        )
        .withColumn(
            "record_share", F.col("records") / records.agg(F.count("*")).scalar()
        )
        .select(
            "topic_partition",
            "records",
            "record_share",
            "cameras",
            "value_bytes",
            "misrouted",
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records of each partition."""
    lagged = with_preceding_aggregates(
        records.select("topic_partition", "log_offset", "appended_at"),
        ["topic_partition"],
        ["log_offset"],
        chunk_by_counter("log_offset"),
        before=(F.max, F.struct("log_offset", "appended_at")),
    )
    return lagged.filter("log_offset > before.log_offset + 1").selectExpr(
        "topic_partition",
        "before.log_offset + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - 1 - before.log_offset AS missing",
        "before.appended_at AS before_at",
        "appended_at AS after_at",
    )


def delivery_audit(sent_frames: DataFrame, parsed_frames: DataFrame) -> DataFrame:
    """Count distinct frames per camera that were sent, delivered, lost, duplicated, or received but never sent."""
    received_frames = parsed_frames.filter(
        "camera_id IS NOT NULL AND image_id IS NOT NULL"
    )
    return (
        sent_frames.selectExpr("camera_id", "image_id", "true AS is_send")
        .unionByName(
            received_frames.selectExpr("camera_id", "image_id", "false AS is_send")
        )
        .groupBy("camera_id", "image_id")
        .agg(
            F.expr("bool_or(is_send) AS was_sent"),
            F.expr("count_if(NOT is_send) AS arrivals"),
        )
        .groupBy("camera_id")
        .agg(
            F.expr("count_if(was_sent) AS sent"),
            F.expr("count_if(was_sent AND arrivals > 0) AS delivered"),
            F.expr("count_if(arrivals = 0) AS lost"),
            F.expr("count_if(arrivals > 1) AS duplicated"),
            F.expr("count_if(NOT was_sent) AS unexpected"),
        )
    )


def late_frame_report(frames: DataFrame, stale_seconds: float = 20.0) -> DataFrame:
    """Count out-of-order frames per camera and measure their lateness against the latest event time seen so far."""
    event_times = timed_frames(frames).select("camera_id", "frame_id", "event_time")
    chunked = with_balanced_chunk(event_times, ["camera_id", "frame_id"], like=frames)
    arrivals = with_preceding_aggregates(
        chunked,
        ["camera_id"],
        ["frame_id"],
        F.col("chunk"),
        newest=(F.max, F.col("event_time")),
    )
    lateness = F.when(
        F.expr("event_time < newest"), times.seconds_between("event_time", "newest")
    )
    return arrivals.groupBy("camera_id").agg(
        F.count("*").alias("timed_frames"),
        F.count(lateness).alias("late_frames"),
        F.count_if(lateness >= stale_seconds).alias("stale_frames"),
        F.avg(lateness).alias("avg_late_seconds"),
        F.max(lateness).alias("max_late_seconds"),
    )


def ingest_lag(parsed_frames: DataFrame, overdue_seconds: float = 15.0) -> DataFrame:
    """Summarize the lag from event time to topic append time, per camera and hour of arrival.

    Overdue frames lag by more than ``overdue_seconds``, by default one monitor micro-batch. Early frames have a
    negative lag, which indicates that the camera's clock runs ahead.
    """
    lag = times.seconds_between("event_time", "appended_at")
    return (
        timed_frames(parsed_frames)
        .groupBy(
            "camera_id",
            times.period_start("appended_at", times.HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("frames"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count_if(lag > overdue_seconds).alias("overdue_frames"),
            F.count_if(lag < 0).alias("early_frames"),
        )
    )
