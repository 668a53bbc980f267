"""Queries on the frame topic, the landed frames and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.functions.cameras import camera_number
from kerbsight.jobs import archive as archive_jobs
from kerbsight.operators import archive, audits, messages
from kerbsight.operators.monitor import with_event_time
from kerbsight.plans.inputs import create_temp_warehouse, read_repartitioned_table
from kerbsight.schemas import SCHEMAS
from kerbsight.sources.tables import create_empty_df, read_table
from kerbsight.sources.topic import FolderTopic
from kerbsight.sources.warehouse import Table, Warehouse

PARSED_RECORDS = Table(
    "parsed_records",
    "topic_partition int, log_offset bigint, corrupt boolean, camera_id string, timestamp string, image_id string, "
    "image_chars int, object_count int, bbox_numbers int, raw_value binary",
)


def parse_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and summarise each topic record. The stored table also keeps corrupt records' raw bytes for inspection."""
    output = create_temp_warehouse(spark, "parsed-records")
    parsed = messages.parse_frames(
        read_repartitioned_table(spark, data_dir, "frame_log"), with_image=True
    )
    output.replace(PARSED_RECORDS, messages.describe_messages(parsed))
    return output.read(PARSED_RECORDS).drop("raw_value")


def frame_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's event time, UTC date, fractional hour and tracking minute.

    All four are null if the timestamp cannot be parsed.
    """
    return with_event_time(read_table(spark, data_dir, "frames")).select(
        "frame_id",
        "event_time",
        times.utc_date("event_time").alias("date"),
        times.fractional_hour("event_time").alias("hour_of_day"),
        times.tracking_minute("event_time").alias("batch_group"),
    )


def frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames and detections per camera, to identify inactive and unregistered cameras before a run."""
    return audits.frame_census(
        *[
            read_table(spark, data_dir, name)
            for name in ("frames", "detector_boxes", "cameras")
        ]
    )


def select_camera_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames from the ``dev`` and ``demo`` camera sets."""
    frames = read_table(spark, data_dir, "frames").withColumn(
        "camera_number", camera_number("camera_id")
    )
    dev_frames, demo_frames = (
        messages.select_cameras(frames, mode).withColumn("mode", F.lit(mode))
        for mode in ("dev", "demo")
    )
    return dev_frames.unionByName(demo_frames).select(
        "mode", "frame_id", "camera_id", "camera_number", "image_id"
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic partition skew from camera routing, and the number of misrouted records."""
    return audits.partition_load(read_table(spark, data_dir, "frame_log"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that were lost or are no longer retained in the topic."""
    return audits.offset_gaps(read_table(spark, data_dir, "frame_log"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each camera's send log against the records in the topic."""
    parsed = messages.parse_frames(
        read_repartitioned_table(spark, data_dir, "frame_log")
    )
    return audits.delivery_audit(read_table(spark, data_dir, "send_log"), parsed)


def late_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of out-of-order frames and their lateness per camera."""
    return audits.late_frame_report(read_table(spark, data_dir, "frames"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per camera and hour, and identify cameras whose clocks run ahead."""
    return audits.ingest_lag(
        messages.parse_frames(read_repartitioned_table(spark, data_dir, "frame_log"))
    )


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's labelled boxes as typed rows, skipping any record that contains an invalid box."""
    return archive.archive_objects(read_table(spark, data_dir, "frame_archive"))


def publish_archive_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole archive to a folder topic and return the messages read back from it."""
    output = create_temp_warehouse(spark, "published-frames")
    topic = FolderTopic(str(output.root / "topic"))
    published = archive_jobs.publish_frames(
        read_table(spark, data_dir, "frame_archive"), topic, output
    )
    records = (
        topic.read(spark) if published else create_empty_df(spark, SCHEMAS["frame_log"])
    )
    return messages.parse_frames(records, with_image=True).selectExpr(
        "string(msg_key) AS msg_key",
        "image_id",
        "topic_partition",
        "time_text AS timestamp",
        "array_size(objects) AS object_count",
        "length(image) AS image_chars",
        "string(msg_value) AS msg_value",
    )


def _describe_archive(output: Warehouse) -> DataFrame:
    """Return each archive record's metadata, without image or boxes, and the action the latest upsert applied to it."""
    return (
        output.read(archive_jobs.FRAME_ARCHIVE)
        .selectExpr(
            *archive.ARCHIVE_KEY,
            "captured_at",
            "sha2(image, 256) AS image_sha256",
            "array_size(boxes) AS box_count",
            "aggregate(boxes, 0D, (area, box) -> area + get(box, 3) * get(box, 4)) AS box_area",
        )
        .join(output.read(archive_jobs.ACCEPTED_UPLOADS), archive.ARCHIVE_KEY, "left")
        .fillna({"action": "kept"})
    )


def build_frame_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into a new archive and return each record's metadata and source path."""
    output = create_temp_warehouse(spark, "new-archive")
    archive_jobs.merge_uploads(read_table(spark, data_dir, "upload_files"), output)
    metadata = _describe_archive(output)
    return metadata.select(
        *archive.ARCHIVE_KEY,
        "image_path",
        "image_sha256",
        "box_count",
        "box_area",
        "bad_lines",
    )


def merge_archive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded files into a copy of the archive and return the action applied to each record."""
    output = create_temp_warehouse(spark, "merged-archive")
    archive_jobs.import_archive(read_table(spark, data_dir, "frame_archive"), output)
    archive_jobs.merge_uploads(read_table(spark, data_dir, "upload_files"), output)
    return _describe_archive(output).select(
        *archive.ARCHIVE_KEY, "action", "captured_at", "image_sha256", "box_count"
    )
