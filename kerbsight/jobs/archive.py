"""Frame archive jobs: ingest uploads and publish archived frames to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_rows
from kerbsight.functions import times
from kerbsight.functions.text import safe_name
from kerbsight.operators import archive as records
from kerbsight.operators.messages import (
    encode_frame_message,
    select_cameras,
    with_routing,
)
from kerbsight.schemas import SCHEMAS
from kerbsight.session import run_concurrently
from kerbsight.sources.topic import Topic
from kerbsight.sources.warehouse import Table, Warehouse

# Partition by camera and date, so an update rewrites one day of images rather than a camera's full history.
FRAME_ARCHIVE = Table(
    "frame_archive",
    f"{SCHEMAS['frame_archive']}, camera string, date date",
    key=("camera_id", "image_id"),
    partition_by=("camera", "date"),
    cluster_by=("camera", "date"),
    sort_by=("image_id",),
)
ACCEPTED_UPLOADS = Table(
    "accepted_uploads",
    "camera_id string, image_id string, action string, image_path string, label_path string, bad_lines int",
)
REJECTED_UPLOADS = Table("rejected_uploads", "file_path string, reason string")
UNPUBLISHED_RECORDS = Table(
    "unpublished_records",
    "camera_id string, image_id string, boxes array<array<double>>",
)


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"camera": safe_name(F.col("camera_id")), "date": times.utc_date("captured_at")}
    )


def import_archive(archive_df: DataFrame, output: Warehouse) -> None:
    """Overwrite :data:`FRAME_ARCHIVE` with the given archive records."""
    output.replace(FRAME_ARCHIVE, _with_partition_columns(archive_df))


def merge_uploads(files_df: DataFrame, output: Warehouse) -> None:
    """Upsert uploaded image and label files into :data:`FRAME_ARCHIVE`, creating the table if needed.

    :data:`ACCEPTED_UPLOADS` maps each record to its source files. :data:`REJECTED_UPLOADS` lists files with invalid
    paths and labels with no matching image. The upsert is idempotent.
    """
    output.complete_merges(FRAME_ARCHIVE)
    uploads_df = lookup(
        records.classify_uploads(
            records.get_latest_uploads(files_df), output.read(FRAME_ARCHIVE)
        )
    )
    accepted_df = uploads_df.filter("action != 'no_image'")
    updates_df = _with_partition_columns(
        records.with_uploaded_image(accepted_df, files_df)
    )
    orphan_labels_df = uploads_df.filter("action = 'no_image'").selectExpr(
        "label_path AS file_path", "action AS reason"
    )
    rejected_df = (
        records.find_invalid_upload_paths(files_df)
        .withColumn("reason", F.lit("stray"))
        .unionByName(orphan_labels_df)
    )
    run_concurrently(
        output.spark,
        lambda: output.merge(FRAME_ARCHIVE, updates_df, records.apply_uploads),
        lambda: output.replace(ACCEPTED_UPLOADS, accepted_df),
        lambda: output.replace(REJECTED_UPLOADS, rejected_df),
    )


def publish_frames(
    archive_df: DataFrame, topic: Topic, reports: Warehouse, camera_set: str = "all"
) -> bool:
    """Publish the archived frames of a camera set (``dev``, ``demo`` or ``all``) and return whether any were found.

    Records with invalid boxes are skipped and written to :data:`UNPUBLISHED_RECORDS`. The archive is scanned twice:
    once without the image column to determine the message order, and once to publish.
    """
    selected_df = with_routing(
        archive_df
        if camera_set.lower() == "all"
        else select_cameras(archive_df, camera_set)
    )
    metadata_df = checkpoint_rows(selected_df.drop("image"))
    if metadata_df.isEmpty():
        return False
    run_concurrently(
        reports.spark,
        lambda: topic.publish(
            records.filter_valid_records(selected_df),
            encode_frame_message(),
            records.filter_valid_records(metadata_df),
        ),
        lambda: reports.replace(
            UNPUBLISHED_RECORDS, records.filter_invalid_records(metadata_df)
        ),
    )
    return True
