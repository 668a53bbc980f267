"""Transformations for the labelled frame archive and for upserting uploaded files into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions.boxes import (
    are_valid_label_rows,
    box_corners,
    boxes_to_objects,
)
from kerbsight.functions.labels import label_rows
from kerbsight.functions.text import split_non_blank_lines
from kerbsight.operators.images import with_image_size

ARCHIVE_KEY = ["camera_id", "image_id"]

_UPLOAD_PATH_PATTERN = r"^[^/]+/([^/]+)/([^/]+)\.(png|txt)\z"


def filter_valid_records(archive: DataFrame) -> DataFrame:
    """Return the records whose boxes all start with five finite numbers."""
    return archive.filter(are_valid_label_rows("boxes"))


def filter_invalid_records(archive: DataFrame) -> DataFrame:
    """Return the key and boxes of the records that :func:`filter_valid_records` rejects."""
    return archive.filter(~are_valid_label_rows("boxes")).select(*ARCHIVE_KEY, "boxes")


def _explode_boxes(records: DataFrame) -> DataFrame:
    return records.select(
        "*", F.posexplode(boxes_to_objects("boxes")).alias("object_idx", "item")
    )


def archive_objects(archive: DataFrame) -> DataFrame:
    """Explode valid records into one typed row per labelled box. Images are not read."""
    bbox_exprs = [f"item.bbox[{index}] AS {name}" for index, name in enumerate("xywh")]
    return _explode_boxes(filter_valid_records(archive)).selectExpr(
        *ARCHIVE_KEY, "object_idx", "item.class_id", *bbox_exprs
    )


def extract_box_corners(archive: DataFrame) -> DataFrame:
    """Return labelled box corners in each image's own pixel coordinates, skipping invalid records and images."""
    sized_records = with_image_size(
        filter_valid_records(archive).filter("array_size(boxes) > 0")
    ).filter("image_status = 'ok'")
    return (
        _explode_boxes(sized_records)
        .withColumn(
            "corners", box_corners(F.col("item.bbox"), F.col("width"), F.col("height"))
        )
        .select(*ARCHIVE_KEY, "object_idx", "item.class_id", "corners.*")
        .withColumn("bbox_area", F.expr("(x2 - x1) * (y2 - y1)"))
    )


def find_invalid_upload_paths(files: DataFrame) -> DataFrame:
    """Return the upload paths that do not match ``<folder>/<camera_id>/<image_id>.png`` or ``.txt``."""
    return files.filter(~F.col("file_path").rlike(_UPLOAD_PATH_PATTERN)).select(
        "file_path"
    )


def get_latest_uploads(files: DataFrame) -> DataFrame:
    """Return the latest image's path and the latest label file's boxes per camera and image id; either may be null.

    Ties are broken by the greatest path. ``bad_lines`` counts the non-blank label lines that do not parse as a box.
    """
    camera_id, image_id, extension = (
        F.regexp_extract("file_path", _UPLOAD_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    version_columns = ["modified_at", "file_path"]
    return (
        files.filter(F.col("file_path").rlike(_UPLOAD_PATH_PATTERN))
        .groupBy(camera_id.alias("camera_id"), image_id.alias("image_id"))
        .agg(
            F.max(F.when(extension == "png", F.struct(*version_columns))).alias("png"),
            F.max(
                F.when(extension == "txt", F.struct(*version_columns, "file_bytes"))
            ).alias("txt"),
        )
        .withColumn(
            "lines", split_non_blank_lines(F.col("txt.file_bytes").cast("string"))
        )
        .withColumn("boxes", label_rows("lines"))
        .selectExpr(
            *ARCHIVE_KEY,
            "png.modified_at AS captured_at",
            "boxes",
            "png.file_path AS image_path",
            "txt.file_path AS label_path",
            "array_size(lines) - array_size(boxes) AS bad_lines",
        )
    )


def classify_uploads(uploads: DataFrame, archive: DataFrame) -> DataFrame:
    """Add each upload's ``action``: ``updated``, ``inserted``, or ``no_image`` for a new label without an image.

    Updates keep the existing record's ``captured_at``. The archive's images are not read.
    """
    existing = archive.selectExpr(*ARCHIVE_KEY, "struct(captured_at) AS known")
    return uploads.join(existing, ARCHIVE_KEY, "left").selectExpr(
        "* EXCEPT (captured_at, known)",
        "if(known IS NULL, captured_at, known.captured_at) AS captured_at",
        "if(known IS NOT NULL, 'updated', if(image_path IS NULL, 'no_image', 'inserted')) AS action",
    )


def with_uploaded_image(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Add each upload's ``image``, if any. Joining it last keeps the image bytes out of earlier shuffles."""
    images = files.selectExpr("file_path AS image_path", "file_bytes AS image")
    return images.join(uploads, "image_path").unionByName(
        uploads.filter("image_path IS NULL"), allowMissingColumns=True
    )


def apply_uploads(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert classified uploads into the archive. An update overwrites only the fields it provides."""
    updates = changes.filter("action = 'updated'").selectExpr(
        *ARCHIVE_KEY, "image AS new_image", "boxes AS new_boxes"
    )
    return (
        archive.join(updates, ARCHIVE_KEY, "left")
        .withColumns(
            {
                "image": F.coalesce("new_image", "image"),
                "boxes": F.coalesce("new_boxes", "boxes"),
            }
        )
        .select(*archive.columns)
        .unionByName(changes.filter("action = 'inserted'").select(*archive.columns))
    )
