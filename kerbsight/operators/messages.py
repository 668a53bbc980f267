"""Parsing, serialization and routing of the JSON frame messages published to the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import with_columns_evaluated_once
from kerbsight.functions import boxes, cameras, text, times
from kerbsight.schemas import OBJECTS_TYPE
from kerbsight.settings import TOPIC_PARTITIONS

# Schema shared by all frame messages.
MESSAGE_FIELDS = {
    "camera_id": "string",
    "timestamp": "string",
    "image_id": "string",
    "image": "string",
    "objects": OBJECTS_TYPE,
}

# Columns that uniquely identify a topic record.
RECORD_KEY = ["topic_partition", "log_offset"]


def parse_frames(records: DataFrame, with_image: bool = False) -> DataFrame:
    """Parse batch or streaming topic records, adding the message fields and a ``corrupt`` flag.

    A record is corrupt unless it is a single UTF-8 JSON object matching the message schema. All its message fields are
    null, so only the flag distinguishes it from an empty frame. ``timestamp`` is renamed to ``time_text``. The base64
    ``image`` is only returned if ``with_image`` is set.
    """
    # Always include the image in the schema, because the parser reads base64 faster than it skips it.
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    message = text.parse_json_object(
        F.col("msg_value").cast("string"),
        schema,
        unwanted=[] if with_image else ["image"],
    )
    return (
        with_columns_evaluated_once(records, message=message)
        .selectExpr(*records.columns, "message IS NULL AS corrupt", "message.*")
        .withColumnRenamed("timestamp", "time_text")
    )


def describe_messages(parsed_records: DataFrame) -> DataFrame:
    """Select the identifiers and size metrics of parsed records. Only corrupt ones keep their bytes, as ``raw_value``."""
    return parsed_records.selectExpr(
        *RECORD_KEY,
        "corrupt",
        "camera_id",
        "time_text AS timestamp",
        "image_id",
        "length(image) AS image_chars",
        "array_size(objects) AS object_count",
        "array_size(array_compact(flatten(array_compact(objects.bbox)))) AS bbox_numbers",
        "if(corrupt, msg_value, NULL) AS raw_value",
    )


def with_routing(
    archive: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Add the ``msg_key`` and ``topic_partition`` used to publish archive records."""
    partition = cameras.camera_partition("camera_id", num_partitions)
    return archive.withColumns(
        {"msg_key": F.col("camera_id"), "topic_partition": partition}
    )


def encode_frame_message() -> Column:
    """Serialize a valid archive record as a JSON frame message."""
    message = F.struct(
        "camera_id",
        times.time_text(F.col("captured_at")).alias("timestamp"),
        "image_id",
        text.encode_image(F.col("image")).alias("image"),
        boxes.boxes_to_objects("boxes").alias("objects"),
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def select_cameras(df: DataFrame, mode: str) -> DataFrame:
    """Filter to the ten cameras of ``mode`` (``demo``, otherwise ``dev``). The predicate is pushed down to the scan."""
    return df.filter(F.col("camera_id").isin(cameras.camera_set(mode)))
