"""Ingestion of the raw topic into typed tables, and frame deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import cached
from kerbsight.functions import times
from kerbsight.functions.numbers import total
from kerbsight.operators.messages import parse_frames
from kerbsight.operators.monitor import with_event_time
from kerbsight.schemas import SCHEMAS
from kerbsight.session import run_concurrently
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import (
    MicroBatch,
    StreamConfig,
    repartition_batch,
    start_foreach_batch,
)

_DAILY_LOG_LAYOUT = {"partition_by": ("date", "batch"), "cluster_by": ("date",)}
_DEDUP_KEY = ["camera_id", "image_id", "time_text"]

LANDED_FRAMES = Table(
    "frames",
    f"{SCHEMAS['frames']}, topic_partition int, log_offset bigint, event_time timestamp, date date, batch string",
    sort_by=("camera_id", "event_time"),
    **_DAILY_LOG_LAYOUT,
)
QUARANTINE = Table(
    "quarantine",
    f"{SCHEMAS['frame_log']}, reason string, camera_id string, object_count int, date date, batch string",
    **_DAILY_LOG_LAYOUT,
)
UNIQUE_FRAMES = Table(
    "unique_frames",
    f"{SCHEMAS['frames']}, date date, hour bigint, batch string",
    partition_by=("date", "hour", "batch"),
    cluster_by=("hour",),
)

_PARTITION_BITS = 12
_FRAME_ID_SQL = f"""CASE WHEN topic_partition >> {_PARTITION_BITS} = 0 AND log_offset >> {63 - _PARTITION_BITS} = 0
    THEN shiftleft(log_offset, {_PARTITION_BITS}) | topic_partition
    ELSE raise_error(format_string('Record %d/%d does not fit a frame_id.', topic_partition, log_offset)) END"""

# Frames with a null event time are hashed by deduplication key into this many synthetic hour partitions, so a batch
# reads only a few of them.
_NULL_TIME_BUCKETS = 64


def start_landing(
    records: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Write each record exactly once: to :data:`LANDED_FRAMES` without its image, or in full to :data:`QUARANTINE`.

    Frames are partitioned by event date and quarantined records by arrival date. ``frame_id`` packs the offset and the
    topic partition (up to 4,096 partitions), so it is unique and increases in arrival order within a partition.
    A record whose partition or offset is out of range fails the query.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        classified_df = (
            with_event_time(parse_frames(repartition_batch(batch_df)))
            .selectExpr(
                "*",
                """CASE WHEN corrupt THEN 'corrupt' WHEN camera_id IS NULL THEN 'no_camera'
                WHEN event_time IS NULL THEN 'bad_time' END AS reason""",
                "array_size(objects) AS object_count",
                f"{_FRAME_ID_SQL} AS frame_id",
            )
            .withColumn("msg_value", F.expr("if(reason IS NULL, NULL, msg_value)"))
            .withColumn(
                "date",
                times.utc_date(F.expr("if(reason IS NULL, event_time, appended_at)")),
            )
        )
        with cached(classified_df):
            run_concurrently(
                output.spark,
                lambda: output.append(
                    LANDED_FRAMES, classified_df.filter("reason IS NULL"), batch.label
                ),
                lambda: output.append(
                    QUARANTINE, classified_df.filter("reason IS NOT NULL"), batch.label
                ),
            )

    return start_foreach_batch(records, process_batch, schedule)


def summarize_landed_records(output: Warehouse) -> DataFrame:
    """Count the stored records and their objects by outcome, date and camera."""
    landed_df = output.read(LANDED_FRAMES).selectExpr(
        "*", "'landed' AS reason", "array_size(objects) AS object_count"
    )
    return (
        landed_df.unionByName(output.read(QUARANTINE), allowMissingColumns=True)
        .groupBy(F.col("reason").alias("outcome"), "date", "camera_id")
        .agg(F.count("*").alias("records"), total("object_count").alias("object_count"))
    )


def start_dropping_resent(
    frames: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Deduplicate frames by camera, image ID and time text, appending the first of each to :data:`UNIQUE_FRAMES`.

    Duplicates can arrive arbitrarily late and a state store would grow without bound, so each batch is anti-joined
    against the output table instead. Duplicates share an event time, so only the batch's hour partitions are read.
    """
    dedup_key = F.struct(*_DEDUP_KEY).alias("identity")
    dedup_window = Window.partitionBy("identity").orderBy("frame_id")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        timestamped_df = with_event_time(batch_df).withColumns(
            times.date_and_hour_columns("event_time")
        )
        timestamped_df = timestamped_df.withColumn(
            "hour",
            F.coalesce("hour", F.pmod(F.xxhash64(*_DEDUP_KEY), _NULL_TIME_BUCKETS)),
        )
        with cached(timestamped_df):
            existing_keys = (
                output.read_near(UNIQUE_FRAMES, timestamped_df)
                .filter(F.col("batch") != batch.label)
                .select(dedup_key)
            )
            new_frames = (
                timestamped_df.select("*", dedup_key)
                .withColumn("copy", F.row_number().over(dedup_window))
                .filter("copy = 1")
                .join(existing_keys, "identity", "left_anti")
            )
            output.append(UNIQUE_FRAMES, new_frames, batch.label)

    return start_foreach_batch(frames, process_batch, schedule)
