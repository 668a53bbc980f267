"""The frame topic, backed by either Kafka or a directory of Parquet files with the same records.

Both backends support batch and streaming reads in the ``frame_log`` schema. Both publish rows ordered by
``topic_partition``, ``msg_key`` and ``image_id``, using a column expression to build each message payload.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbsight.operators.ordered import build_range_chunker
from kerbsight.schemas import SCHEMAS
from kerbsight.session import new_temp_path
from kerbsight.settings import TOPIC_NAME
from kerbsight.sources.tables import BATCH_BYTES, stream_parquet
from kerbsight.storage import Location

SEND_ORDER = ["topic_partition", "msg_key", "image_id"]

_MESSAGES_PER_SEGMENT = 2000
_KAFKA_SELECT_EXPRS = (
    "offset AS log_offset",
    "partition AS topic_partition",
    "timestamp AS appended_at",
    "key AS msg_key",
    "value AS msg_value",
)


class _Segment(NamedTuple):
    """A contiguous range of messages in one topic partition."""

    topic_partition: int
    chunk: int
    first_offset: int

    def within(self, folder: Location) -> Location:
        return (
            folder / f"topic_partition={self.topic_partition}" / f"chunk={self.chunk}"
        )


@contextmanager
def _stage_segments(
    rows: DataFrame,
    message: Column,
    positions: DataFrame,
    next_offsets: dict[int, int],
    folder: Location,
) -> Iterator[list[list[_Segment]]]:
    """Stage messages as one file per segment, yield the segments in publish batches, and delete the files on exit.

    The number of segments is bounded, and they are planned from ``positions`` alone. The full rows are read and
    shuffled once, and serialized to messages only after the shuffle. Each batch contains at most one segment per
    topic partition.
    """
    spark = rows.sparkSession
    segment_keys = ["topic_partition", "chunk"]
    with_chunk = build_range_chunker(
        positions,
        SEND_ORDER,
        _MESSAGES_PER_SEGMENT,
        spark.sparkContext.defaultParallelism,
    )
    segments, end_offsets = [], dict(next_offsets)
    for partition, chunk, message_count in sorted(
        with_chunk(positions).groupBy(*segment_keys).count().collect()
    ):
        segments.append(_Segment(partition, chunk, end_offsets.get(partition, 0)))
        end_offsets[partition] = segments[-1].first_offset + message_count
    try:
        if segments:
            start_offsets_df = spark.createDataFrame(
                pa.table(list(map(list, zip(*segments))), _Segment._fields)
            )
            row_num = F.row_number().over(
                Window.partitionBy(*segment_keys).orderBy(*SEND_ORDER)
            )
            records_df = (
                rows.transform(with_chunk)
                .join(F.broadcast(start_offsets_df), segment_keys)
                .select(
                    *segment_keys,
                    (F.col("first_offset") + row_num - 1).alias("log_offset"),
                    F.current_timestamp().alias("appended_at"),
                    F.col("msg_key").cast("binary"),
                    message.cast("binary").alias("msg_value"),
                )
            )
            records_df.write.partitionBy(*segment_keys).parquet(str(folder))
        by_partition = [
            list(group)
            for _, group in groupby(segments, lambda segment: segment.topic_partition)
        ]
        yield [list(filter(None, batch)) for batch in zip_longest(*by_partition)]
    finally:
        folder.discard()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath. Offsets the broker has lost are skipped."""

    servers: str
    name: str = TOPIC_NAME
    options: dict[str, str] = field(default_factory=dict)
    records_per_batch: int = 100_000

    def _read_options(
        self, spark: SparkSession, **offset_options: str
    ) -> dict[str, str]:
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return base_options | offset_options | self.options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained records up to now. The end timestamp is pinned so that every scan sees the same records."""
        options = self._read_options(
            spark,
            startingOffsets="earliest",
            endingTimestamp=str(int(time.time() * 1000)),
        )
        return (
            spark.read.format("kafka")
            .options(**options)
            .load()
            .selectExpr(*_KAFKA_SELECT_EXPRS)
        )

    def stream(self, spark: SparkSession, backlog: bool = False) -> DataFrame:
        """Stream from the latest offsets, or the earliest with ``backlog``. Restarts resume from the checkpoint."""
        starting_offsets = "earliest" if backlog else "latest"
        options = self._read_options(
            spark,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=str(self.records_per_batch),
        )
        return (
            spark.readStream.format("kafka")
            .options(**options)
            .load()
            .selectExpr(*_KAFKA_SELECT_EXPRS)
        )

    def publish(self, rows: DataFrame, message: Column, positions: DataFrame) -> None:
        """Publish messages. Kafka preserves order only per producer, so a partition's segments are sent sequentially."""
        spark = rows.sparkSession
        staging_dir = Location(spark, new_temp_path(spark, "segments"))
        with _stage_segments(rows, message, positions, {}, staging_dir) as batches:
            for batch in batches:
                (
                    spark.read.schema(SCHEMAS["frame_log"])
                    .option("basePath", str(staging_dir))
                    .parquet(*[str(segment.within(staging_dir)) for segment in batch])
                    .repartition(len(batch), "topic_partition")
                    .sortWithinPartitions("topic_partition", "log_offset")
                    .selectExpr(
                        "string(msg_key) AS key",
                        "string(msg_value) AS value",
                        "topic_partition AS partition",
                    )
                    .write.format("kafka")
                    .mode("append")
                    .options(
                        **{"kafka.bootstrap.servers": self.servers, "topic": self.name}
                        | self.options
                    )
                    .save()
                )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Streams read the oldest files first, so files must be added in offset order."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = BATCH_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records."""
        return spark.read.schema(SCHEMAS["frame_log"]).parquet(self.path)

    def stream(self, spark: SparkSession, backlog: bool = True) -> DataFrame:
        """Stream existing and new records. ``backlog`` is ignored: a directory has no latest offset to start from."""
        return stream_parquet(
            spark,
            self.path,
            SCHEMAS["frame_log"],
            self.files_per_batch,
            self.bytes_per_batch,
        )

    def publish(self, rows: DataFrame, message: Column, positions: DataFrame) -> None:
        """Append messages at the next offsets. Files hold contiguous offset ranges and are published in offset order."""
        spark = rows.sparkSession
        topic_dir = Location(spark, self.path)
        next_offsets = {}
        if topic_dir.exists():
            next_offsets = dict(
                self.read(spark)
                .groupBy("topic_partition")
                .agg(F.max("log_offset") + 1)
                .collect()
            )
        topic_dir.make_folder()
        staging_dir = topic_dir / f"_segments-{uuid.uuid4().hex}"
        with _stage_segments(
            rows, message, positions, next_offsets, staging_dir
        ) as batches:
            for segment in (segment for batch in batches for segment in batch):
                segment_dir, target_dir = (
                    segment.within(staging_dir),
                    topic_dir / f"topic_partition={segment.topic_partition}",
                )
                for file_name in segment_dir.names():
                    (segment_dir / file_name).release_as(
                        target_dir / f"{segment.first_offset:020d}-{file_name}"
                    )


Topic = KafkaTopic | FolderTopic
