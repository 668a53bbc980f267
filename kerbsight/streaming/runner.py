"""Helpers for running ``foreachBatch`` queries and persisting per-camera state between micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbsight.sources.tables import create_empty_df
from kerbsight.storage import Location


@dataclass(frozen=True)
class StreamConfig:
    """A query's checkpoint location, name and trigger: a processing-time interval, or ``availableNow`` if ``drain``."""

    checkpoint: str
    drain: bool = False
    interval: str = "15 seconds"
    name: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this configuration."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.queryName(self.name) if self.name else writer
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ID within its query, and a label that is stable across replays and unique across queries."""

    number: int
    label: str


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    config: StreamConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch. A restart may replay the last batch."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(batch_id, f"{batch_id:08d}_{query_id}"))

    return config.start(stream_df.writeStream.outputMode(mode).foreachBatch(on_batch))


def repartition_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch across all cores if it has only one partition, as when it reads a single new file."""
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism)
        if batch_df.rdd.getNumPartitions() == 1 < parallelism
        else batch_df
    )


class BatchStateStore:
    """Per-camera state, versioned by batch and stored in the query's checkpoint directory.

    A stateful operator would receive all of a camera's rows in one task. Storing the state as a small table instead
    lets a micro-batch use the same chunked windows as a batch job, and keeps the input state intact for a replay.
    """

    def __init__(self, spark: SparkSession, config: StreamConfig, schema: str):
        self._spark = spark
        self._folder = Location(spark, config.checkpoint) / "carried"
        self._clock = Location(spark, config.checkpoint) / "clock"
        self._columns = schema
        self._written: set[int] = set()

    def _read(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._columns).parquet(
            str(self._folder / str(batch_id))
        )

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the query's first batch."""
        return (
            self._read(batch.number - 1)
            if batch.number
            else create_empty_df(self._spark, self._columns)
        )

    def latest(self) -> DataFrame:
        """Return the most recently saved state, which a stopped query would resume from."""
        batch_ids = [int(name) for name in self._folder.names()]
        return (
            self._read(max(batch_ids))
            if batch_ids
            else create_empty_df(self._spark, self._columns)
        )

    def moment(self, batch: MicroBatch, clock: Callable[[], float]) -> float:
        """Return the clock time of the batch's first attempt, persisting it so that replays are deterministic."""
        timestamp_file = self._clock / str(batch.number % 2)
        stored_batch_id, _, timestamp = (
            timestamp_file.read().decode() if timestamp_file.exists() else ""
        ).partition(" ")
        if stored_batch_id != str(batch.number):
            timestamp = repr(float(clock()))
            timestamp_file.write(f"{batch.number} {timestamp}")
        return float(timestamp)

    def leave(self, batch: MicroBatch, state_df: DataFrame) -> None:
        """Save the state for the next batch.

        The version from two batches ago is no longer needed for a replay, so it is deleted if this run wrote it.
        """
        state_df.write.mode("overwrite").parquet(str(self._folder / str(batch.number)))
        self._written.add(batch.number)
        if batch.number - 2 in self._written:
            self._written.remove(batch.number - 2)
            (self._folder / str(batch.number - 2)).discard()
