"""Tests for input folder loading, the folder and Kafka topics, and the MongoDB sink.

The Kafka and MongoDB connectors are replaced by a fake that records its options and rows. All hostnames are dummies.
"""

import json
from argparse import Namespace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from kerbsight import cli
from kerbsight.jobs import archive
from kerbsight.jobs.input_folders import load_input_folders
from kerbsight.operators.messages import parse_frames
from kerbsight.sources.documents import DocumentStore
from kerbsight.sources.topic import FolderTopic, KafkaTopic
from kerbsight.streaming.monitor import REALTIME_MONITOR, start_monitor
from kerbsight.streaming.runner import StreamConfig, start_foreach_batch
from tests import building as make
from tests.comparing import collect_dicts, collect_sorted_tuples


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, data in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return str(folder)


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Replace the Kafka and MongoDB connectors with a fake and return a function that lists the rows written to it.

    Reading from the fake yields a single record whose value holds the reader options.
    """

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, rows):
            self.rows = rows

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter(self.rows[start["sent"] :]), {"sent": len(self.rows)}

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["sent"] : end["sent"]])

    class FakeConnector(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return tmp_path.name

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def simpleStreamReader(self, schema):
            return FakeStreamReader(list(self.read(None)))

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield b"cam_04", json.dumps(
                dict(self.options)
            ).encode(), "frames", 3, 70, None

        def write(self, rows):
            with open(tmp_path / "written", "a", buffering=1) as log:
                for row in rows:
                    log.write(
                        json.dumps(dict(self.options) | row.asDict(), default=str)
                        + "\n"
                    )
            return WriterCommitMessage()

    def wrap_format(original_format):
        return lambda self, name: original_format(
            self, FakeConnector.name() if name in ("kafka", "mongodb") else name
        )

    spark.dataSource.register(FakeConnector)
    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "format", wrap_format(io_class.format))
    return lambda: [
        json.loads(line) for line in (tmp_path / "written").read_text().splitlines()
    ]


@pytest.fixture
def records(spark):
    def make_archive_row(
        camera_id: str, image_id: str, seconds: int, boxes: list
    ) -> dict:
        return {
            "camera_id": camera_id,
            "image_id": image_id,
            "captured_at": make.at(seconds),
            "boxes": boxes,
        }

    rows = [
        make_archive_row("cam_02", "b", 1, [[1, 0.53125, 0.5, 0.125, 0.125]]),
        make_archive_row("cam_02", "a", 0, [[1, 0.5, 0.5, 0.125, 0.125]]),
        make_archive_row("cam_02", "c", 2, [[1, 0.5]]),
        make_archive_row("cam_12", "a", 0, []),
    ]
    return make.table(spark, "frame_archive", rows)


def test_folder_topic_preserves_order_and_continues_offsets(spark, records, output):
    topic = FolderTopic(str(output.root / "topic"))
    assert not archive.publish_frames(
        records.filter("camera_id = 'cam_02'"), topic, output, "demo"
    )
    assert not output.root.exists()
    for camera_set in ("demo", "dev"):
        archive.publish_frames(records, topic, output, camera_set)
    published = collect_sorted_tuples(
        parse_frames(topic.read(spark)),
        "topic_partition",
        "log_offset",
        "camera_id",
        "image_id",
    )
    assert published == [
        (1, 0, "cam_12", "a"),
        (1, 1, "cam_02", "a"),
        (1, 2, "cam_02", "b"),
    ]
    assert collect_sorted_tuples(output.read(archive.UNPUBLISHED_RECORDS)) == [
        ("cam_02", "c", [[1, 0.5]])
    ]


def test_frames_published_in_parallel_stream_in_order_with_one_file_per_batch(
    spark, whole_frames, output, tmp_path
):
    rows = [
        {
            "camera_id": "cam_01",
            "image_id": f"{n:03}",
            "captured_at": make.at(n),
            "boxes": [[1, n % 2 / 32, 0, 1, 1]],
        }
        for n in range(400)
    ]
    topic = FolderTopic(str(tmp_path / "topic"), files_per_batch=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        archive.publish_frames(
            make.table(spark, "frame_archive", rows).repartition(3), topic, output
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    query = start_monitor(
        topic.stream(spark),
        whole_frames,
        output,
        StreamConfig(str(tmp_path / "checkpoint"), drain=True),
    )
    query.awaitTermination()
    assert query.lastProgress.batchId >= 2
    speeds = collect_sorted_tuples(
        output.read(REALTIME_MONITOR), "log_offset", "speed_car"
    )
    assert speeds == [(n, pytest.approx(7.2 if n else 0)) for n in range(400)]


def test_load_input_folders_reports_status_of_every_file(output, tmp_path):
    geometry_json = make.geometry_file("", make.rectangle(0, 0, 10, 5))[
        "json_text"
    ].encode()
    roads_dir = write_files(
        tmp_path / "roads",
        {"north/Site%2F1.json": geometry_json, "none.json": b"", "cut.json": b"{"},
    )
    results_dir = write_files(
        tmp_path / "results",
        {"a/results.csv": b"epoch\r\n1\r\n2", "b/train/results.csv": b""},
    )
    assert collect_sorted_tuples(
        load_input_folders(output, roads_dir, results_dir).drop("text_sha256")
    ) == [
        ("result", "a", 11, 2, "ok"),
        ("result", "b", 0, 0, "empty"),
        ("road", "cut.json", 1, 0, "unusable"),
        ("road", "none.json", 0, 0, "empty"),
        ("road", "north/Site/1.json", len(geometry_json), 1, "ok"),
    ]


def test_kafka_topic_reads_and_writes_with_expected_options(
    spark, records, output, written
):
    topic = KafkaTopic("broker.invalid:9092")
    [record] = collect_dicts(topic.read(spark))
    assert (record["topic_partition"], record["log_offset"], record["msg_key"]) == (
        3,
        70,
        b"cam_04",
    )
    expected_options = {
        "subscribe": "traffic_data",
        "startingoffsets": "earliest",
        "failondataloss": "false",
    }
    assert expected_options.items() <= json.loads(record["msg_value"]).items()

    archive.publish_frames(records, topic, output, "dev")
    sent = [
        (
            row["topic"],
            row["partition"],
            row["key"],
            json.loads(row["value"])["image_id"],
        )
        for row in written()
    ]
    assert sent == [
        ("traffic_data", 1, "cam_02", "a"),
        ("traffic_data", 1, "cam_02", "b"),
    ]


@pytest.mark.parametrize(("drain", "start"), [(False, "latest"), (True, "earliest")])
def test_kafka_stream_is_rate_limited_and_reads_backlog_only_when_draining(
    spark, tmp_path, written, drain, start
):
    received = []
    config = StreamConfig(str(tmp_path), interval="0 seconds")
    stream_df = cli._JobContext(
        spark, Namespace(topic="kafka://broker.invalid:9092", drain=drain)
    ).topic_stream
    query = start_foreach_batch(
        stream_df, lambda batch_df, _: received.extend(collect_dicts(batch_df)), config
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    [record] = received
    assert (record["topic_partition"], record["log_offset"]) == (3, 70)
    expected_options = {
        "startingoffsets": start,
        "failondataloss": "false",
        "maxoffsetspertrigger": "100000",
    }
    assert expected_options.items() <= json.loads(record["msg_value"]).items()


def test_monitor_writes_published_frames_to_mongodb(
    spark, records, whole_frames, output, tmp_path, written
):
    topic = FolderTopic(str(tmp_path / "topic"))
    archive.publish_frames(records, topic, output, "dev")
    config = StreamConfig(str(tmp_path / "checkpoint"), drain=True)
    database = DocumentStore("mongodb://db.invalid")
    start_monitor(
        topic.stream(spark), whole_frames, output, config, database
    ).awaitTermination()
    targets = {(row["collection"], row["idfieldlist"]) for row in written()}
    assert targets == {("realtime_monitor", "topic_partition,log_offset")}
    assert sorted(row["speed_car"] for row in written()) == pytest.approx([0, 7.2])
