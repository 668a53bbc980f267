"""Test lookups on the real-time monitor table and the rollup of its expired rows."""

from pathlib import Path

import pytest

from kerbsight.jobs import serving
from kerbsight.sources.topic import FolderTopic
from kerbsight.sources.warehouse import Warehouse
from kerbsight.streaming.monitor import REALTIME_MONITOR, start_monitor
from kerbsight.streaming.runner import StreamConfig
from tests import building as make
from tests.building import at, naive_timestamp
from tests.comparing import collect_sorted_tuples

MIDNIGHT = 16 * 3600


@pytest.fixture
def monitor(spark, whole_frames, output, tmp_path):
    """Return a helper that publishes (offset, seconds, car x) frames and runs the monitor until the topic is drained."""

    def publish_and_drain(*frames: tuple) -> None:
        records = [
            make.record(offset, make.message(seconds, [make.car(x)]))
            for offset, seconds, x in frames
        ]
        make.add_stream_file(tmp_path / "topic", "frame_log", records)
        stream_df = FolderTopic(str(tmp_path / "topic")).stream(spark)
        config = StreamConfig(str(tmp_path / "state"), True)
        start_monitor(stream_df, whole_frames, output, config).awaitTermination()

    return publish_and_drain


def test_lookup_includes_late_rows_and_prunes_date_partitions(spark, monitor, output):
    monitor(
        (0, MIDNIGHT - 2, 0.5), (1, MIDNIGHT + 1, 0.5), (2, MIDNIGHT + 200_000, 0.5)
    )
    monitor((3, MIDNIGHT - 1, 0.5))
    ranges = [("cam_01", -1, 1), ("cam_01", 1, 9), ("CAM_01", -9, 9), ("cam_01", 9, -9)]
    rows = [
        (camera, at(MIDNIGHT + start), at(MIDNIGHT + end))
        for camera, start, end in ranges
    ]
    result_df = serving.look_up_monitor_rows(
        output,
        spark.createDataFrame(rows, ["camera_id", "first_time", "last_time"]).coalesce(
            1
        ),
    )
    assert collect_sorted_tuples(result_df, "log_offset") == [(1,), (1,), (3,)]
    assert {Path(file).parent.parent.name for file in result_df.inputFiles()} == {
        "date=2025-03-03",
        "date=2025-03-04",
    }


def test_rollup_counts_rows_exactly_once_despite_failures_replays_and_late_data(
    monitor, output, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    monitor((0, -86_400, 0.5), (1, 0, 0.5), (2, 1, 0.53125), (3, 3600, 0.5))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "exchange", raise_interrupted)
        serving.roll_up_expired_rows(output, output, at(1))
    serving.roll_up_expired_rows(output, output, at(3600))
    assert collect_sorted_tuples(output.read(REALTIME_MONITOR), "log_offset") == [(3,)]

    for commit_file in ("0", ".0.crc"):
        (tmp_path / "state" / "commits" / commit_file).unlink()
    monitor((4, 3601, 0.5625), (5, 2, 0.5))
    serving.roll_up_expired_rows(output, output, at(3600))
    assert collect_sorted_tuples(output.read(REALTIME_MONITOR), "log_offset") == [
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(
        serving.hourly_history(output, output),
        "hour_start",
        "tier",
        "vehicles",
        "avg_speed_kmh",
    ) == [
        (naive_timestamp(-86_400), "summary", 1, None),
        (naive_timestamp(0), "summary", 3, pytest.approx(7.2)),
        (naive_timestamp(3600), "detail", 2, pytest.approx(14.4)),
    ]
