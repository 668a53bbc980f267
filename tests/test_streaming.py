"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries, restarts and replays."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from kerbsight.operators import progress
from kerbsight.plans.catalog import QUERIES
from kerbsight.plans.inputs import road_pixels
from kerbsight.schemas import SCHEMAS
from kerbsight.sources.tables import read_table, stream_parquet
from kerbsight.streaming import activity, landing, monitor, status, windows
from kerbsight.streaming.runner import StreamConfig
from tests import building as make
from tests.comparing import (
    assert_matches_reference_sql,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def schedule(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "checkpoint"), drain=True, name=tmp_path.name)


@pytest.fixture(scope="module")
def roads(spark, awkward_dir):
    return road_pixels(spark, awkward_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes each list of rows to a source file and streams one file per micro-batch."""

    def add_batches(table_name: str, *batches: list[dict]):
        for rows in batches:
            make.add_stream_file(tmp_path / "source", table_name, rows)
        return stream_parquet(
            spark, str(tmp_path / "source"), SCHEMAS[table_name], files_per_batch=1
        )

    return add_batches


@pytest.fixture
def run_interrupted(feed, awkward_dir, output, schedule):
    """Run a job over a table in three micro-batches, simulating a crash just before the second is committed."""

    def run(start_job, table_name: str, *args, in_order: bool = False) -> None:
        rows = make.read_rows(awkward_dir, table_name)
        third = len(rows) // 3
        batches = (
            [rows[:third], rows[third:-third], rows[-third:]]
            if in_order
            else [rows[2::3], rows[0::3], rows[1::3]]
        )
        start_job(
            feed(table_name, *batches[:2]), *args, output, schedule
        ).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(schedule.checkpoint, "commits", commit_file).unlink()
        resumed_query = start_job(feed(table_name, batches[2]), *args, output, schedule)
        resumed_query.awaitTermination()
        assert [report.batchId for report in resumed_query.recentProgress] == [1, 2]
        assert resumed_query.lastProgress.numInputRows <= len(
            batches[2]
        ), "the source was read more than once"

    return run


def test_monitor_recovers_after_restart(
    spark, run_interrupted, roads, output, awkward_dir
):
    run_interrupted(monitor.start_monitor, "frame_log", roads, in_order=True)
    monitor_df = output.read(monitor.REALTIME_MONITOR).drop(*monitor.STORAGE_COLUMNS)
    key_cols = ["topic_partition", "log_offset"]
    assert_matches_reference_sql(monitor_df, "live_monitor_stream", awkward_dir)
    unmatched_df = read_table(spark, awkward_dir, "frame_log").join(
        monitor_df, key_cols, "left_anti"
    )
    assert collect_sorted_tuples(
        output.read(monitor.CORRUPT_RECORDS), *key_cols, "raw_value"
    ) == collect_sorted_tuples(unmatched_df, *key_cols, "msg_value")


def test_landing_recovers_after_restart(run_interrupted, output, awkward_dir):
    run_interrupted(landing.start_landing, "frame_log")
    assert_matches_reference_sql(
        landing.summarize_landed_records(output), "stream_land_frames", awkward_dir
    )


def test_frame_deduplication_recovers_after_restart(
    spark, run_interrupted, output, awkward_dir
):
    run_interrupted(landing.start_dropping_resent, "frames")
    frames_df = read_table(spark, awkward_dir, "frames")
    deduped_df = output.read(landing.UNIQUE_FRAMES)
    key_cols = ("camera_id", "image_id", "time_text")
    assert collect_sorted_tuples(deduped_df, *key_cols) == collect_sorted_tuples(
        frames_df.select(*key_cols).distinct()
    )
    assert deduped_df.select(*frames_df.columns).subtract(frames_df).isEmpty()


def test_latest_status_recovers_after_restart(
    run_interrupted, roads, output, awkward_dir
):
    run_interrupted(status.start_latest_status, "frames", roads)
    assert_matches_reference_sql(
        output.read(status.LATEST_STATUS), "stream_latest_status", awkward_dir
    )


def test_alerts_recover_after_restart(run_interrupted, roads, output, awkward_dir):
    run_interrupted(status.start_alerts, "frames", roads, in_order=True)
    assert_matches_reference_sql(
        output.read(status.STATUS_ALERTS).drop("batch"),
        "stream_status_alerts",
        awkward_dir,
    )


def test_sessions_recover_after_restart(run_interrupted, output, awkward_dir):
    run_interrupted(activity.start_sessions, "frames")
    assert_matches_reference_sql(
        activity.camera_sessions(output), "stream_camera_sessions", awkward_dir
    )


def test_arrival_counts_recover_after_restart(run_interrupted, output, awkward_dir):
    run_interrupted(activity.start_counting_arrivals, "frame_log")
    checks_df = activity.compute_retrain_checks(output.read(activity.DAILY_ARRIVALS))
    assert_matches_reference_sql(checks_df, "stream_retrain_checks", awkward_dir)


def test_window_stats_recover_after_restart(run_interrupted, output, awkward_dir):
    run_interrupted(windows.start_window_stats, "detector_boxes")
    stats_df = output.read(windows.LIVE_WINDOWS).drop("date", "hour")
    assert_matches_reference_sql(stats_df, "stream_window_stats", awkward_dir)


def test_late_box_updates_window_spanning_midnight(feed, output, schedule):
    midnight = 16 * 3600
    batches = [
        [make.box(track, midnight + offset, track, (0, 0, 9, 9))]
        for track, offset in enumerate([5, 9e4, -5])
    ]
    windows.start_window_stats(
        feed("detector_boxes", *batches), output, schedule
    ).awaitTermination()
    counts = collect_sorted_tuples(
        output.read(windows.LIVE_WINDOWS), "window_start", "unique_car_count"
    )
    assert counts[:3] == [
        (make.naive_timestamp(midnight + start), cars)
        for start, cars in [(-60, 1), (-30, 2), (0, 1)]
    ]


def test_retrain_trigger_resets_new_record_count(spark):
    arrivals = [
        (date(2025, 3, day), count)
        for day, count in {1: 999, 3: 900, 4: 999, 5: 1}.items()
    ]
    checks = collect_sorted_tuples(
        activity.compute_retrain_checks(
            spark.createDataFrame(arrivals, activity.DAILY_ARRIVALS.columns)
        )
    )
    assert [check[3:] for check in checks] == [
        (999, False),
        (999, False),
        (1899, True),
        (999, False),
        (1000, True),
    ]


def test_monitor_frame_state_expires_after_ttl(
    spark, feed, whole_frames, output, schedule
):
    frame_objects = [
        [make.car(0.5)],
        [make.car(0.53125)],
        [],
        [make.car(0.5625)],
        [make.car(0.59375)],
    ]
    stream_df = feed(
        "frame_log",
        *[
            [make.record(n, make.message(n, objects))]
            for n, objects in enumerate(frame_objects)
        ]
    )
    clock = iter([0, 29, 58, 59, 60]).__next__
    monitor.start_monitor(
        stream_df, whole_frames, output, schedule, state_ttl_seconds=30, clock=clock
    ).awaitTermination()
    speeds = [
        speed
        for _, speed in collect_sorted_tuples(
            output.read(monitor.REALTIME_MONITOR), "log_offset", "speed_car"
        )
    ]
    assert speeds == pytest.approx([0, 7.2, 0, 0, 7.2])
    [state] = collect_dicts(monitor.read_frame_state(spark, schedule, now=89))
    assert monitor.read_frame_state(spark, schedule, now=90).isEmpty()
    assert (state["log_offset"], state["expires_at"].isoformat()) == (
        4,
        "1970-01-01T00:01:30",
    )
    assert sorted(
        path.name for path in Path(schedule.checkpoint, "carried").iterdir()
    ) == ["3", "4"]


def test_replayed_batch_reuses_original_processing_time(
    feed, whole_frames, output, schedule
):
    stream_df = feed(
        "frame_log",
        *[[make.record(n, make.message(n, [make.car(0.5 + n / 32)]))] for n in range(2)]
    )
    for clock in (iter([0, 10]).__next__, lambda: 999):
        query = monitor.start_monitor(
            stream_df, whole_frames, output, schedule, state_ttl_seconds=30, clock=clock
        )
        query.awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(schedule.checkpoint, "commits", commit_file).unlink()
    assert collect_sorted_tuples(
        output.read(monitor.REALTIME_MONITOR), "speed_car"
    ) == [(0,), (pytest.approx(7.2),)]


def test_sessions_merge_across_midnight_without_rewriting_other_partitions(
    feed, output, schedule
):
    def ingest_and_list_files(*seconds: int) -> list[Path]:
        frames_df = feed(
            "frames", [make.frame(second, second, []) for second in seconds]
        )
        activity.start_sessions(frames_df, output, schedule).awaitTermination()
        return sorted(
            Path(str(output.root), activity.CAMERA_SESSIONS.name).glob("*/*.parquet")
        )

    midnight = 16 * 3600
    assert (
        ingest_and_list_files(0, midnight - 25, midnight + 25)[0]
        == ingest_and_list_files(midnight)[0]
    )
    sessions = collect_sorted_tuples(
        output.read(activity.CAMERA_SESSIONS),
        "started_at",
        "last_seen_at",
        "frame_count",
    )
    assert sessions == [
        (make.naive_timestamp(0), make.naive_timestamp(0), 1),
        (make.naive_timestamp(midnight - 25), make.naive_timestamp(midnight + 25), 3),
    ]


def test_window_stats_do_not_rewrite_other_hour_partitions(feed, output, schedule):
    def ingest_and_list_files(seconds: int) -> list[Path]:
        boxes_df = feed("detector_boxes", [make.box(seconds, seconds, 1, (0, 0, 9, 9))])
        windows.start_window_stats(boxes_df, output, schedule).awaitTermination()
        return sorted(
            Path(str(output.root), windows.LIVE_WINDOWS.name).rglob("*.parquet")
        )

    assert ingest_and_list_files(600) == ingest_and_list_files(4200)[:-1]


def test_landing_rejects_partition_that_would_cause_frame_id_collisions(
    feed, output, schedule
):
    with pytest.raises(StreamingQueryException, match="does not fit a frame_id"):
        stream_df = feed("frame_log", [make.record(0, {}, partition=4096)])
        landing.start_landing(stream_df, output, schedule).awaitTermination()


def test_progress_recorder_counts_all_input_rows(spark, sample_dir):
    [run] = collect_dicts(QUERIES["stream_progress_recorder"](spark, sample_dir))
    assert (run["total_rows"], run["ended_cleanly"]) == (
        len(make.read_rows(sample_dir, "frame_log")),
        True,
    )
    assert (run["duplicate_batches"], run["data_batches"]) == (0, 1) and run[
        "trigger_ms"
    ] > 0
