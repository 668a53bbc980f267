"""Test that each CLI command runs and populates its target table."""

import json

import pytest

from kerbsight import cli
from kerbsight.plans.catalog import QUERIES
from tests import building as make
from tests.comparing import collect_sorted_tuples

STREAM_ARGS = "--drain --checkpoint {folder}/checkpoint"
COMMANDS = {
    "merge-uploads": "frame_archive",
    "publish --camera-set dev --topic {folder}/topic": "topic",
    "backfill": "monitor_history",
    "metrics": "traffic_stats_1min",
    "daily-totals": "daily_totals",
    "detect": "archive_detections",
    "export": "images",
    "gate --threshold 5 --since 2025-03-04": "training_jobs",
    "retrain --threshold 5": "model_runs",
    "run-reports": "run_reports",
    f"monitor {STREAM_ARGS}": "realtime_monitor",
    f"land {STREAM_ARGS}": "frames",
    f"detect-live {STREAM_ARGS}": "live_detections",
    f"arrivals {STREAM_ARGS}": "daily_arrivals",
    f"drop-resent {STREAM_ARGS}": "unique_frames",
    f"latest-status {STREAM_ARGS}": "latest_status",
    f"alerts {STREAM_ARGS}": "status_alerts",
    f"sessions {STREAM_ARGS}": "camera_sessions",
    f"windows {STREAM_ARGS}": "live_window_stats",
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_writes_target_table(spark, awkward_dir, tmp_path, command):
    cli.main(
        [
            *command.format(folder=tmp_path).split(),
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert any(
        path.stat().st_size
        for path in (tmp_path / COMMANDS[command]).rglob("[!._]*")
        if path.is_file()
    )


def test_downstream_jobs_read_upstream_output(spark, awkward_dir, tmp_path):
    def run_cli(command: str, data: object = tmp_path) -> None:
        cli.main(
            [
                *command.format(folder=tmp_path).split(),
                "--data",
                str(data),
                "--output",
                str(tmp_path),
            ]
        )

    run_cli("merge-uploads", data=awkward_dir)
    run_cli("publish --topic {folder}/frame_log")
    run_cli("land --drain --checkpoint {folder}/landing")
    run_cli("drop-resent --drain --checkpoint {folder}/dropping")
    archived_count = spark.read.parquet(str(tmp_path / "frame_archive")).count()
    assert (
        QUERIES["previous_frame"](spark, str(tmp_path))
        .select("frame_id")
        .distinct()
        .count()
        == archived_count
        > 0
    )
    assert (
        collect_sorted_tuples(
            QUERIES["stream_run_summary"](spark, str(tmp_path)), "total_rows"
        )
        == [(archived_count,)] * 2
    )


def test_load_roads_monitor_lookup_and_retire_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        cli.main(
            [
                *command.format(folder=tmp_path).split(),
                "--output",
                str(tmp_path / "output"),
            ]
        )
        return capsys.readouterr().out

    (tmp_path / "roads").mkdir()
    (tmp_path / "roads" / "small.json").write_text(
        make.geometry_file("", make.rectangle(0, 0, 159, 89))["json_text"]
    )
    cameras = [{"camera_id": "cam_01", "geometry_file": "small.json"}]
    records = [make.record(0, make.message(0, [make.car(0.5)]))]
    make.write_tables(tmp_path, cameras=cameras, frame_log=records)
    assert "ok" in run_cli("load-folders --roads {folder}/roads")
    run_cli(f"monitor {STREAM_ARGS} --data {{folder}} --roads {{folder}}/roads")
    lookup_command = (
        "lookup --camera cam_01 --start 2025-03-03T08:00 --end 2025-03-03T09:00"
    )
    assert json.loads(run_cli(lookup_command))["density"] == 1
    run_cli("retire --before 2025-03-04")
    assert run_cli(lookup_command) == ""


def test_query_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "road_union_area",
            "--data",
            awkward_dir,
            "--save",
            str(tmp_path / "areas"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "areas")).count() == 7


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )
