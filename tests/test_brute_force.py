"""Test queries that have no SQL reference, using plain Python implementations and round trips."""

import json
import math
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
import yaml

from kerbsight.plans.catalog import QUERIES
from tests import brute_force as plain
from tests.brute_force import group_rows
from tests.building import read_rows, write_tables
from tests.comparing import assert_same_rows, collect_dicts, run_reference_sql

track_key = itemgetter("camera_id", "batch_group", "track_id")


@pytest.fixture
def run(spark, data_dir):
    return lambda name: collect_dicts(QUERIES[name](spark, data_dir))


@pytest.fixture
def stated(data_dir):
    return lambda name: collect_dicts(run_reference_sql(name, data_dir))


def assert_values(rows: list[dict], expected: list[tuple]) -> None:
    assert expected
    assert_same_rows(rows, [dict(zip(rows[0], row, strict=True)) for row in expected])


def read_valid_records(data_dir: str) -> list[dict]:
    def is_valid_box(box: list | None) -> bool:
        return (
            sum(value is not None and math.isfinite(value) for value in (box or [])[:5])
            == 5
        )

    return [
        record
        for record in read_rows(data_dir, "frame_archive")
        if all(map(is_valid_box, record["boxes"] or []))
    ]


def assign_frame_ids(messages: list[dict]) -> list[dict]:
    return [
        message | {"frame_id": frame_id} for frame_id, message in enumerate(messages)
    ]


def get_image_error(message: dict) -> str | None:
    if not message["image"]:
        return "no_image"
    return (
        "bad_image"
        if plain.decode(plain.decode_base64(message["image"])) is None
        else None
    )


def test_decode_images(run, data_dir):
    expected = []
    for record in read_rows(data_dir, "frame_archive"):
        if (pixels := plain.decode(record["image"])) is None:
            image_stats = ["broken" if record["image"] else "missing"] + [None] * 5
        else:
            image_stats = [
                "ok",
                pixels.shape[1],
                pixels.shape[0],
                *pixels.mean(axis=(0, 1)).tolist(),
            ]
        expected.append((record["camera_id"], record["image_id"], *image_stats))
    assert_values(run("decode_images"), expected)


def test_box_corners(run, data_dir):
    expected = [
        (
            record["camera_id"],
            record["image_id"],
            position,
            int(box[0]),
            x1,
            y1,
            x2,
            y2,
            (x2 - x1) * (y2 - y1),
        )
        for record in read_valid_records(data_dir)
        if (pixels := plain.decode(record["image"])) is not None
        for position, box in enumerate(record["boxes"] or [])
        for x1, y1, x2, y2 in [
            plain.centre_to_corners(*box[1:5], pixels.shape[1], pixels.shape[0])
        ]
    ]
    assert_values(run("box_corners"), expected)


def test_published_messages_round_trip_to_source_records(run, data_dir):
    records = {
        (record["camera_id"], record["image_id"]): record
        for record in read_valid_records(data_dir)
    }
    for row in run("publish_archive_frames"):
        record, message = records.pop((row["msg_key"], row["image_id"])), json.loads(
            row["msg_value"]
        )
        camera_match = re.fullmatch(r"[^_]*_(\d+)", record["camera_id"])
        image = message.pop("image")
        assert message == {
            "camera_id": record["camera_id"],
            "timestamp": record["captured_at"]
            and record["captured_at"].strftime("%Y-%m-%dT%H:%M:%S.%f"),
            "image_id": record["image_id"],
            "objects": [
                {"class_id": int(box[0]), "bbox": box[1:5]}
                for box in record["boxes"] or []
            ],
        }
        assert (image and plain.decode_base64(image)) == (record["image"] or None)
        assert row["topic_partition"] == (
            (int(camera_match[1]) - 1) % 10 if camera_match else 0
        )
        assert (row["timestamp"], row["object_count"]) == (
            message["timestamp"],
            len(message["objects"]),
        )
        assert row["image_chars"] == (image and len(image))
    assert not records


def test_insights_json_matches_monitor_rows(run):
    monitor_rows = {row["frame_id"]: row for row in run("backfill_monitor")}
    for row in run("frame_insights_json"):
        source, document = monitor_rows.pop(row["frame_id"]), json.loads(
            row.pop("insights_json")
        )
        classes = (
            []
            if source["traffic_status"] == "ERROR"
            else ["motorbike", "car", "bus", "container"]
        )
        assert row == {name: source[name] for name in row}
        assert document == {
            "counts": {name: source[f"count_{name}"] for name in classes},
            "speeds": pytest.approx(
                {name: source[f"speed_{name}"] for name in classes}
            ),
            "density": pytest.approx(source["density"]),
            "traffic_status": source["traffic_status"],
            "alert_message": source["alert_message"],
        }
    assert not monitor_rows


def test_batch_metrics_job(run, stated, data_dir, tmp_path):
    """The job output must match the reference daily summary of the boxes derived from its input frames."""
    road_tables = {
        name: read_rows(data_dir, name) for name in ("cameras", "road_geometry")
    }
    frames = assign_frame_ids(
        [
            message
            for message in stated("topic_messages")
            if not get_image_error(message)
        ]
    )
    frames_dir = write_tables(
        tmp_path / "frames",
        frames=frames,
        detector_boxes=read_rows(data_dir, "detector_boxes"),
    )
    sort_keys = [("frame_id", "ascending"), ("object_idx", "ascending")]
    boxes = run_reference_sql("label_fallback_boxes", frames_dir).sort_by(sort_keys)
    boxes = boxes.rename_columns({"timestamp": "frame_time"}).append_column(
        "box_id", [np.arange(len(boxes))]
    )
    boxes_dir = write_tables(tmp_path / "boxes", **road_tables)
    pq.write_table(boxes, f"{boxes_dir}/detector_boxes.parquet")
    totals = collect_dicts(run_reference_sql("upsert_daily_totals", boxes_dir))
    detection_counts = {
        (day["date"], day["camera_id"]): day["detections"] for day in totals
    }
    days = collect_dicts(run_reference_sql("daily_traffic_summary", boxes_dir))
    assert_values(
        run("batch_metrics_job"),
        [
            (*day.values(), detection_counts[day["date"], day["camera_id"]])
            for day in days
        ],
    )


def timed_frames(stated) -> list[dict]:
    frames = [
        f
        for f in stated("all_frames")
        if None not in (f["frame_id"], f["camera_id"], f["micros"])
    ]
    return sorted(frames, key=lambda frame: (frame["micros"], frame["frame_id"]))


def test_track_objects(run, stated):
    boxes = group_rows(
        sorted(stated("pixel_objects"), key=lambda box: box["object_idx"]),
        lambda box: box["frame_id"],
    )

    def get_detections(frame: dict) -> list[tuple]:
        box_cols = ("cx", "cy", "width_px", "height_px")
        return [
            (box["class_id"], plain.centre_to_corners(*map(box.get, box_cols)))
            for box in boxes[frame["frame_id"]]
        ]

    expected = [
        (
            frame["frame_id"],
            box["object_idx"],
            frame["camera_id"],
            box["class_id"],
            track_id,
        )
        for batch in group_rows(
            timed_frames(stated), lambda f: (f["camera_id"], f["micros"] // 60_000_000)
        ).values()
        for frame, ids in zip(
            batch,
            plain.assign_track_ids(
                [(frame["micros"], get_detections(frame)) for frame in batch]
            ),
        )
        for box, track_id in zip(boxes[frame["frame_id"]], ids)
    ]
    assert_values(run("track_objects"), expected)


def test_heatmap_catalog_references_every_grid(run, stated):
    grids = group_rows(
        stated("position_heatmap"),
        lambda cell: (cell.pop("date").isoformat(), cell["camera_id"]),
    )
    for row in run("heatmap_catalog"):
        cells = grids.pop((row["date"], row["camera_id"]))
        points = [cell["points"] for cell in cells]
        assert_same_rows(
            pq.read_table(row["heatmap_url"], partitioning=None).to_pylist(), cells
        )
        assert (row["cells"], row["points"], row["peak_points"]) == (
            len(cells),
            sum(points),
            max(points),
        )
        assert (
            row["heatmap_name"] == f"{row['camera_id']}_{row['date'].replace('-', '')}"
        )
        assert row["description"] == "Heatmap"
    assert not grids


def test_approx_daily_vehicles_within_tolerance(run, stated):
    vehicle_counts, box_counts = Counter(), Counter()
    for track in stated("track_speeds"):
        date = track["first_time"].date()
        for key in (
            ("camera", date, track["camera_id"]),
            ("day", date, None),
            ("all", None, None),
        ):
            vehicle_counts[key] += 1
            box_counts[key] += track["points"]
    for *key, box_count, estimate in map(dict.values, run("approx_daily_vehicles")):
        exact = vehicle_counts.pop(tuple(key))
        assert box_count == box_counts[tuple(key)]
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)
    assert not vehicle_counts


def assert_near_rank(
    estimate: float, sorted_values: list[float], quantile: float, rank_tolerance: float
) -> None:
    rank = math.floor(len(sorted_values) * quantile)
    candidates = sorted_values[
        max(rank - int(rank_tolerance), 0) : rank + int(rank_tolerance) + 1
    ]
    assert any(math.isclose(estimate, value) for value in candidates)


def test_approx_send_percentiles_within_tolerance(run, data_dir):
    sends = [
        row
        for row in read_rows(data_dir, "send_log")
        if row["send_seconds"] is not None
    ]
    sends_by_camera = group_rows(
        [row for row in sends if math.isfinite(row["send_seconds"])],
        lambda row: row["camera_id"],
    )
    for row in run("approx_send_percentiles"):
        durations = sorted(
            send["send_seconds"] for send in sends_by_camera.pop(row["camera_id"])
        )
        assert row["total_frames"] == len(durations)
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_seconds"],
                durations,
                percentile / 100,
                0.002 * len(durations) + 2,
            )
    assert not sends_by_camera


def test_approx_speed_percentiles_within_tolerance(run, stated):
    class_by_track = {
        track_key(step): step["class_id"]
        for step in stated("track_steps")
        if step["place"] == 1
    }
    moving_tracks = [
        track for track in stated("track_speeds") if track["avg_speed"] > 0
    ]
    groups = group_rows(
        moving_tracks,
        lambda track: (track["camera_id"], class_by_track[track_key(track)]),
    )
    for row in run("approx_speed_percentiles"):
        speeds = sorted(
            track["avg_speed"]
            for track in groups.pop((row["camera_id"], row["class_id"]))
        )
        assert row["tracks"] == len(speeds)
        for percentile in (50, 85):
            assert_near_rank(
                row[f"p{percentile}_kmh"],
                speeds,
                percentile / 100,
                math.ceil(0.01 * len(speeds)) + 1,
            )
    assert not groups


def test_route_clusters_converge(run, stated):
    routes = {}
    for key, steps in group_rows(stated("track_steps"), track_key).items():
        first = min(steps, key=lambda step: step["place"])
        last = max(steps, key=lambda step: step["place"])
        if first["micros"] < last["micros"]:
            routes[key] = (first["u"], first["y2"], last["u"], last["y2"])
    plain.assert_clusters_converged(run("cluster_track_routes"), routes)
