"""Tests for tracking, traffic reports and the jobs that write them, using hand-computed cases."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from kerbsight.jobs import metrics, totals
from kerbsight.operators import detections, heatmaps, movement, reports, tracking
from kerbsight.operators.geometry import build_road_lookup
from kerbsight.sources.tables import read_table
from tests import building as make
from tests.building import at, box, table
from tests.comparing import (
    assert_matches_reference_sql,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def left_half(spark) -> tuple:
    """Return the cameras and road geometry DataFrames for one camera whose road covers the left half of the frame."""
    cameras_df = table(
        spark, "cameras", [{"camera_id": "cam_01", "geometry_file": "left"}]
    )
    return cameras_df, table(
        spark,
        "road_geometry",
        [make.geometry_file("left", make.rectangle(0, 0, 640, 720))],
    )


def create_boxes_df(spark, rows: list[dict]):
    return detections.filter_valid_boxes(table(spark, "detector_boxes", rows))


def create_detections_df(spark, *rows: tuple):
    """Create a detections DataFrame from (camera, seconds, track, class, speed, road occupancy percent) tuples."""
    columns = [
        "camera_id",
        "timestamp",
        "batch_group",
        "track_id",
        "class_id",
        "avg_speed",
        "overlap_area",
        "road_area",
    ]
    return spark.createDataFrame(
        [(camera, at(s), int(s // 60), *rest, 100.0) for camera, s, *rest in rows],
        columns,
    )


def box_at_ground_point(x: float, y: float) -> tuple:
    """Return the pixel corners of a box whose bottom centre projects to the ground point (x, y), in metres."""
    v = (y + 22) / (0.04 + 0.012 * y)
    u = (7 - x * (1 - 0.012 * v)) / 0.028
    return u - 10, v - 10, u + 10, v


def test_track_speed_excludes_stationary_and_outlier_segments(spark):
    path = [(0, 0), (3, 4), (3, 4), (103, 4)]
    rows = [
        box(second, second, 1, box_at_ground_point(*point))
        for second, point in enumerate(path)
    ]
    [track] = collect_dicts(detections.track_speeds(create_boxes_df(spark, rows)))
    assert (track["points"], track["segments"], track["avg_speed"]) == (
        4,
        1,
        pytest.approx(18, abs=1e-4),
    )


def test_window_stats_report_weighted_and_unweighted_speeds(spark):
    detections_df = create_detections_df(
        spark, ("cam_01", 10, 1, 1, 40.0, 25.0), ("cam_01", 10, 2, 2, 20.0, 50.0)
    )
    stats_df = reports.window_traffic_stats(
        reports.window_class_stats(detections_df),
        reports.frame_occupancy(detections_df),
    )
    speed_cols = [
        f"{stat}_speed_{class_name}_kmh"
        for stat in ("avg", "mean")
        for class_name in ("car", "bus", "truck")
    ]
    assert collect_sorted_tuples(
        stats_df, "window_start", *speed_cols, "avg_density_pct"
    ) == [(make.naive_timestamp(start), 20, 10, 0, 40, 20, 0, 75) for start in (-30, 0)]


def test_daily_summary_handles_reused_track_ids_and_no_congestion(spark):
    congested_rows = [
        ("jammed", s, track, 1, 0.0, 51.0)
        for s, track in [(0.1, 1), (0.6, -1), (1.1, -1), (34200.1, 1)]
    ]
    detections_df = create_detections_df(
        spark, *congested_rows, ("half full", 0, -1, 1, 0.0, 50.0)
    )
    assert collect_sorted_tuples(
        reports.daily_summary(
            reports.extract_tracks(detections_df),
            reports.frame_occupancy(detections_df),
        ).drop("date")
    ) == [
        ("half full", 1, 0, 0, None, None, None, None, 1),
        ("jammed", 2, 2, 0, 17.5, 4 / 3600, 8, 3, 4),
    ]


def test_downsampling_applies_only_above_3000_positions(spark):
    rows = [
        box(n, n % 500, -1, (0, 0, 9, 9), camera_id="busy" if n < 3001 else "calm")
        for n in range(6001)
    ]
    counts_df = (
        heatmaps.downsample_positions(create_boxes_df(spark, rows))
        .groupBy("camera_id")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [("busy", 1501), ("calm", 3000)]


def test_single_point_falls_in_central_heatmap_cell(spark):
    points_df = detections.with_ground_point(
        create_boxes_df(spark, [box(1, 0, 1, (40, 0, 60, 270))])
    )
    [cell] = collect_sorted_tuples(
        heatmaps.position_heatmap(points_df).drop("date", "camera_id")
    )
    assert cell == pytest.approx((25, 25, 1, -2.49, 5.01))


def test_hotspots_do_not_depend_on_tile_size(spark, sample_dir):
    boxes_df = detections.filter_valid_boxes(
        read_table(spark, sample_dir, "detector_boxes")
    )
    assert_matches_reference_sql(
        heatmaps.find_hotspots(boxes_df, tile_bits=1), "traffic_hotspots", sample_dir
    )


def test_stitch_tracks_links_vehicle_across_track_ids_and_minutes(spark):
    parked_boxes = [box(100 - n, 2 * n, n + 1, (0, 0, 50, 50)) for n in range(40)]
    other_camera_box = box(200, 2, 77, (5, 0, 55, 50), camera_id="cam_02")
    later_box = box(201, 80.1, 78, (0, 0, 50, 50))
    stitched_df = tracking.stitch_tracks(
        create_boxes_df(spark, [*parked_boxes, other_camera_box, later_box])
    )
    expected = [(n + 1, 100, n + 1, 40) for n in range(40)] + [
        (77, 200, 1, 1),
        (78, 201, 1, 1),
    ]
    assert (
        collect_sorted_tuples(
            stitched_df, "track_id", "vehicle_id", "chain_position", "chain_tracks"
        )
        == expected
    )


def test_detects_multiple_stops_per_track(spark, left_half):
    left_by_second = {0: 100, 5: 101.5, 10: 103, 11: 105, 20: 105, 21: 630, 40: 630}
    rows = [
        box(second, second, 1, (left, 0, left + 40, 40))
        for second, left in left_by_second.items()
    ]
    stops_df = movement.detect_stops(
        create_boxes_df(spark, rows), build_road_lookup(*left_half)
    )
    assert collect_sorted_tuples(
        stops_df, "first_box_id", "seconds", "boxes", "on_road"
    ) == [(0, 10, 3, True), (21, 19, 2, False)]


def test_build_detections_records_reasons_for_skipped_frames(spark, left_half, output):
    labels = [make.car(0.5)]
    frames = [
        make.frame(1, 0, None),
        make.frame(2, 1, labels),
        make.frame(3, 2, [*labels, None]),
        make.frame(4, 3, []),
        make.frame(5, 0, labels, camera=None),
        make.frame(6, 0, labels, time_text="soon"),
    ]
    boxes_df = table(spark, "detector_boxes", [box(1, 0, 4, (600, 0, 700, 10))])
    detections_df = metrics.build_detections(
        table(spark, "frames", frames), boxes_df, *left_half, output
    )
    assert collect_sorted_tuples(
        detections_df, "frame_id", "track_id", "overlap_area"
    ) == [(1, 4, 400), (2, -1, 7200)]
    skip_reasons = dict(collect_sorted_tuples(output.read(metrics.SKIPPED_FRAMES)))
    assert skip_reasons == {
        3: "bad_labels",
        4: "no_boxes",
        5: "no_camera",
        6: "bad_time",
    }


def test_overlapping_and_repeated_increments_are_not_double_counted(
    spark, awkward_dir, output
):
    boxes_df = read_table(spark, awkward_dir, "detector_boxes")
    for predicate in (
        "box_id % 2 = 0",
        "box_id < 2000",
        "box_id < 2000",
        "box_id >= 1000",
    ):
        totals.apply_increment(boxes_df.filter(predicate), output)
    assert_matches_reference_sql(
        output.read(totals.DAILY_TOTALS).drop("minutes"),
        "upsert_daily_totals",
        awkward_dir,
    )


def test_increment_does_not_rewrite_other_date_partitions(spark, output):
    def list_first_day_files() -> list[Path]:
        return sorted(
            Path(
                str(output.root), totals.DAILY_TOTALS.name, "date=2025-03-03"
            ).iterdir()
        )

    totals.apply_increment(
        table(spark, "detector_boxes", [box(1, 0, 1, (0, 0, 9, 9))]), output
    )
    files_before = list_first_day_files()
    totals.apply_increment(
        table(spark, "detector_boxes", [box(2, 86_400, 1, (0, 0, 9, 9))]), output
    )
    assert list_first_day_files() == files_before
    assert output.read(totals.DAILY_TOTALS).agg(F.max("date")).first()[0] == date(
        2025, 3, 4
    )
