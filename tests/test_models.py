"""Test the trained models on held-out data."""

import json
import math
import random
import statistics
from operator import itemgetter

import pytest
from kerbsight.models import forecast, routes, vehicle_classes
from kerbsight.operators.detections import filter_valid_boxes
from kerbsight.plans.catalog import QUERIES
from tests import brute_force as plain
from tests import building as make
from tests.building import read_rows, table
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)

record_key = itemgetter("camera_id", "image_id")
get_corners = itemgetter("x1", "y1", "x2", "y2")


def test_classifier_scores_exact_holdout_set_accurately(spark, sample_dir):
    holdout_keys = set()
    for records in plain.group_rows(
        read_rows(sample_dir, "frame_archive"), itemgetter("camera_id")
    ).values():
        first = sorted(records, key=record_key)[: min(100, math.ceil(len(records) / 5))]
        holdout_keys |= {
            record_key(record)
            for record in first
            if plain.decode(record["image"]) is not None
        }
    labels = [
        tuple(row.values())[:4]
        for row in collect_dicts(run_reference_sql("archive_objects", sample_dir))
    ]

    first, second = (
        collect_sorted_tuples(QUERIES["learn_vehicle_classes"](spark, sample_dir))
        for _ in range(2)
    )
    assert first == second
    assert [row[:4] for row in first] == sorted(
        row for row in labels if row[:2] in holdout_keys and 0 <= row[3] <= 3
    )
    assert (
        statistics.mean(label == predicted for *_, label, predicted, _ in first) >= 0.9
    )
    assert all(0.25 <= score <= 1 for *_, score in first)


@pytest.mark.parametrize(
    ("training_records", "answer"), [(0, (None, None)), (1, (2, 1.0))]
)
def test_classifier_handles_zero_or_one_training_example(
    spark, training_records, answer
):
    record = {
        "camera_id": "cam_01",
        "image_id": "a",
        "image": make.png(make.draw_scene()),
        "boxes": [[2, 9e99, -4, 0, -1]],
    }
    examples_df = vehicle_classes.build_box_examples(
        table(spark, "frame_archive", [record])
    )
    model = vehicle_classes.fit_class_model(examples_df.limit(training_records))
    assert collect_sorted_tuples(
        vehicle_classes.with_predicted_class(examples_df, model),
        "predicted_class",
        "score",
    ) == [answer]


def test_forecast_beats_mean_baseline_on_holdout_dates(spark, sample_dir):
    def camera_hour_key(box: dict) -> tuple:
        return box["camera_id"], box["frame_time"].replace(
            minute=0, second=0, microsecond=0
        )

    hourly_boxes = plain.group_rows(
        collect_dicts(run_reference_sql("placed_boxes", sample_dir)), camera_hour_key
    )
    examples = [
        (*key, len(boxes) / len({box["micros"] for box in boxes}))
        for key, boxes in hourly_boxes.items()
    ]
    dates = sorted({hour.date() for _, hour in hourly_boxes})
    holdout_dates = dates[-math.ceil(len(dates) / 4) :]
    baseline = statistics.mean(
        value for _, hour, value in examples if hour.date() not in holdout_dates
    )

    rows = collect_sorted_tuples(QUERIES["forecast_hourly_traffic"](spark, sample_dir))
    assert [row[:3] for row in rows] == sorted(
        example for example in examples if example[1].date() in holdout_dates
    )
    median_error = statistics.median(
        abs(value - predicted) for *_, value, predicted in rows
    )
    assert median_error <= 0.7 * statistics.median(
        abs(value - baseline) for *_, value, _ in rows
    )


def test_forecast_handles_unseen_camera_and_empty_history(spark):
    examples_df = spark.createDataFrame(
        [("old", make.at(0), 4.0)], ["camera_id", "hour_start", "vehicles_per_frame"]
    )
    targets_df = spark.createDataFrame(
        [("new", make.at(7200))], ["camera_id", "hour_start"]
    )
    assert collect_sorted_tuples(
        forecast.forecast(examples_df, targets_df), "predicted"
    ) == [(4.0,)]
    assert collect_sorted_tuples(
        forecast.forecast(*forecast.split_by_date(examples_df)), "predicted"
    ) == [(None,)]


def test_route_clusters_converge_regardless_of_partitioning(spark):
    rng = random.Random(3)
    lanes = [
        (100, 100, 100, 600),
        (500, 600, 500, 100),
        (900, 100, 900, 600),
        (100, 300, 1200, 300),
    ]
    paths = {
        ("cam_01", n): tuple(v + rng.randrange(-90, 90) for v in rng.choice(lanes))
        for n in range(600)
    }
    paths |= {("cam_02", n): lanes[n % 2] for n in range(600, 610)}
    rows = [
        make.box(
            2 * track + endpoint_idx,
            endpoint_idx,
            track,
            (x - 5, 0, x + 5, y),
            camera_id=camera,
        )
        for (camera, track), path in paths.items()
        for endpoint_idx, (x, y) in enumerate([path[:2], path[2:]])
    ]
    boxes_df = filter_valid_boxes(table(spark, "detector_boxes", rows))
    first, second = (
        collect_dicts(routes.cluster_routes(df))
        for df in (boxes_df, boxes_df.repartition(3))
    )
    batch_group = first[0]["batch_group"]
    plain.assert_clusters_converged(
        first,
        {(camera, batch_group, track): path for (camera, track), path in paths.items()},
    )
    assert_same_rows(first, second)


def test_route_clusters_fully_converge_without_distinct_lanes(spark):
    rng = random.Random(4)
    paths = {
        track: (rng.randrange(1280), 100, rng.randrange(1280), 600)
        for track in range(150)
    }
    rows = [
        make.box(2 * track + endpoint_idx, endpoint_idx, track, (x, 0, x, y))
        for track, path in paths.items()
        for endpoint_idx, (x, y) in enumerate([path[:2], path[2:]])
    ]
    boxes_df = filter_valid_boxes(table(spark, "detector_boxes", rows))
    actual = collect_dicts(routes.cluster_routes(boxes_df, tolerance=0))
    plain.assert_clusters_converged(
        actual,
        {("cam_01", actual[0]["batch_group"], n): path for n, path in paths.items()},
    )


def mean_average_precision(
    boxes: list[dict], image_sizes: dict[tuple, tuple], data_dir: str
) -> float:
    """Compute mAP at IoU 0.5 over the four classes, against the labels of the archive records in `image_sizes`."""
    labels = collect_dicts(run_reference_sql("archive_objects", data_dir))
    precisions = []
    for class_id in range(4):
        ground_truth = [
            label
            for label in labels
            if label["class_id"] == class_id and record_key(label) in image_sizes
        ]
        detections = sorted(
            (box for box in boxes if box["class_id"] == class_id),
            key=lambda box: -box["confidence"],
        )
        labels_by_record = plain.group_rows(ground_truth, record_key)
        for key, record_boxes in plain.group_rows(detections, record_key).items():
            corners = [
                plain.centre_to_corners(*map(label.get, "xywh"), *image_sizes[key])
                for label in labels_by_record[key]
            ]
            for box, is_match in zip(
                record_boxes,
                plain.match_detections(
                    corners, list(map(get_corners, record_boxes)), 0.5
                ),
            ):
                box["hit"] = is_match
        precisions.append(
            plain.average_precision(
                [box["hit"] for box in detections], len(ground_truth)
            )
        )
    return statistics.mean(precisions)


def create_labelled_records(spark, count: int):
    """Create frame log records whose images contain a red bus and a blue truck with exact labels."""
    records = []
    for i in range(count):
        image = make.png(
            make.draw_scene((make.RED, i, 0, i + 8, 9), (make.BLUE, 16, 9, 32, 18))
        )
        objects = [
            make.item(2, (i + 4) / 32, 0.25, 0.25, 0.5),
            make.item(3, 0.75, 0.75, 0.5, 0.5),
        ]
        records.append(
            make.record(i, make.message(i, objects, image), appended_at=make.at(i))
        )
    return table(spark, "frame_log", records)
