"""Incrementally maintain daily vehicle totals from new and late-arriving boxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.detections import summarize_tracks, filter_valid_boxes
from kerbsight.operators.reports import DAY_KEY
from kerbsight.operators.sketches import vehicle_sketches
from kerbsight.sources.warehouse import Table, Warehouse

_MINUTE_KEY = ["camera_id", "batch_group"]

LOADED_BOXES = Table(
    "loaded_boxes",
    "box_id bigint, camera_id string, timestamp timestamp, batch_group bigint, class_id int, track_id int, "
    "x1 double, x2 double, y2 double, hour bigint, date date, batch string",
    partition_by=("date", "batch"),
    cluster_by=("date",),
    sort_by=("hour",),
)

# Each row stores up to 1,440 per-minute totals, so a late box requires recomputing one minute instead of the full day.
DAILY_TOTALS = Table(
    "daily_totals",
    "date date, camera_id string, detections bigint, total_vehicles_all_types bigint, avg_speed_day double, "
    "last_box_id bigint, "
    "minutes map<bigint, struct<boxes bigint, speed_sum double, track_ids array<int>, last_box_id bigint>>",
    key=("date", "camera_id"),
    partition_by=("date",),
    cluster_by=("date",),
)

VEHICLE_SKETCHES = Table(
    "vehicle_sketches",
    "date date, camera_id string, boxes bigint, sketch binary",
    key=("date", "camera_id"),
    partition_by=("date",),
    cluster_by=("date",),
)


def _aggregate_minute_totals(boxes: DataFrame) -> DataFrame:
    """Aggregate boxes into a map of per-minute totals for each date and camera."""
    totals_expr = """struct(sum(points) AS boxes, sum(points * avg_speed) AS speed_sum,
        sort_array(collect_list(track_id)) AS track_ids, max(last_box_id) AS last_box_id)"""
    return (
        summarize_tracks(boxes)
        .groupBy(times.utc_date("first_time").alias("date"), *_MINUTE_KEY)
        .agg(F.expr(f"{totals_expr} AS totals"))
        .groupBy(*DAY_KEY)
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(batch_group, totals)))) AS revised"
            )
        )
    )


def _merge_minute_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    merge_expr = (
        "map_zip_with(minutes, revised, (minute, old, new) -> coalesce(new, old))"
    )
    return (
        changes.join(stored, DAY_KEY, "full")
        .selectExpr(*DAY_KEY, f"coalesce({merge_expr}, revised, minutes) AS minutes")
        .selectExpr(
            "*",
            "aggregate(map_values(minutes).boxes, 0L, (sum, boxes) -> sum + boxes) AS detections",
        )
        .selectExpr(
            "*",
            "bigint(size(array_distinct(flatten(map_values(minutes).track_ids)))) AS total_vehicles_all_types",
            "aggregate(map_values(minutes).speed_sum, 0D, (sum, speed) -> sum + speed) / detections AS avg_speed_day",
            "array_max(map_values(minutes).last_box_id) AS last_box_id",
        )
    )


def apply_increment(detector_boxes: DataFrame, output: Warehouse) -> None:
    """Load an increment and update the affected rows of :data:`DAILY_TOTALS`.

    Affected camera-minutes are recomputed from all their loaded boxes after deduplication, so each ``box_id`` counts
    once. The operation is therefore idempotent, and an interrupted run is resumed by reapplying the increment.
    """
    batch_id = detector_boxes.selectExpr(
        "concat_ws('_', count(*), hex(bit_xor(xxhash64(box_id))))"
    ).first()[0]
    boxes = filter_valid_boxes(detector_boxes).withColumns(
        times.date_and_hour_columns("timestamp")
    )
    output.append(LOADED_BOXES, boxes, batch_id)
    batch_boxes = output.read_batch(LOADED_BOXES, batch_id)
    affected_hours = batch_boxes.agg(F.collect_set("hour")).first()[0]
    candidate_boxes = (
        output.read_near(LOADED_BOXES, batch_boxes)
        .filter(F.col("hour").isin(affected_hours))
        .drop("batch")
    )
    affected_boxes = candidate_boxes.join(
        batch_boxes.select(*_MINUTE_KEY).distinct(), _MINUTE_KEY, "left_semi"
    ).distinct()
    output.merge(
        DAILY_TOTALS, _aggregate_minute_totals(affected_boxes), _merge_minute_totals
    )


def load_in_increments(
    detector_boxes: DataFrame, increments: int, output: Warehouse
) -> DataFrame:
    """Load a backlog in equal-width ``box_id`` ranges and return the daily totals."""
    min_id, max_id = detector_boxes.agg(F.min("box_id"), F.max("box_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // increments + 1
        for lower_bound in range(min_id, max_id + 1, range_size):
            upper_bound = min(lower_bound + range_size - 1, max_id)
            apply_increment(
                detector_boxes.filter(
                    F.col("box_id").between(lower_bound, upper_bound)
                ),
                output,
            )
    return output.read(DAILY_TOTALS).drop("minutes")


def store_vehicle_sketches(detector_boxes: DataFrame, output: Warehouse) -> DataFrame:
    """Upsert a sketch for each camera-day in the input into :data:`VEHICLE_SKETCHES` and return the full table."""
    output.upsert(
        VEHICLE_SKETCHES, vehicle_sketches(filter_valid_boxes(detector_boxes))
    )
    return output.read(VEHICLE_SKETCHES)
