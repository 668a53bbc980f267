"""Build the detection table by enriching boxes with ground position, road overlap and track speed.

A *boxes* DataFrame has ``camera_id``, ``timestamp``, ``batch_group`` (the tracking minute), ``class_id``, ``track_id``
and double-typed corners in full-frame pixels. Track ids reset every minute, so a track never spans more than one
camera-minute and even a high-volume camera's work can be partitioned by minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup
from kerbsight.functions import times
from kerbsight.functions.boxes import CORNERS, box_corners, project_to_ground
from kerbsight.functions.numbers import is_finite_array
from kerbsight.operators.geometry import RoadLookup, with_road_overlap
from kerbsight.operators.groups import GroupedWindow, is_skewed
from kerbsight.session import run_concurrently
from kerbsight.settings import SHARED_HOMOGRAPHY, UNTRACKED_ID

FRAME_KEY = ["camera_id", "timestamp"]
TRACK_KEY = ["camera_id", "batch_group", "track_id"]
BOX_ORDER = ("timestamp", "box_id")
IS_TRACKED = f"track_id != {UNTRACKED_ID}"

# The track key with its numeric columns first, which Spark sorts fastest.
_TRACK_SORT_KEY = ("batch_group", "track_id", "camera_id")

# Speeds at or above this threshold are treated as tracking errors.
MAX_SPEED_KMH = 150.0


def filter_valid_boxes(detector_boxes: DataFrame) -> DataFrame:
    """Keep the ``detector_boxes`` rows with a camera, a timestamp and finite corners, converted to the boxes schema."""
    has_finite_corners = " AND ".join(
        f"abs({corner}) < float('inf')" for corner in CORNERS
    )
    return (
        detector_boxes.filter(
            f"camera_id IS NOT NULL AND frame_time IS NOT NULL AND {has_finite_corners}"
        )
        .selectExpr(
            "box_id",
            "camera_id",
            "frame_time AS timestamp",
            "class_id",
            "track_id",
            *[f"double({corner}) AS {corner}" for corner in CORNERS],
        )
        .withColumn("batch_group", times.tracking_minute("timestamp"))
    )


def box_bottom_centre() -> tuple[Column, Column]:
    """Return the midpoint of a box's bottom edge, which is its ground contact point in pixels."""
    return F.expr("(x1 + x2) / 2"), F.col("y2")


def group_by_track(boxes: DataFrame) -> GroupedWindow:
    """Return a skew-aware window partitioned by track and ordered by time."""
    return GroupedWindow(_TRACK_SORT_KEY, BOX_ORDER, is_skewed(boxes, *TRACK_KEY))


def with_ground_point(
    boxes: DataFrame, homography: Sequence[float] = SHARED_HOMOGRAPHY
) -> DataFrame:
    """Add ``world_x`` and ``world_y``, each box's bottom centre projected onto the ground plane, in metres."""
    x, y = project_to_ground(*box_bottom_centre(), homography)
    return boxes.withColumns({"world_x": x, "world_y": y})


def with_calibrated_point(boxes: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``calibrated_x`` and ``calibrated_y`` using the camera's homography (``own_matrix``) or the shared default."""
    calibrations = lookup(
        cameras.filter(is_finite_array(F.col("homography"), 9)).select(
            "camera_id", "homography"
        )
    )
    homography = [
        F.expr(f"coalesce(homography[{index}], {default}D)")
        for index, default in enumerate(SHARED_HOMOGRAPHY)
    ]
    x, y = project_to_ground(*box_bottom_centre(), homography)
    return (
        boxes.join(calibrations, "camera_id", "left")
        .withColumns(
            {
                "calibrated_x": x,
                "calibrated_y": y,
                "own_matrix": F.isnotnull("homography"),
            }
        )
        .drop("homography")
    )


def _with_segment_speed(boxes: DataFrame, track_window: GroupedWindow) -> DataFrame:
    """Add ``segment_kmh``, the speed since the ``previous`` point; null if untracked, stationary or implausible."""
    points = boxes if "world_x" in boxes.columns else with_ground_point(boxes)
    distance_m = F.expr(
        "sqrt(pow(world_x - previous.world_x, 2) + pow(world_y - previous.world_y, 2))"
    )
    is_valid_speed = f"{IS_TRACKED} AND _kmh > 0 AND _kmh < {MAX_SPEED_KMH}D"
    return (
        track_window.with_previous(points, "timestamp", "world_x", "world_y")
        .withColumn(
            "_kmh",
            F.try_divide(
                distance_m * 3.6,
                times.seconds_between("previous.timestamp", "timestamp"),
            ),
        )
        .selectExpr(
            "* EXCEPT (_kmh)", f"if({is_valid_speed}, _kmh, NULL) AS segment_kmh"
        )
    )


def summarize_tracks(boxes: DataFrame) -> DataFrame:
    """Return each track's point count, time range and mean speed. A camera-minute's untracked boxes form one track.

    The speed is the unweighted mean of the plausible, non-zero segment speeds, or 0 if there are none. Inputs without
    ``world_x`` and ``world_y`` are projected with the shared homography. A track takes the class of its first box.
    """
    return (
        _with_segment_speed(boxes, group_by_track(boxes))
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("points"),
            F.count("segment_kmh").alias("segments"),
            F.expr("coalesce(avg(segment_kmh), 0D) AS avg_speed"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.expr("max(if(previous IS NULL, class_id, NULL)) AS class_id"),
            F.max("box_id").alias("last_box_id"),
        )
    )


def track_speeds(boxes: DataFrame) -> DataFrame:
    """Apply :func:`summarize_tracks` to tracked boxes only."""
    return summarize_tracks(boxes.filter(IS_TRACKED))


def with_track_speed(
    boxes: DataFrame, track_window: GroupedWindow | None = None
) -> DataFrame:
    """Add the ground point and ``avg_speed``, the mean speed of the box's track; 0 for untracked boxes."""
    track_window = track_window or group_by_track(boxes)
    averaged = track_window.with_overall(
        _with_segment_speed(boxes, track_window), "_mean", F.avg("segment_kmh")
    )
    return averaged.selectExpr(
        "* EXCEPT (previous, segment_kmh, _mean)", "coalesce(_mean, 0D) AS avg_speed"
    )


def labels_to_boxes(objects: Column | str) -> Column:
    """Convert a frame's labels to untracked full-frame boxes; null unless all have a class and four finite numbers."""

    def to_box(label: Column, index: Column) -> Column:
        return F.struct(
            index.alias("object_idx"),
            F.lit("label").alias("source"),
            label["class_id"].alias("class_id"),
            F.lit(UNTRACKED_ID).alias("track_id"),
            box_corners(label["bbox"]).alias("corners"),
        )

    all_valid = F.forall(
        objects,
        lambda label: label["class_id"].isNotNull() & is_finite_array(label["bbox"], 4),
    )
    return F.when(all_valid, F.transform(objects, to_box))


def _explode_detections_or_labels(
    frames: DataFrame, detections: Column, keys: Sequence[str]
) -> DataFrame:
    """Explode ``detections`` into one row per box, falling back to the frame's labels where it is null."""
    return frames.select(
        *keys, *FRAME_KEY, F.inline(F.coalesce(detections, labels_to_boxes("objects")))
    ).select(
        *keys, "object_idx", *FRAME_KEY, "source", "class_id", "track_id", "corners.*"
    )


def has_skewed_minute(frames: DataFrame, boxes: DataFrame | None = None) -> bool:
    """Return whether any camera-minute has too many timestamped frames or detector boxes for one task."""
    checks = [
        lambda: is_skewed(frames, "camera_id", times.tracking_minute("event_time")),
        lambda: boxes is not None and is_skewed(boxes, "camera_id", "batch_group"),
    ]
    return any(run_concurrently(frames.sparkSession, *checks))


def resolve_frame_boxes(
    frames: DataFrame, boxes: DataFrame, keys: Sequence[str], skewed: bool
) -> DataFrame:
    """Join frames to external detector boxes on camera and time, falling back to labels for unmatched frames.

    ``frames`` must have the ``keys`` columns, ``camera_id``, ``event_time`` and ``objects``. ``skewed`` is the result of
    :func:`has_skewed_minute`.
    """
    frames = frames.withColumnRenamed("event_time", "timestamp")
    join_keys = ["timestamp", "camera_id"]
    numbered = GroupedWindow(join_keys, ["box_id"], skewed).with_count(
        boxes, "number", F.lit(True)
    )
    box_sql = """struct(
        int(number - 1) AS object_idx, 'detector' AS source, class_id, track_id, struct(x1, y1, x2, y2) AS corners)"""
    detections = numbered.selectExpr(*join_keys, f"{box_sql} AS box")
    if skewed:
        # Adaptive query execution can split a skewed key on both sides of an inner join, but not of an outer join.
        unmatched = frames.join(
            boxes.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        joined = frames.join(detections, join_keys).unionByName(
            unmatched, allowMissingColumns=True
        )
    else:
        joined = frames.join(detections, join_keys, "left")
    return _explode_detections_or_labels(
        joined, F.expr("if(box IS NULL, NULL, array(box))"), keys
    )


def resolve_detected_boxes(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`resolve_frame_boxes`, plus ``confidence``, for frames with untracked detections in ``boxes``."""
    detections_sql = f"""if(size(boxes) = 0, NULL, transform(boxes, (box, i) -> struct(
        i AS object_idx, 'detector' AS source, box.class_id, {UNTRACKED_ID} AS track_id,
        struct(box.x1, box.y1, box.x2, box.y2) AS corners)))"""
    frames = frames.withColumnRenamed("event_time", "timestamp").withColumn(
        "confidence", F.col("boxes.confidence")
    )
    boxes = _explode_detections_or_labels(
        frames, F.expr(detections_sql), [*keys, "confidence"]
    )
    return boxes.withColumn("confidence", F.get("confidence", "object_idx"))


def build_detection_table(
    boxes: DataFrame, roads: RoadLookup, keys: Sequence[str], skewed: bool
) -> DataFrame:
    """Enrich the output of :func:`resolve_frame_boxes` with each box's ground point, road overlap and track speed."""
    boxes_with_minute = boxes.withColumn(
        "batch_group", times.tracking_minute("timestamp")
    )
    track_window = GroupedWindow(
        _TRACK_SORT_KEY, ["timestamp", *keys, "object_idx"], skewed
    )
    return with_road_overlap(with_track_speed(boxes_with_minute, track_window), roads)
