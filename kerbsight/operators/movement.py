"""Line-crossing counts and stop detection for tracked vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.functions.boxes import CORNERS
from kerbsight.operators.detections import (
    BOX_ORDER,
    IS_TRACKED,
    TRACK_KEY,
    box_bottom_centre,
    group_by_track,
)
from kerbsight.operators.geometry import RoadLookup, with_road_overlap
from kerbsight.settings import FRAME_HEIGHT


def count_line_crossings(
    boxes: DataFrame, line_y: float = FRAME_HEIGHT / 2
) -> DataFrame:
    """Count vehicles whose box's bottom edge crosses pixel row ``line_y``, per camera, hour, class and direction.

    Only the first crossing of each track is counted.
    """
    tracked_boxes = boxes.filter(IS_TRACKED).withColumn("below", F.col("y2") >= line_y)
    return (
        group_by_track(tracked_boxes)
        .with_previous(tracked_boxes, "timestamp", "below")
        .filter("previous.below != below AND previous.timestamp < timestamp")
        .groupBy(*TRACK_KEY)
        .agg(F.min(F.struct(*BOX_ORDER, "class_id", "below")).alias("crossing"))
        .select("camera_id", "crossing.*")
        .groupBy(
            "camera_id",
            times.period_start("timestamp", times.HOUR).alias("hour_start"),
            "class_id",
            F.expr("if(below, 'down', 'up') AS direction"),
        )
        .agg(F.count("*").alias("vehicles"))
    )


def detect_stops(
    boxes: DataFrame,
    roads: RoadLookup,
    min_seconds: float = 10.0,
    max_move_px: float = 2.0,
) -> DataFrame:
    """Find the intervals in which a tracked vehicle is stationary, and flag whether it stopped on the road.

    A stop lasts at least ``min_seconds``, during which the bottom centre moves less than ``max_move_px`` between
    consecutive boxes.
    """
    tracked_boxes = boxes.filter(IS_TRACKED).withColumns(
        dict(zip("uv", box_bottom_centre()))
    )
    track_window = group_by_track(tracked_boxes)
    displacement = F.expr("sqrt(pow(u - previous.u, 2) + pow(v - previous.v, 2))")
    flagged = track_window.with_previous(tracked_boxes, "u", "v").withColumn(
        "opens", ~(displacement < max_move_px).eqNullSafe(True)
    )
    stops = (
        track_window.with_count(flagged, "spell", F.col("opens"))
        .groupBy(*TRACK_KEY, "spell")
        .agg(
            *[
                F.expr(f"max(if(opens, {name}, NULL)) AS {name}")
                for name in ("box_id", "class_id", *CORNERS)
            ],
            F.min("timestamp").alias("started_at"),
            times.seconds_between(F.min("timestamp"), F.max("timestamp")).alias(
                "seconds"
            ),
            F.count("*").alias("boxes"),
        )
        .filter(F.col("seconds") >= min_seconds)
    )
    return with_road_overlap(stops, roads).selectExpr(
        "box_id AS first_box_id",
        "camera_id",
        "track_id",
        "class_id",
        "started_at",
        "seconds",
        "boxes",
        "overlap_area > bbox_area / 2 AS on_road",
    )
