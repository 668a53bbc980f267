"""Per-frame analysis: vehicle counts, road density, congestion status and speeds.

Frames have ``camera_id``, ``time_text`` and ``objects``. Landed frames also have a unique ``frame_id`` and an
``image_id``. ``road_pixels`` is the lookup table built by :func:`kerbsight.operators.geometry.build_road_pixel_lookup`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import with_columns_evaluated_once
from kerbsight.functions import boxes, times, traffic
from kerbsight.functions.numbers import round_metric
from kerbsight.operators.geometry import DEFAULT_ROAD_PIXELS
from kerbsight.operators.groups import GroupedWindow, is_skewed
from kerbsight.operators.ordered import with_balanced_chunk, with_preceding_aggregates
from kerbsight.settings import DEFAULT_RULES, MONITOR_CLASSES, MonitorRules

COUNT_COLUMNS = [f"count_{name}" for name in MONITOR_CLASSES]
SPEED_COLUMNS = [f"speed_{name}" for name in MONITOR_CLASSES]

# A frame can serve as its camera's previous frame if it has valid objects and a parseable timestamp.
IS_USABLE = "validity = 'OK' AND event_time IS NOT NULL"

_FRAME_ORDER = ("event_time", "image_id", "frame_id")
_PIXEL_FIELDS = ("cx", "cy", "width_px", "height_px")

# Maximum time span of one camera's frames that is sorted as a single window partition.
SLICE_SECONDS = 600


def with_event_time(frames: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``time_text`` cannot be parsed."""
    return with_columns_evaluated_once(
        frames, event_time=times.event_time(F.col("time_text"))
    )


def timed_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that have a camera ID and a parseable timestamp, with ``event_time`` added."""
    return with_event_time(frames.filter("camera_id IS NOT NULL")).filter(
        "event_time IS NOT NULL"
    )


def has_skewed_slice(frames: DataFrame) -> bool:
    """Return whether any camera has more landed frames in one time slice than a single task should sort."""
    time_slice = times.period(times.event_time(F.col("time_text")), SLICE_SECONDS)
    return is_skewed(frames, "camera_id", F.coalesce(time_slice, "frame_id"))


def with_validity(frames: DataFrame) -> DataFrame:
    """Add ``validity``: ``OK``, ``EMPTY`` or ``ERROR``."""
    return with_columns_evaluated_once(frames, validity=boxes.validity("objects"))


def build_validity_report(frames: DataFrame) -> DataFrame:
    """Return each frame's validity with either its box count or the index of its first malformed object."""
    is_error = F.col("validity") == "ERROR"
    box_count = F.coalesce(F.array_size(F.filter("objects", boxes.has_box)), F.lit(0))
    first_malformed_idx = (
        F.array_position(F.transform("objects", boxes.is_malformed), True) - 1
    )
    return with_validity(frames).select(
        "frame_id",
        "validity",
        F.when(~is_error, box_count).alias("box_count"),
        F.when(is_error, first_malformed_idx.cast("int")).alias("first_bad_idx"),
    )


def with_pixel_boxes(
    frames: DataFrame, fields: tuple[str, ...] = _PIXEL_FIELDS
) -> DataFrame:
    """Add ``validity`` and, for ``OK`` frames, ``pixel_boxes``: each box's index, class and leading pixel ``fields``."""

    def to_pixel_box(obj: Column, object_idx: Column) -> Column:
        bbox = obj["bbox"]
        values = [
            boxes.bbox_value_to_pixels(bbox, index).alias(name)
            for index, name in enumerate(fields)
        ]
        box = F.struct(
            object_idx.alias("object_idx"), obj["class_id"].alias("class_id"), *values
        )
        return F.when(boxes.has_box(obj), box)

    pixel_boxes = F.array_compact(F.transform("objects", to_pixel_box))
    return with_validity(frames).withColumn(
        "pixel_boxes", F.when(F.col("validity") == "OK", pixel_boxes)
    )


def pixel_objects(frames: DataFrame) -> DataFrame:
    """Explode ``OK`` frames to one row per box, with the frame's columns and the box in whole pixels, as doubles."""
    frames_with_boxes = with_pixel_boxes(frames)
    return (
        frames_with_boxes.select(*frames.columns, F.inline_outer("pixel_boxes"))
        .filter("object_idx IS NOT NULL")
        .drop("objects")
    )


def with_density(
    frames: DataFrame, road_pixels: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``validity``, ``road_px``, the unrounded ``density``, status, alert and the four class counts.

    Density is the total box area divided by the road area in pixels, so it can exceed 1. Supports streaming input.
    """
    is_well_formed = F.col("validity") != "ERROR"
    road_px = F.coalesce("road_px", F.lit(DEFAULT_ROAD_PIXELS))
    frames_with_density = (
        with_validity(frames)
        .join(road_pixels, "camera_id", "left")
        .withColumns(
            {
                "road_px": road_px,
                "density": F.when(
                    is_well_formed, traffic.total_box_area("objects") / road_px
                ).otherwise(0.0),
                "_classes": F.when(
                    is_well_formed, traffic.class_ids_with_boxes("objects")
                ),
            }
        )
    )
    status = F.when(
        is_well_formed, traffic.congestion_status(F.col("density"), rules)
    ).otherwise("ERROR")
    return (
        frames_with_density.withColumn("traffic_status", status)
        .withColumns(
            {"alert_message": traffic.alert_message(F.col("traffic_status"))}
            | {
                name: traffic.class_count("_classes", class_id)
                for class_id, name in enumerate(COUNT_COLUMNS)
            }
        )
        .drop("_classes")
    )


def compute_valid_frame_density(
    frames: DataFrame, road_pixels: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Compute density for the frames that have a camera ID, a parseable timestamp and no malformed objects."""
    return with_density(timed_frames(frames), road_pixels, rules).filter(
        "validity != 'ERROR'"
    )


def pair_with_previous_frames(
    frames: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Pair each usable frame with its camera's previous usable frame, however old. Other frames are left unpaired."""
    is_usable = F.expr(IS_USABLE)
    frames_with_time = with_event_time(frames)
    if has_skewed_slice(frames):
        chunked = with_balanced_chunk(frames_with_time, ["camera_id", *_FRAME_ORDER])
    else:
        # Frames without an event time do not affect the aggregate, so they can be hashed to any chunk.
        hash_bucket = F.pmod(F.hash("frame_id"), 1024)
        chunked = frames_with_time.withColumn(
            "chunk", F.coalesce(times.period("event_time", SLICE_SECONDS), hash_bucket)
        )
    previous_agg = (F.max, F.when(is_usable, F.struct(*_FRAME_ORDER)))
    paired = with_preceding_aggregates(
        with_validity(chunked),
        ["camera_id"],
        _FRAME_ORDER,
        F.col("chunk"),
        previous=previous_agg,
    )
    gap = F.when(is_usable, times.seconds_between("previous.event_time", "event_time"))
    return paired.select(
        "frame_id",
        F.when(is_usable, F.col("previous.frame_id")).alias("previous_frame_id"),
        gap.alias("gap_seconds"),
        traffic.is_valid_frame_gap(gap, rules).alias("usable_gap"),
    )


def _with_previous_frame(
    frames: DataFrame, lag_cols: list[str], rules: MonitorRules, skewed: bool
) -> DataFrame:
    """Add ``gap_seconds`` and ``previous``, a struct of the previous frame's ``lag_cols``, if it is recent enough.

    Frames are partitioned by camera and time slice. Those at the end of a slice are duplicated into the next one, so a
    single shuffle finds every predecessor that can yield a speed. Each unusable frame gets its own window partition.
    """
    is_usable = F.expr(IS_USABLE)
    last_slice = F.floor(
        (F.unix_seconds("event_time") + math.ceil(rules.max_gap_seconds))
        / SLICE_SECONDS
    )
    slices = F.when(
        is_usable, F.sequence(times.period("event_time", SLICE_SECONDS), last_slice)
    )
    sliced = frames.select(
        "*",
        F.posexplode_outer(slices).alias("_repeat", "_slice"),
        F.when(~is_usable, F.col("frame_id")).alias("_alone"),
    )
    gap = times.seconds_between("previous.event_time", "event_time")
    return (
        GroupedWindow(["_slice", "camera_id", "_alone"], _FRAME_ORDER, skewed)
        .with_previous(sliced, "event_time", *lag_cols)
        .filter("coalesce(_repeat, 0) = 0")
        .select(*frames.columns, "previous", gap.alias("gap_seconds"))
    )


def match_nearest_previous_boxes(
    frames: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Match each box to the nearest box of the same class in the previous frame, and compute the implied speed."""
    frames_with_boxes = with_pixel_boxes(with_event_time(frames), ("cx", "cy"))
    paired = _with_previous_frame(
        frames_with_boxes, ["frame_id", "pixel_boxes"], rules, has_skewed_slice(frames)
    )
    gap = F.col("gap_seconds")

    def with_nearest(box: Column) -> Column:
        def to_candidate(prev_box: Column) -> Column:
            match = F.struct(
                traffic.centre_distance(box, prev_box).alias("distance_px"),
                prev_box["object_idx"].alias("idx"),
            )
            return F.when(prev_box["class_id"].eqNullSafe(box["class_id"]), match)

        return F.struct(
            box.alias("box"),
            F.array_min(F.transform("previous.pixel_boxes", to_candidate)).alias(
                "nearest"
            ),
        )

    distance = F.col("nearest.distance_px")
    return (
        paired.filter(traffic.is_valid_frame_gap(gap, rules))
        .select(
            "frame_id",
            F.col("previous.frame_id").alias("previous_frame_id"),
            gap,
            F.inline(F.transform("pixel_boxes", with_nearest)),
        )
        .filter(distance < rules.max_match_px)
        .select(
            "frame_id",
            "box.object_idx",
            "box.class_id",
            "previous_frame_id",
            F.col("nearest.idx").alias("previous_idx"),
            distance,
            traffic.pixels_to_speed_kmh(distance, gap, rules).alias("speed_kmh"),
        )
    )


def with_centres(frames: DataFrame) -> DataFrame:
    """Add ``centres``, the box centres by class, which is all a later frame needs. Null for unusable frames."""
    return frames.withColumn(
        "centres", F.when(F.expr(IS_USABLE), traffic.class_centres("objects"))
    )


def with_speeds_since_previous(
    paired_frames: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Add the four unrounded class speeds to frames that have ``centres``, ``previous.centres`` and ``gap_seconds``."""
    speeds = traffic.class_speeds(
        F.col("centres"), F.col("previous.centres"), F.col("gap_seconds"), rules
    )
    speed_exprs = [
        f"if(validity = 'ERROR', NULL, coalesce(_speeds[{i}], 0D)) AS {name}"
        for i, name in enumerate(SPEED_COLUMNS)
    ]
    return paired_frames.withColumn("_speeds", speeds).selectExpr(
        "* EXCEPT (_speeds)", *speed_exprs
    )


def _with_speeds(frames: DataFrame, rules: MonitorRules, skewed: bool) -> DataFrame:
    return with_speeds_since_previous(
        _with_previous_frame(with_centres(frames), ["centres"], rules, skewed), rules
    )


def compute_frame_speeds(
    frames: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each landed frame's unrounded class speeds relative to its camera's previous frame in event time."""
    validated = with_validity(with_event_time(frames))
    return _with_speeds(validated, rules, has_skewed_slice(frames)).select(
        "frame_id", *SPEED_COLUMNS
    )


def monitor_columns() -> list[Column | str]:
    """Return the published columns of an analysed frame, with metrics rounded."""
    return [
        "camera_id",
        F.col("time_text").alias("timestamp"),
        "traffic_status",
        round_metric("density", 4).alias("density"),
        "alert_message",
        *COUNT_COLUMNS,
        *[round_metric(name, 2).alias(name) for name in SPEED_COLUMNS],
    ]


def build_monitor_rows(
    frames: DataFrame, road_pixels: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Run the full analysis on landed frames, returning one monitor row each with ``frame_id`` and ``event_time``."""
    frames_with_density = with_density(with_event_time(frames), road_pixels, rules)
    analysed = _with_speeds(frames_with_density, rules, has_skewed_slice(frames))
    return analysed.select("frame_id", *monitor_columns(), "event_time")


def with_insights_json(monitor_rows: DataFrame) -> DataFrame:
    """Add ``insights_json``, the monitor row's metrics as JSON. A malformed frame has empty counts and speeds."""

    def to_class_map(columns: list[str]) -> Column:
        class_map = F.map_from_arrays(F.lit(list(MONITOR_CLASSES)), F.array(*columns))
        return F.map_filter(class_map, lambda _, value: value.isNotNull())

    document = F.struct(
        to_class_map(COUNT_COLUMNS).alias("counts"),
        to_class_map(SPEED_COLUMNS).alias("speeds"),
        "density",
        "traffic_status",
        "alert_message",
    )
    return monitor_rows.withColumn(
        "insights_json", F.to_json(document, {"ignoreNullFields": "false"})
    )


def parse_insights_json(document: Column | str) -> Column:
    """Parse an ``insights_json`` document into a struct."""
    fields = "counts map<string, int>, speeds map<string, float>, density float, traffic_status string"
    return F.from_json(
        document, f"{fields}, alert_message string", {"mode": "FAILFAST"}
    )
