"""Batch pipeline that builds the detection table from frames, then derives the minute, daily and heatmap tables.

Detections are stored across runs. Each run adds its frames' detections, recomputes the affected camera-minutes, and
rebuilds the reports for the affected camera-days from all their detections. Runs over different cameras, late-arriving
frames and reruns therefore produce the same tables as a single run over the full dataset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_rows, repartition_small_scan, written
from kerbsight.functions import times
from kerbsight.functions.text import image_bytes, safe_name
from kerbsight.imaging.detectors import DetectorLoader
from kerbsight.operators import reports
from kerbsight.operators.detections import (
    resolve_frame_boxes,
    resolve_detected_boxes,
    has_skewed_minute,
    build_detection_table,
    filter_valid_boxes,
)
from kerbsight.operators.geometry import RoadLookup, build_road_lookup
from kerbsight.operators.groups import is_skewed
from kerbsight.operators.heatmaps import position_heatmap
from kerbsight.operators.images import (
    scale_to_full_frame,
    with_detections,
    with_image_size,
)
from kerbsight.operators.messages import RECORD_KEY, parse_frames
from kerbsight.operators.monitor import timed_frames, with_event_time
from kerbsight.operators.tracking import track_boxes
from kerbsight.schemas import OBJECTS_TYPE
from kerbsight.session import run_concurrently
from kerbsight.settings import REPORT_CLASSES
from kerbsight.sources.documents import DocumentStore
from kerbsight.sources.warehouse import Table, Warehouse, filter_null_safe_matches

_DATE_PARTITIONING = {"partition_by": ("date",), "cluster_by": ("date",)}
_CLASS_METRIC_TEMPLATES = (
    "unique_{}_count bigint",
    "avg_speed_{}_kmh double",
    "mean_speed_{}_kmh double",
)
_MEASUREMENT_COLUMNS = (
    "camera_id string, timestamp timestamp, batch_group bigint, class_id int, track_id int, world_x double, "
    "world_y double, overlap_area double, bbox_area double, avg_speed double, road_area double"
)

# Distinguishes frames with the same camera and timestamp. Archive frames have a null partition and offset.
_SOURCE_KEY = [*RECORD_KEY, "image_id"]
_SOURCE_COLUMNS = "topic_partition int, log_offset bigint, image_id string"
_FRAME_KEY = ["date", "camera_id", "timestamp", *_SOURCE_KEY]
_MINUTE_KEY = ["date", "camera_id", "batch_group"]

FRAME_DETECTIONS = Table(
    "frame_detections", f"frame_id bigint, object_idx int, {_MEASUREMENT_COLUMNS}"
)
SKIPPED_FRAMES = Table("skipped_frames", "frame_id bigint, reason string")

DETECTIONS = Table(
    "detections",
    f"{_SOURCE_COLUMNS}, object_idx int, {_MEASUREMENT_COLUMNS}, source string, confidence double, "
    "x1 double, y1 double, x2 double, y2 double, date date",
    partition_by=("date",),
)
SKIPPED_RECORDS = Table(
    "skipped_records",
    f"{_SOURCE_COLUMNS}, camera_id string, timestamp timestamp, reason string, date date",
    **_DATE_PARTITIONING,
)
WINDOW_STATS = Table(
    "traffic_stats_1min",
    "window_start timestamp, window_end timestamp, camera_id string, "
    + ", ".join(
        template.format(name)
        for template in _CLASS_METRIC_TEMPLATES
        for name in REPORT_CLASSES
    )
    + ", avg_density_pct double, date date",
    key=("window_start", "camera_id"),
    sort_by=("camera_id", "window_start"),
    **_DATE_PARTITIONING,
)
DAILY_SUMMARY = Table(
    "traffic_daily_summary",
    "date date, camera_id string, total_vehicles_all_types bigint, tracked_vehicles bigint, avg_speed_day double, "
    "peak_hour double, congestion_hours double, busiest_hour int, congested_seconds bigint, detections bigint",
    key=("date", "camera_id"),
    **_DATE_PARTITIONING,
)
HEATMAP_GRIDS = Table(
    "heatmap_grids",
    "camera_id string, bin_x int, bin_y int, points bigint, centre_x double, centre_y double, date date, camera string",
    partition_by=("date", "camera"),
)
HEATMAP_CATALOG = Table(
    "traffic_heatmaps",
    "date string, camera_id string, heatmap_name string, heatmap_url string, description string, cells int, "
    "points bigint, peak_points bigint",
    key=("date", "camera_id"),
    **_DATE_PARTITIONING,
)


def _frame_error_reason() -> Column:
    return F.expr(
        "CASE WHEN camera_id IS NULL THEN 'no_camera' WHEN event_time IS NULL THEN 'bad_time' END"
    )


def _find_skipped_frames(
    frames: DataFrame, detections: DataFrame, keys: list[str]
) -> DataFrame:
    """Return frames with no detections and a skip reason: ``fault`` if set, else ``bad_labels`` or ``no_boxes``."""
    reason = "coalesce(fault, if(array_size(objects) > 0, 'bad_labels', 'no_boxes')) AS reason"
    return filter_null_safe_matches(
        frames.selectExpr(*keys, reason),
        detections.filter("object_idx = 0").select(*keys),
        "anti",
    )


def build_detections(
    frames: DataFrame,
    detector_boxes: DataFrame,
    cameras: DataFrame,
    geometry: DataFrame,
    output: Warehouse,
) -> DataFrame:
    """Write and return :data:`FRAME_DETECTIONS` for ingested frames, logging skipped ones in :data:`SKIPPED_FRAMES`."""
    keys = ["frame_id"]
    valid_frames = timed_frames(frames)
    valid_boxes = filter_valid_boxes(detector_boxes)
    roads, skewed = run_concurrently(
        output.spark,
        lambda: build_road_lookup(cameras, geometry),
        lambda: has_skewed_minute(valid_frames, valid_boxes),
    )
    output.replace(
        FRAME_DETECTIONS,
        build_detection_table(
            resolve_frame_boxes(valid_frames, valid_boxes, keys, skewed),
            roads,
            keys,
            skewed,
        ),
    )
    detections = output.read(FRAME_DETECTIONS)
    checked_frames = with_event_time(frames).withColumn("fault", _frame_error_reason())
    output.replace(
        SKIPPED_FRAMES, _find_skipped_frames(checked_frames, detections, keys)
    )
    return detections


def store_heatmaps(
    points: DataFrame, output: Warehouse, days: DataFrame | None = None
) -> DataFrame:
    """Write each camera-day's grid to its own partition and register the paths in :data:`HEATMAP_CATALOG`.

    Overwrites the camera-days in ``days`` (by default, those in ``points``) and returns their catalog rows.
    """
    # Grid size is bounded, so hash partitioning spreads the many small output partitions evenly across tasks.
    num_partitions = output.spark.sparkContext.defaultParallelism
    camera_dir = safe_name(F.col("camera_id"))
    grids = checkpoint_rows(
        position_heatmap(points).repartition(num_partitions, *reports.DAY_KEY)
    )
    days = grids.select(*reports.DAY_KEY).distinct() if days is None else days
    output.exchange(
        HEATMAP_GRIDS,
        days.select("date", camera_dir.alias("camera")),
        grids.withColumn("camera", camera_dir),
    )
    root = F.lit((output.root / HEATMAP_GRIDS.name).absolute())
    metadata_columns = {
        "heatmap_name": F.expr("concat(camera_id, '_', replace(date, '-'))"),
        "heatmap_url": F.format_string(
            "%s/date=%s/camera=%s", root, "date", camera_dir
        ),
        "description": F.lit("Heatmap"),
    }
    catalog = (
        grids.groupBy(F.expr("string(date) AS date"), "camera_id")
        .agg(
            F.expr("int(count(*)) AS cells"),
            F.sum("points").alias("points"),
            F.max("points").alias("peak_points"),
        )
        .withColumns(metadata_columns)
    )
    output.exchange(
        HEATMAP_CATALOG, days.selectExpr("string(date) AS date", "camera_id"), catalog
    )
    return catalog


def _expand_affected_days(affected_days: DataFrame, margin_days: int = 0) -> DataFrame:
    """Explode the affected dates into camera-day rows, including ``margin_days`` before and after each date."""
    dates_expr = f"flatten(transform(dates, date -> sequence(date - {margin_days}, date + {margin_days})))"
    return affected_days.selectExpr(f"explode({dates_expr}) AS date", "camera_id")


def _filter_to_affected_days(
    df: DataFrame, affected_days: DataFrame, time_col: str, *offsets: int
) -> DataFrame:
    """Keep rows where ``time_col`` plus any of ``offsets`` (in seconds) falls on an affected day for their camera."""
    dates = [
        times.utc_date(F.timestamp_seconds(F.unix_seconds(time_col) + offset))
        for offset in offsets
    ]
    return (
        df.join(affected_days, "camera_id")
        .filter(F.arrays_overlap("dates", F.array(*dates)))
        .select(*df.columns)
    )


def _store_reports(
    detections: DataFrame,
    affected_days: DataFrame,
    output: Warehouse,
    dashboards: DocumentStore | None,
) -> None:
    """Overwrite the reports for each affected ``camera_id`` and its ``dates``, including windows that overlap them.

    ``detections`` must cover those days plus one window length on either side.
    """
    day_detections = _filter_to_affected_days(detections, affected_days, "timestamp", 0)
    days = _expand_affected_days(affected_days)

    def filter_affected_windows(stats: DataFrame) -> DataFrame:
        return _filter_to_affected_days(
            stats, affected_days, "window_start", 0, times.WINDOW_SECONDS - 1
        )

    def read_affected_windows() -> DataFrame:
        return filter_affected_windows(
            output.read_near(WINDOW_STATS, _expand_affected_days(affected_days, 1))
        )

    def store_window_and_daily_stats() -> None:
        occupancy = checkpoint_rows(reports.frame_occupancy(detections))
        stats = filter_affected_windows(
            reports.window_traffic_stats(
                reports.window_class_stats(detections), occupancy
            )
        )
        # Partition each window by the date of its midpoint.
        midpoint = F.timestamp_seconds(
            F.unix_seconds("window_start") + times.WINDOW_SECONDS // 2
        )
        stats, stale_windows = (
            stats.withColumn("date", times.utc_date(midpoint)),
            read_affected_windows(),
        )
        summary = reports.daily_summary(
            reports.extract_tracks(day_detections), occupancy
        )
        run_concurrently(
            output.spark,
            lambda: output.exchange(
                WINDOW_STATS, stale_windows.select("date", *WINDOW_STATS.key), stats
            ),
            lambda: output.exchange(DAILY_SUMMARY, days, summary),
        )

    _, catalog = run_concurrently(
        output.spark,
        store_window_and_daily_stats,
        lambda: store_heatmaps(day_detections, output, days),
    )
    if dashboards:
        dashboards.upsert(WINDOW_STATS, read_affected_windows())
        dashboards.upsert(
            DAILY_SUMMARY,
            filter_null_safe_matches(output.read_near(DAILY_SUMMARY, days), days),
        )
        dashboards.upsert(HEATMAP_CATALOG, catalog)


def frames_from_topic(records: DataFrame) -> DataFrame:
    """Parse topic records into the frame schema expected by :func:`analyse_frames`."""
    parsed = with_event_time(
        parse_frames(repartition_small_scan(records), with_image=True)
    )
    image = image_bytes(F.col("image")).alias("image")
    return parsed.select(
        *_SOURCE_KEY, "camera_id", "event_time", "objects", "corrupt", image
    )


def frames_from_archive(archive: DataFrame) -> DataFrame:
    """Convert archive records to the frame schema expected by :func:`analyse_frames`, ignoring their labels."""
    return repartition_small_scan(archive.drop("boxes")).selectExpr(
        "int(NULL) AS topic_partition",
        "bigint(NULL) AS log_offset",
        "image_id",
        "camera_id",
        "captured_at AS event_time",
        f"CAST(NULL AS {OBJECTS_TYPE}) AS objects",
        "false AS corrupt",
        "image",
    )


def _validate_and_detect(
    frames: DataFrame, load_detector: DetectorLoader | None
) -> DataFrame:
    """Flag invalid frames in ``fault``, add ``boxes`` if a detector is given, and drop the image data."""
    image_error = F.expr(
        "CASE image_status WHEN 'missing' THEN 'no_image' WHEN 'broken' THEN 'bad_image' END"
    )
    error_reason = F.coalesce(
        F.expr("if(corrupt, 'corrupt', NULL)"), _frame_error_reason(), image_error
    )
    output_columns = [
        *_SOURCE_KEY,
        "camera_id",
        "event_time",
        "objects",
        times.utc_date("event_time").alias("date"),
    ]
    if load_detector is None:
        return with_image_size(frames).select(
            *output_columns, error_reason.alias("fault")
        )
    error_reason = F.coalesce(
        error_reason, F.expr("if(error IS NULL, NULL, 'detector_failed')")
    )
    detected = scale_to_full_frame(with_detections(frames, load_detector))
    return detected.select(
        *output_columns, error_reason.alias("fault"), F.col("found").alias("boxes")
    )


def _recompute_affected_minutes(
    frames: DataFrame,
    external_boxes: DataFrame | None,
    roads: RoadLookup,
    existing_detections: DataFrame,
) -> DataFrame:
    """Compute detections for valid frames together with the existing detections of other frames in the same minutes."""
    if external_boxes is None:
        skewed = has_skewed_minute(frames)
        boxes = resolve_detected_boxes(frames, _SOURCE_KEY)
        boxes = track_boxes(
            boxes.union(existing_detections.select(*boxes.columns)),
            _SOURCE_KEY,
            F.expr("source = 'detector'"),
        )
    else:
        min_micros, max_micros = frames.selectExpr(
            "unix_micros(min(event_time))", "unix_micros(max(event_time))"
        ).first()
        time_filter = f"frame_time BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        valid_boxes = filter_valid_boxes(external_boxes.filter(time_filter))
        skewed = has_skewed_minute(frames, valid_boxes)
        boxes = resolve_frame_boxes(
            frames, valid_boxes, _SOURCE_KEY, skewed
        ).withColumn("confidence", F.lit(None).cast("double"))
        boxes = boxes.union(existing_detections.select(*boxes.columns))
    skewed = skewed or is_skewed(existing_detections, "camera_id", "batch_group")
    return build_detection_table(boxes, roads, _SOURCE_KEY, skewed).withColumn(
        "date", times.utc_date("timestamp")
    )


def analyse_frames(
    frames: DataFrame,
    detector: DetectorLoader | DataFrame,
    cameras: DataFrame,
    geometry: DataFrame,
    output: Warehouse,
    dashboards: DocumentStore | None = None,
) -> bool:
    """Run the full batch pipeline and return whether any output was written.

    ``frames`` comes from :func:`frames_from_topic` or :func:`frames_from_archive`. ``detector`` is either a loader for
    a detector whose boxes are then tracked, or the ``detector_boxes`` of an external detector, which are read only for
    the frames' time range. Images are read once, without a shuffle, and never stored. :data:`SKIPPED_RECORDS` logs why
    a frame produced no detections. An initial run with no detections writes nothing.
    """
    spark = output.spark
    external_boxes, load_detector = (
        (detector, None) if isinstance(detector, DataFrame) else (None, detector)
    )
    for table in (DETECTIONS, WINDOW_STATS):
        output.complete_merges(table)
    with written(_validate_and_detect(frames, load_detector)) as checked_frames:
        valid_frames = checked_frames.filter("fault IS NULL")
        all_frames = checked_frames.withColumnRenamed("event_time", "timestamp")
        keyed_frames = all_frames.dropna(subset=reports.DAY_KEY).withColumn(
            "batch_group", times.tracking_minute("timestamp")
        )
        affected_minutes = keyed_frames.select(*_MINUTE_KEY).distinct()
        no_valid_frames, roads, affected_days = run_concurrently(
            spark,
            valid_frames.isEmpty,
            lambda: build_road_lookup(cameras, geometry),
            lambda: lookup(
                keyed_frames.groupBy("camera_id").agg(
                    F.collect_set("date").alias("dates")
                )
            ),
        )
        if no_valid_frames:
            return False
        stored = output.read_near(DETECTIONS, _expand_affected_days(affected_days, 1))
        stored = _filter_to_affected_days(
            stored,
            affected_days,
            "timestamp",
            -times.WINDOW_SECONDS,
            times.WINDOW_SECONDS,
        )
        existing_detections = filter_null_safe_matches(
            filter_null_safe_matches(stored, affected_minutes),
            keyed_frames.select(*_FRAME_KEY),
            "anti",
        )
        recomputed = _recompute_affected_minutes(
            valid_frames, external_boxes, roads, existing_detections
        ).selectExpr(*DETECTIONS.names, "true AS revised")
        with written(
            recomputed.union(
                filter_null_safe_matches(stored, affected_minutes, "anti").selectExpr(
                    "*", "false"
                )
            )
        ) as detections:
            if not output.holds(DETECTIONS) and detections.isEmpty():
                return False
            run_concurrently(
                spark,
                lambda: _store_reports(detections, affected_days, output, dashboards),
                lambda: output.exchange(
                    DETECTIONS, affected_minutes, detections.filter("revised")
                ),
                lambda: output.exchange(
                    SKIPPED_RECORDS,
                    all_frames.select(*_FRAME_KEY),
                    _find_skipped_frames(all_frames, detections, _FRAME_KEY),
                ),
            )
    return True


def run_batch_metrics(
    records: DataFrame,
    detector: DetectorLoader | DataFrame,
    cameras: DataFrame,
    geometry: DataFrame,
    output: Warehouse,
    dashboards: DocumentStore | None = None,
) -> DataFrame:
    """Run :func:`analyse_frames` on topic records and return the daily summary, or no rows if nothing was written."""
    wrote_output = analyse_frames(
        frames_from_topic(records), detector, cameras, geometry, output, dashboards
    )
    return (
        output.read(DAILY_SUMMARY)
        if wrote_output
        else output.read(DAILY_SUMMARY).limit(0)
    )
