"""Queries on detections and tracks, and the reports and models derived from them."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.execution import checkpoint_rows
from kerbsight.jobs import metrics, totals
from kerbsight.models import forecast, routes, speed_density
from kerbsight.operators import (
    detections,
    heatmaps,
    movement,
    reports,
    sketches,
    tracking,
)
from kerbsight.operators.monitor import timed_frames
from kerbsight.plans.inputs import (
    boxes,
    create_temp_warehouse,
    load_occupancy,
    road_tables,
    roads,
    read_repartitioned_table,
)
from kerbsight.sources.tables import read_table


def _load_ground_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.with_ground_point(boxes(spark, data_dir))


def label_fallback_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's detector boxes, falling back to its labels when there are no detections."""
    frames_df = timed_frames(read_repartitioned_table(spark, data_dir, "frames"))
    boxes_df = boxes(spark, data_dir)
    return detections.resolve_frame_boxes(
        frames_df,
        boxes_df,
        ["frame_id"],
        detections.has_skewed_minute(frames_df, boxes_df),
    )


def build_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the detection table for ingested frames: ground position, road overlap and speed per box."""
    frames_df = read_repartitioned_table(spark, data_dir, "frames")
    boxes_df = read_table(spark, data_dir, "detector_boxes")
    warehouse = create_temp_warehouse(spark, "detections")
    return metrics.build_detections(
        frames_df, boxes_df, *road_tables(spark, data_dir), warehouse
    ).drop("road_area")


def batch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over the topic, write the per-minute, daily and heatmap tables, and return the daily rows."""
    records_df, boxes_df = (
        read_table(spark, data_dir, name) for name in ("frame_log", "detector_boxes")
    )
    warehouse = create_temp_warehouse(spark, "metrics")
    return metrics.run_batch_metrics(
        records_df, boxes_df, *road_tables(spark, data_dir), warehouse
    )


def track_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled box a track id that is stable across frames of the same camera and minute."""
    return tracking.track_labels(
        timed_frames(read_repartitioned_table(spark, data_dir, "frames"))
    )


def track_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ground speed of each track."""
    return detections.track_speeds(boxes(spark, data_dir)).drop(
        "class_id", "last_box_id"
    )


def calibrated_track_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's class and mean ground speed, using per-camera calibration where available."""
    points_df = detections.with_calibrated_point(
        boxes(spark, data_dir), read_table(spark, data_dir, "cameras")
    )
    calibrated_df = points_df.withColumnsRenamed(
        {"calibrated_x": "world_x", "calibrated_y": "world_y"}
    )
    return detections.track_speeds(calibrated_df).select(
        *detections.TRACK_KEY, "class_id", "segments", "avg_speed"
    )


def stitch_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to a vehicle by stitching tracks split by a minute boundary or a lost track id."""
    return tracking.stitch_tracks(boxes(spark, data_dir))


def stitched_daily_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles per day and camera, along with the number of tracks before stitching."""
    return tracking.count_daily_vehicles(stitch_tracks(spark, data_dir))


def line_crossing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles crossing the frame's midline per camera, hour, class and direction."""
    return movement.count_line_crossings(boxes(spark, data_dir))


def stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicles that are stationary for at least ten seconds and flag whether they block the road."""
    return movement.detect_stops(boxes(spark, data_dir), roads(spark, data_dir))


def frame_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame's road occupancy percentage and congestion flag."""
    return load_occupancy(spark, data_dir).withColumnRenamed("timestamp", "frame_time")


def window_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct vehicle counts and mean speed per one-minute sliding window, camera and class."""
    return reports.window_class_stats(
        detections.with_track_speed(boxes(spark, data_dir))
    )


def window_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-minute traffic table: vehicle count and speed per class, and mean road occupancy."""
    return reports.window_traffic_stats(
        window_class_stats(spark, data_dir), load_occupancy(spark, data_dir)
    )


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily traffic table: vehicle count, mean speed, peak hour and congestion duration per camera."""
    tracks_df = detections.summarize_tracks(boxes(spark, data_dir))
    return reports.daily_summary(tracks_df, load_occupancy(spark, data_dir)).drop(
        "detections"
    )


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the boxes in three incremental batches, upserting the daily totals after each, and return the totals."""
    return totals.load_in_increments(
        read_table(spark, data_dir, "detector_boxes"),
        3,
        create_temp_warehouse(spark, "totals"),
    )


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle count, speed and road occupancy by camera and hour of day."""
    return reports.hourly_profile(
        track_speeds(spark, data_dir), load_occupancy(spark, data_dir)
    )


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congested frames and seconds per camera, day and hour."""
    return reports.hourly_congestion(load_occupancy(spark, data_dir))


def top_congested_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cameras per day by congested seconds."""
    return reports.rank_congested_cameras(load_occupancy(spark, data_dir))


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ground positions into a 50 x 50 grid per camera and day."""
    return heatmaps.position_heatmap(_load_ground_points(spark, data_dir))


def heatmap_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one heatmap per camera and day, and return the catalog of their locations."""
    warehouse = create_temp_warehouse(spark, "heatmaps")
    metrics.store_heatmaps(_load_ground_points(spark, data_dir), warehouse)
    return warehouse.read(metrics.HEATMAP_CATALOG)


def thinned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ground positions for scatter plots, dropping every second point of high-volume camera-days only."""
    sampled_df = heatmaps.downsample_positions(_load_ground_points(spark, data_dir))
    return sampled_df.select(
        "box_id", "date", "camera_id", "point_rank", "world_x", "world_y"
    )


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of high traffic density in each camera's view."""
    return heatmaps.find_hotspots(boxes(spark, data_dir))


def approx_daily_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per camera and day, per day and overall from stored sketches."""
    boxes_df = read_table(spark, data_dir, "detector_boxes")
    warehouse = create_temp_warehouse(spark, "sketches")
    return sketches.estimate_vehicle_counts(
        totals.store_vehicle_sketches(boxes_df, warehouse)
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 85th-percentile speed of moving vehicles per camera and class."""
    return sketches.speed_percentiles(boxes(spark, data_dir))


def cluster_track_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of its camera's four route clusters."""
    return routes.cluster_routes(boxes(spark, data_dir))


def fit_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a speed-density model per camera to estimate its free-flow speed and jam occupancy."""
    return speed_density.fit_speed_density(
        track_speeds(spark, data_dir), load_occupancy(spark, data_dir)
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast vehicles in view per camera and hour for the last 25% of dates, training on the rest."""
    return forecast.forecast(
        *forecast.split_by_date(
            checkpoint_rows(forecast.build_hourly_examples(boxes(spark, data_dir)))
        )
    )
