"""Queries that apply the live monitor's analysis to ingested frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.functions.boxes import class_name
from kerbsight.jobs.monitor import backfill
from kerbsight.operators import congestion, monitor
from kerbsight.plans import inputs


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_repartitioned_table(spark, data_dir, "frames")


def _run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = inputs.create_temp_warehouse(spark, "monitor-history")
    return backfill(
        _frames(spark, data_dir), *inputs.road_tables(spark, data_dir), warehouse
    )


def frame_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each frame as empty, malformed or valid."""
    return monitor.build_validity_report(_frames(spark, data_dir))


def pixel_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding boxes of all valid frames in integer pixels, with their class names."""
    pixel_cols = [
        F.col(name).try_cast("bigint").alias(name)
        for name in ("cx", "cy", "width_px", "height_px")
    ]
    return (
        monitor.pixel_objects(_frames(spark, data_dir))
        .select(
            "frame_id",
            "object_idx",
            "class_id",
            class_name("class_id").alias("class_name"),
            *pixel_cols
        )
        .withColumn("area_px", F.try_multiply("width_px", "height_px"))
    )


def frame_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame's vehicle counts by class, density (fraction of road covered) and congestion status."""
    density_df = monitor.with_density(
        _frames(spark, data_dir), inputs.road_pixels(spark, data_dir)
    )
    return density_df.select(
        "frame_id",
        "road_px",
        "density",
        "traffic_status",
        "alert_message",
        *monitor.COUNT_COLUMNS
    )


def previous_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each frame with its camera's previous frame and flag whether the time gap is valid for computing speed."""
    return monitor.pair_with_previous_frames(_frames(spark, data_dir))


def nearest_previous_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each box to the nearest box in the previous frame and compute its displacement and speed."""
    return monitor.match_nearest_previous_boxes(_frames(spark, data_dir))


def frame_class_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean speed per frame and vehicle class."""
    return monitor.compute_frame_speeds(_frames(spark, data_dir))


def backfill_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write the monitor row for every ingested frame: counts, speeds, density and status."""
    return _run_backfill(spark, data_dir).drop("event_time", "date")


def monitor_serving_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitor rows for lookups by camera and time, and summarize the stored rows per date and camera."""
    return congestion.summarize_stored_days(_run_backfill(spark, data_dir))


def frame_insights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each frame's analysis to JSON and parse selected fields back into columns."""
    monitor_df = monitor.build_monitor_rows(
        _frames(spark, data_dir), inputs.road_pixels(spark, data_dir)
    )
    return (
        monitor.with_insights_json(monitor_df)
        .select(
            "frame_id",
            "insights_json",
            monitor.parse_insights_json("insights_json").alias("insights"),
        )
        .selectExpr(
            "frame_id",
            "insights_json",
            "insights.traffic_status",
            "insights.alert_message",
            "insights.density",
            "insights.counts.car AS count_car",
            "insights.speeds.car AS speed_car",
        )
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize per-frame jam alerts into congestion episodes with a start, end and peak."""
    return congestion.congestion_episodes(
        _frames(spark, data_dir), inputs.road_pixels(spark, data_dir)
    )


def daily_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each traffic status (normal, crowded, jammed) per camera and day, per day, and overall."""
    timed_df = monitor.timed_frames(_frames(spark, data_dir))
    return congestion.compute_status_shares(
        monitor.with_density(timed_df, inputs.road_pixels(spark, data_dir))
    )


def live_batch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-camera agreement between the monitor's approximate jam alerts and exact batch road occupancy."""
    density_df = monitor.compute_valid_frame_density(
        _frames(spark, data_dir), inputs.road_pixels(spark, data_dir)
    )
    return congestion.live_batch_agreement(
        density_df, inputs.load_occupancy(spark, data_dir)
    )
