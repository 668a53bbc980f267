"""Summaries of the live monitor's congestion statuses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.groups import GroupedWindow
from kerbsight.operators.monitor import (
    COUNT_COLUMNS,
    SLICE_SECONDS,
    has_skewed_slice,
    compute_valid_frame_density,
)

STATUSES = ("NORMAL", "CROWDED", "JAMMED", "ERROR")


def rollup_level() -> Column:
    """Return the aggregation level of each ``rollup("date", "camera_id")`` row: ``camera``, ``day`` or ``all``."""
    return F.expr(
        "CASE grouping_id() WHEN 0 THEN 'camera' WHEN 1 THEN 'day' ELSE 'all' END AS level"
    )


def vehicle_count_column() -> Column:
    """Return a monitor row's vehicle count across all known classes, or 0 for a malformed frame."""
    return F.expr(f"coalesce({' + '.join(COUNT_COLUMNS)}, 0)")


def _find_status_runs(
    density_frames: DataFrame, max_gap_seconds: float, skewed: bool
) -> DataFrame:
    """Find runs of consecutive jammed or non-jammed frames per camera and time slice, numbered from 1."""
    slice_window = GroupedWindow(
        ["slice", "camera_id"], ["event_time", "frame_id"], skewed
    )
    frames = density_frames.withColumns(
        {
            "slice": times.period("event_time", SLICE_SECONDS),
            "jammed": F.col("traffic_status") == "JAMMED",
        }
    )
    gap = times.seconds_between("previous.event_time", "event_time")
    same_run = F.expr("previous.jammed = jammed") & (gap < max_gap_seconds)
    flagged = slice_window.with_previous(frames, "event_time", "jammed").withColumn(
        "opens", ~same_run.eqNullSafe(True)
    )
    runs = (
        slice_window.with_count(flagged, "run", F.col("opens"))
        .groupBy(*slice_window.keys, "run", "jammed")
        .agg(
            F.expr("max(if(opens, frame_id, NULL)) AS first_frame_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("frames"),
            F.max("density").alias("peak_density"),
        )
    )
    return GroupedWindow(slice_window.keys, ["run"], skewed).with_overall(
        runs, "last_run", F.max("run")
    )


def congestion_episodes(
    frames: DataFrame, road_pixels: DataFrame, max_gap_seconds: float = 20.0
) -> DataFrame:
    """Sessionize each camera's jammed frames, splitting on any other status or a gap of at least ``max_gap_seconds``.

    Runs are computed within time slices, so only the first and last run of each slice go into the per-camera merge.
    """
    is_jammed = F.col("jammed")
    runs = (
        _find_status_runs(
            compute_valid_frame_density(frames, road_pixels),
            max_gap_seconds,
            has_skewed_slice(frames),
        )
        .withColumn("alone", F.expr("if(run IN (1, last_run), NULL, first_frame_id)"))
        .filter("jammed OR alone IS NULL")
    )
    merge_window = Window.partitionBy("camera_id", "alone").orderBy("slice", "run")
    run_gap = times.seconds_between(F.lag("ended_at").over(merge_window), "started_at")
    same_episode = (
        (F.col("run") == 1)
        & F.lag(is_jammed).over(merge_window)
        & (run_gap < max_gap_seconds)
    )
    return (
        runs.withColumn("opens", ~same_episode.eqNullSafe(True))
        .filter(is_jammed)
        .withColumn("episode", F.count_if("opens").over(merge_window))
        .groupBy("camera_id", "alone", "episode")
        .agg(
            F.expr("max(if(opens, first_frame_id, NULL)) AS first_frame_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            times.seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "seconds"
            ),
            F.sum("frames").alias("jammed_frames"),
            F.max("peak_density").alias("peak_density"),
        )
        .select(
            "first_frame_id",
            "camera_id",
            "started_at",
            "ended_at",
            "seconds",
            "jammed_frames",
            "peak_density",
        )
    )


def compute_status_shares(frames: DataFrame) -> DataFrame:
    """Roll up the status counts of timestamped frames with a density: per camera and day, per day, and overall."""
    return (
        frames.withColumn("date", times.utc_date("event_time"))
        .rollup("date", "camera_id")
        .agg(
            rollup_level(),
            *[
                F.expr(
                    f"count_if(traffic_status = '{status}') AS {status.lower()}_frames"
                )
                for status in STATUSES
            ],
            F.expr(
                "avg(int(traffic_status = 'JAMMED')) FILTER (WHERE traffic_status != 'ERROR') AS jammed_share"
            ),
            F.expr(
                "avg(density) FILTER (WHERE traffic_status != 'ERROR') AS avg_density"
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def summarize_stored_days(monitor: DataFrame) -> DataFrame:
    """Summarize a monitor table by date and camera."""
    return monitor.groupBy("date", "camera_id").agg(
        F.count("*").alias("stored_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.expr("count_if(traffic_status = 'JAMMED') AS jammed_rows"),
        F.sum(vehicle_count_column()).alias("vehicles"),
    )


def live_batch_agreement(density_frames: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Count, per camera, the frames where the live jam status and the batch congestion flag agree or disagree."""
    live_statuses = (
        density_frames.withColumnRenamed("event_time", "timestamp")
        .groupBy("camera_id", "timestamp")
        .agg(
            F.expr("min_by(traffic_status = 'JAMMED', frame_id) AS jammed"),
            F.expr("min_by(density, frame_id) AS live"),
        )
    )
    return (
        live_statuses.join(occupancy, ["camera_id", "timestamp"], "left")
        .withColumn("congested", F.expr("if(density_pct IS NULL, NULL, congested)"))
        .groupBy("camera_id")
        .agg(
            F.expr("count_if(congested IS NULL) AS unpaired"),
            F.expr("count_if(jammed AND congested) AS both_jammed"),
            F.expr("count_if(jammed AND NOT congested) AS live_only"),
            F.expr("count_if(NOT jammed AND congested) AS batch_only"),
            F.expr("count_if(NOT jammed AND NOT congested) AS neither"),
            F.expr("avg(abs(100 * live - density_pct)) AS mean_abs_diff_pct"),
        )
    )
