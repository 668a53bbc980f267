"""Traffic reports per frame, minute, hour and day.

Reports are built from two small box aggregates: *occupancy* (one row per frame) and *tracks* (one row per track).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.detections import FRAME_KEY, IS_TRACKED, TRACK_KEY
from kerbsight.settings import REPORT_CLASSES

DAY_KEY = ["date", "camera_id"]
WINDOW_KEY = ["window_start", "camera_id"]

# A frame is congested when vehicles cover more than this percentage of the road.
CONGESTION_THRESHOLD_PCT = 50.0


def frame_occupancy(
    detections: DataFrame, threshold_pct: float = CONGESTION_THRESHOLD_PCT
) -> DataFrame:
    """Compute the percentage of the road covered by boxes in each frame.

    Overlapping boxes each count in full. The percentage is null when the road area is zero.
    """
    return (
        detections.groupBy(*FRAME_KEY)
        .agg(
            F.count("*").alias("boxes"),
            F.sum("overlap_area").alias("total_overlap"),
            F.max("road_area").alias("road_area"),
        )
        .selectExpr("*", "try_divide(100 * total_overlap, road_area) AS density_pct")
        .withColumn(
            "congested", (F.col("density_pct") > threshold_pct).eqNullSafe(True)
        )
    )


def extract_tracks(detections: DataFrame) -> DataFrame:
    """Aggregate detections to one row per track. Input rows must already include their track's speed."""
    return detections.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("points"),
        F.max("avg_speed").alias("avg_speed"),
        F.min("timestamp").alias("first_time"),
    )


def explode_sliding_windows(df: DataFrame, time_col: str) -> DataFrame:
    """Explode each row into one row per sliding window that contains it, adding ``window_start``."""
    return df.withColumn("window_start", F.explode(times.window_starts(time_col)))


def with_window_bounds(stats: DataFrame) -> DataFrame:
    """Add ``window_end`` and move both window bounds to the first columns."""
    other_cols = [name for name in stats.columns if name != "window_start"]
    return stats.select(
        "window_start",
        times.window_end("window_start").alias("window_end"),
        *other_cols,
    )


def window_class_stats(detections: DataFrame) -> DataFrame:
    """Count distinct track ids and compute their mean speed per sliding window, camera and class.

    An id that is reused in the next minute counts once, with the speed from the earlier minute.
    """
    time_bucket = times.period_start("timestamp", times.SLIDE_SECONDS).alias("slot")
    bucketed_tracks = detections.groupBy(*TRACK_KEY, "class_id", time_bucket).agg(
        F.max("avg_speed").alias("speed")
    )
    return with_window_bounds(
        explode_sliding_windows(bucketed_tracks, "slot")
        .repartition(*WINDOW_KEY)
        .groupBy(*WINDOW_KEY, "class_id", "track_id")
        .agg(F.min_by("speed", "slot").alias("speed"))
        .groupBy(*WINDOW_KEY, "class_id")
        .agg(F.count("*").alias("unique_count"), F.avg("speed").alias("avg_speed"))
    )


def window_density(occupancy: DataFrame) -> DataFrame:
    """Compute the mean road occupancy per sliding window and camera."""
    return (
        explode_sliding_windows(occupancy, "timestamp")
        .groupBy(*WINDOW_KEY)
        .agg(F.avg("density_pct").alias("avg_density_pct"))
    )


def window_traffic_stats(class_stats: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build the per-minute report: a count and two speed metrics per class, plus the mean road occupancy.

    ``mean_speed_*`` is the mean speed of the class. ``avg_speed_*`` is that mean divided by the number of classes in
    the window, which matches what existing dashboards show.
    """
    agg_templates = (
        "sum(if(class_id = {id}, unique_count, 0)) AS unique_{name}_count",
        "avg(if(class_id = {id}, avg_speed, 0)) AS avg_speed_{name}_kmh",
        "sum(if(class_id = {id}, avg_speed, 0)) AS mean_speed_{name}_kmh",
    )
    agg_exprs = [
        F.expr(template.format(id=class_id, name=name))
        for template in agg_templates
        for class_id, name in enumerate(REPORT_CLASSES)
    ]
    pivoted_stats = class_stats.groupBy(*WINDOW_KEY).agg(*agg_exprs)
    return with_window_bounds(pivoted_stats.join(window_density(occupancy), WINDOW_KEY))


def daily_totals(tracks: DataFrame) -> DataFrame:
    """Compute vehicle counts, box counts and the box-weighted mean speed per day and camera.

    ``total_vehicles_all_types`` counts distinct raw track ids, which are reused every minute; ``tracked_vehicles``
    counts tracks.
    """
    return tracks.groupBy(times.utc_date("first_time").alias("date"), "camera_id").agg(
        F.count_distinct("track_id").alias("total_vehicles_all_types"),
        F.expr(f"count_if({IS_TRACKED}) AS tracked_vehicles"),
        F.expr("sum(avg_speed * points) / sum(points) AS avg_speed_day"),
        F.sum("points").alias("detections"),
    )


def hourly_congestion(occupancy: DataFrame) -> DataFrame:
    """Count congested frames and seconds per day, camera and hour, with the time of the last congested frame.

    Hours without congestion are omitted.
    """
    return (
        occupancy.filter("congested")
        .groupBy(
            times.utc_date("timestamp").alias("date"),
            "camera_id",
            times.utc_hour("timestamp").alias("hour"),
        )
        .agg(
            F.count("*").alias("congested_frames"),
            F.count_distinct(F.unix_seconds("timestamp")).alias("congested_seconds"),
            F.max("timestamp").alias("last_congested_at"),
        )
    )


def daily_summary(tracks: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build the daily report: :func:`daily_totals` plus four congestion metrics, null on days without congestion.

    To match existing dashboards, ``peak_hour`` is the time of the last congested frame and ``congestion_hours`` counts
    each congested frame as one second. ``busiest_hour`` is the hour with the most congested frames and
    ``congested_seconds`` is the number of distinct seconds with congestion.
    """
    daily_congestion = (
        hourly_congestion(occupancy)
        .groupBy(*DAY_KEY)
        .agg(
            times.fractional_hour(F.max("last_congested_at")).alias("peak_hour"),
            (F.sum("congested_frames") / times.HOUR).alias("congestion_hours"),
            F.expr("max_by(hour, struct(congested_frames, -hour)) AS busiest_hour"),
            F.sum("congested_seconds").alias("congested_seconds"),
        )
    )
    return (
        daily_totals(tracks)
        .join(daily_congestion, DAY_KEY, "left")
        .selectExpr("* EXCEPT (detections)", "detections")
    )


def hourly_profile(tracks: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Aggregate vehicle count, moving-vehicle speed and road occupancy by camera and hour of day, over all dates."""
    traffic_stats = tracks.groupBy(
        "camera_id", times.utc_hour("first_time").alias("hour_of_day")
    ).agg(
        F.count("*").alias("vehicles"),
        F.expr("avg(nullif(avg_speed, 0)) AS avg_speed_kmh"),
    )
    occupancy_stats = occupancy.groupBy(
        "camera_id", times.utc_hour("timestamp").alias("hour_of_day")
    ).agg(
        F.count_distinct(times.utc_date("timestamp")).cast("int").alias("days"),
        F.count("*").alias("frame_count"),
        F.count_if("congested").alias("congested_frames"),
        F.avg("density_pct").alias("avg_density_pct"),
    )
    return occupancy_stats.join(
        traffic_stats, ["camera_id", "hour_of_day"], "left"
    ).selectExpr(
        "camera_id",
        "hour_of_day",
        "days",
        "coalesce(vehicles, 0) AS vehicles",
        "avg_speed_kmh",
        "frame_count",
        "congested_frames",
        "avg_density_pct",
    )


def rank_congested_cameras(occupancy: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cameras by congested seconds for each day, ranked from 1."""
    rank_window = Window.partitionBy("date").orderBy(
        F.desc("congested_seconds"), "camera_id"
    )
    return (
        occupancy.groupBy(
            "camera_id", times.period_start("timestamp", 1).alias("second")
        )
        .agg(
            F.bool_or("congested").alias("congested"),
            F.max("density_pct").alias("density_pct"),
        )
        .groupBy(times.utc_date("second").alias("date"), "camera_id")
        .agg(
            F.count_if("congested").alias("congested_seconds"),
            F.count("*").alias("observed_seconds"),
            F.max("density_pct").alias("peak_density_pct"),
        )
        .filter("congested_seconds > 0")
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select(
            "date",
            "day_rank",
            "camera_id",
            "congested_seconds",
            "observed_seconds",
            "peak_density_pct",
        )
    )
