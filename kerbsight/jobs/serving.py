"""Serving and retention for the monitor table: time-range lookups and hourly rollups of expired rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.monitor import COUNT_COLUMNS, SPEED_COLUMNS
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.monitor import REALTIME_MONITOR

_HOUR_KEY = ["date", "hour_start", "camera_id"]

# Per-row expressions that are summed into the hourly summary.
_SUM_EXPRESSIONS = {
    "frame_count": "1L",
    "crowded_frames": "bigint(traffic_status = 'CROWDED')",
    "jammed_frames": "bigint(traffic_status = 'JAMMED')",
    "error_frames": "bigint(traffic_status = 'ERROR')",
    "vehicles": " + ".join(f"coalesce({name}, 0L)" for name in COUNT_COLUMNS),
    "speed_count": " + ".join(f"if({name} > 0, 1L, 0)" for name in SPEED_COLUMNS),
    "density_sum": "if(traffic_status = 'ERROR', 0D, density)",
    "speed_sum": " + ".join(f"if({name} > 0, {name}, 0D)" for name in SPEED_COLUMNS),
}

# `folded` holds per-stream high-water marks: a summary includes rows up to `last_batch` and earlier than `cut_off`.
# The marks share a row with the totals, so both are updated atomically even if the job is interrupted.
MONITOR_HOURLY = Table(
    "monitor_hourly",
    "hour_start timestamp, camera_id string, "
    + "".join(
        f"{name} {'double' if name.endswith('_sum') else 'bigint'}, "
        for name in _SUM_EXPRESSIONS
    )
    + "folded array<struct<stream string, last_batch bigint, cut_off timestamp>>, date date",
    key=("hour_start", "camera_id"),
    partition_by=("date",),
    cluster_by=("date",),
)


def look_up_monitor_rows(live_warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Join each lookup to the stored monitor rows that match its camera and time range.

    A lookup has a ``camera_id`` and an inclusive event-time range from ``first_time`` to ``last_time``. Only date
    partitions that overlap a range are read. The range join is bucketed by hour, so each row is compared only with
    lookups that overlap its hour.
    """
    valid_lookups = lookups.filter("camera_id IS NOT NULL AND first_time <= last_time")
    first_hour, last_hour = (
        times.period(time_col, times.HOUR) for time_col in ("first_time", "last_time")
    )
    hourly_lookups = valid_lookups.withColumn(
        "_hour", F.explode(F.sequence(first_hour, last_hour))
    )
    days = hourly_lookups.select(
        times.utc_date(F.timestamp_seconds(F.col("_hour") * times.HOUR)).alias("date")
    )
    monitor_rows = live_warehouse.read_near(REALTIME_MONITOR, days).withColumn(
        "_hour", times.period("event_time", times.HOUR)
    )
    matched = hourly_lookups.join(
        monitor_rows.drop("date", "batch"), ["camera_id", "_hour"]
    )
    return matched.filter("event_time BETWEEN first_time AND last_time").drop("_hour")


def build_first_alert_lookups(
    live_warehouse: Warehouse, seconds: int = 30
) -> DataFrame:
    """Build lookups covering ``seconds`` before and after each camera's first jam of the day (``alert_time``)."""
    jams = (
        live_warehouse.read(REALTIME_MONITOR)
        .filter("traffic_status = 'JAMMED'")
        .dropna(subset=["camera_id", "event_time"])
    )
    return (
        jams.groupBy("camera_id", "date")
        .agg(F.min("event_time").alias("alert_time"))
        .selectExpr(
            "camera_id",
            "alert_time",
            f"timestamp_micros(unix_micros(alert_time) - {seconds * 10**6}) AS first_time",
            f"timestamp_micros(unix_micros(alert_time) + {seconds * 10**6}) AS last_time",
        )
    )


def _aggregate_unsummarised_rows(
    monitor_rows: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Aggregate the monitor rows not yet included in a summary by hour, camera and stream."""
    enriched = monitor_rows.selectExpr(
        "*",
        "coalesce(event_time, appended_at) AS time",
        "split_part(batch, '_', 2) AS stream",
    ).withColumns(
        {
            "hour_start": times.period_start("time", times.HOUR),
            "batch": F.expr("bigint(split_part(batch, '_', 1))"),
        }
    )
    join_key = F.struct(*_HOUR_KEY).alias("place")
    is_summarised = "exists(folded, mark -> mark.stream = stream AND batch <= mark.last_batch AND time < mark.cut_off)"
    return (
        enriched.select("*", join_key)
        .join(summaries.select(join_key, "folded"), "place", "left")
        .filter(f"folded IS NULL OR NOT {is_summarised}")
        .groupBy(*_HOUR_KEY, "stream")
        .agg(
            F.max("batch").alias("last_batch"),
            *[
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _SUM_EXPRESSIONS.items()
            ],
        )
    )


def _sum_hourly_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    return partial_totals.groupBy(*_HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in _SUM_EXPRESSIONS], *extra_aggs
    )


def roll_up_expired_rows(
    live_warehouse: Warehouse, summary_warehouse: Warehouse, cut_off: datetime
) -> None:
    """Roll up monitor rows older than ``cut_off`` into :data:`MONITOR_HOURLY`, then delete them from the live table.

    Age is based on event time, falling back to ingestion time if the event time could not be parsed. Run this while the
    monitor is stopped; its checkpoint is not modified. The rollup is idempotent: rerunning it, resuming it or replaying
    a monitor batch never double-counts a row.
    """

    def merge_summaries(stored: DataFrame, monitor_rows: DataFrame) -> DataFrame:
        high_water_mark = F.array(
            F.struct("stream", "last_batch", F.lit(cut_off).alias("cut_off"))
        )
        partial_totals = stored.unionByName(
            _aggregate_unsummarised_rows(monitor_rows, stored)
            .withColumn("folded", high_water_mark)
            .select(*stored.columns)
        )
        return _sum_hourly_totals(
            partial_totals, F.flatten(F.collect_list("folded")).alias("folded")
        )

    live_warehouse.complete_merges(REALTIME_MONITOR)
    is_expired = F.coalesce("event_time", "appended_at") < cut_off
    candidate_rows = live_warehouse.read(REALTIME_MONITOR).filter(
        F.col("date") <= times.utc_date(F.lit(cut_off))
    )
    expired_rows = candidate_rows.filter(is_expired)
    if not expired_rows.isEmpty():
        summary_warehouse.merge(
            MONITOR_HOURLY,
            expired_rows.select("date").distinct(),
            lambda stored, _: merge_summaries(stored, expired_rows),
        )
        affected_batches = expired_rows.select("date", "batch").distinct()
        live_warehouse.exchange(
            REALTIME_MONITOR,
            affected_batches,
            candidate_rows.filter(~is_expired).join(
                affected_batches, ["date", "batch"], "left_semi"
            ),
        )


def hourly_history(
    live_warehouse: Warehouse, summary_warehouse: Warehouse
) -> DataFrame:
    """Return hourly metrics per camera, with ``tier`` set to ``summary`` for rollups and ``detail`` for live rows."""
    summaries = summary_warehouse.read(MONITOR_HOURLY)
    live_totals = _sum_hourly_totals(
        _aggregate_unsummarised_rows(live_warehouse.read(REALTIME_MONITOR), summaries),
        F.lit("detail").alias("tier"),
    )
    return live_totals.unionByName(
        summaries.drop("folded").withColumn("tier", F.lit("summary"))
    ).selectExpr(
        "hour_start",
        "camera_id",
        "tier",
        "frame_count",
        "crowded_frames",
        "jammed_frames",
        "error_frames",
        "vehicles",
        "try_divide(density_sum, frame_count - error_frames) AS avg_density",
        "try_divide(speed_sum, speed_count) AS avg_speed_kmh",
    )
