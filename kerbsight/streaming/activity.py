"""Camera sessionization, daily arrival counts and detector retraining checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import checkpoint_rows
from kerbsight.functions import times
from kerbsight.operators.monitor import timed_frames
from kerbsight.settings import RETRAIN_THRESHOLD
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import MicroBatch, StreamConfig, start_foreach_batch

# Inactivity gap that ends a camera's session.
SESSION_GAP_SECONDS = 30

# Sessions are partitioned by the hour of their last frame, so a new frame only affects sessions from its own hour on.
CAMERA_SESSIONS = Table(
    "camera_sessions",
    "camera_id string, started_at timestamp, last_seen_at timestamp, frame_count bigint, hour bigint",
    key=("camera_id", "started_at"),
    partition_by=("hour",),
    cluster_by=("hour",),
)
DAILY_ARRIVALS = Table(
    "daily_arrivals", "check_date date, day_records bigint", key=("check_date",)
)


def _merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each camera's activity intervals that overlap or are less than ``gap_seconds`` apart."""
    camera_window = Window.partitionBy("camera_id").orderBy("started_at")
    max_previous_end = F.max("last_seen_at").over(
        camera_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            times.seconds_between(max_previous_end, "started_at") >= gap_seconds,
        )
        .withColumn("session", F.count_if("opens").over(camera_window))
        .groupBy("camera_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("frame_count").alias("frame_count"),
        )
        .withColumn("hour", times.period("last_seen_at", times.HOUR))
    )


def start_sessions(
    frames: DataFrame,
    output: Warehouse,
    schedule: StreamConfig,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Incrementally update :data:`CAMERA_SESSIONS`. A frame may extend a session or merge two, however late it is.

    Frames in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated into one interval
    before each camera's rows are shuffled to a single task.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        intervals = checkpoint_rows(
            timed_frames(batch_df)
            .groupBy(
                "camera_id", times.period("event_time", gap_seconds).alias("period")
            )
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("last_seen_at"),
                F.count("*").alias("frame_count"),
            )
        )
        time_bounds = intervals.groupBy("camera_id").agg(
            F.timestamp_seconds((F.min("period") - 1) * gap_seconds).alias("since"),
            F.timestamp_seconds((F.max("period") + 2) * gap_seconds).alias("until"),
        )
        first_hour = time_bounds.agg(times.period(F.min("since"), times.HOUR)).first()[
            0
        ]
        if first_hour is None:
            return
        output.complete_merges(CAMERA_SESSIONS)
        recent_sessions = output.read_since(CAMERA_SESSIONS, first_hour).join(
            time_bounds, "camera_id"
        )
        affected_sessions = recent_sessions.filter(
            "last_seen_at >= since AND started_at <= until"
        )
        merged_sessions = _merge_intervals(
            affected_sessions.unionByName(intervals, allowMissingColumns=True),
            gap_seconds,
        )
        output.exchange(
            CAMERA_SESSIONS,
            affected_sessions.select("hour", *CAMERA_SESSIONS.key),
            merged_sessions,
            batch.label,
        )

    return start_foreach_batch(
        frames.select("camera_id", "time_text"), process_batch, schedule
    )


def camera_sessions(output: Warehouse) -> DataFrame:
    """Return the stored sessions with their frame rates."""
    frame_rate = F.try_divide(
        F.col("frame_count") - 1, times.seconds_between("started_at", "last_seen_at")
    )
    return (
        output.read(CAMERA_SESSIONS)
        .drop("hour")
        .withColumn("frames_per_second", frame_rate)
    )


def start_counting_arrivals(
    records: DataFrame, output: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert record counts per arrival date into :data:`DAILY_ARRIVALS`, without reading message payloads."""
    counts = records.groupBy(times.utc_date("appended_at").alias("check_date")).agg(
        F.count("*").alias("day_records")
    )
    return start_foreach_batch(
        counts,
        lambda batch_df, _: output.upsert(DAILY_ARRIVALS, batch_df),
        schedule,
        mode="update",
    )


def compute_retrain_checks(
    arrivals: DataFrame, threshold: int = RETRAIN_THRESHOLD
) -> DataFrame:
    """Return one end-of-day check per day, triggered when ``threshold`` records have arrived since the last trigger.

    Each check depends on the previous one, so the days with arrivals are collected into one array and folded in order.
    The array grows with the number of days, not with data volume.
    """
    last_check_sql = "element_at(checks, -1)"
    checks_sql = f"""
        aggregate(days, array(struct(0L AS total, 0L AS waiting)), (checks, day) -> array_append(checks, struct(
            {last_check_sql}.total + day.records AS total,
            if({last_check_sql}.waiting + day.records < {threshold}, {last_check_sql}.waiting + day.records, 0) AS waiting)))
    """
    return (
        arrivals.selectExpr(
            "sort_array(collect_list(struct(check_date AS date, day_records AS records))) AS days"
        )
        .selectExpr(
            "days",
            f"{checks_sql} AS before",
            "slice(days.date, 2, size(days)) AS next_date",
        )
        .selectExpr("inline(slice(arrays_zip(days, before, next_date), 1, size(days)))")
        .selectExpr(
            "days.*",
            "before.*",
            "coalesce(datediff(next_date, days.date) - 1, 0) AS silent_days",
        )
        .selectExpr("*", "explode(sequence(0, silent_days)) AS lag")
        .selectExpr(
            "date + lag AS check_date",
            "if(lag = 0, records, 0) AS day_records",
            "total + records AS total_records",
            f"if(lag = 0 OR waiting + records < {threshold}, waiting + records, 0) AS new_records",
        )
        .withColumn("should_train", F.col("new_records") >= threshold)
    )
