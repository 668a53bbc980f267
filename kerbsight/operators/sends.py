"""Latency statistics for cameras publishing frames to the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import checkpoint_rows
from kerbsight.functions import times
from kerbsight.functions.numbers import is_finite, total
from kerbsight.operators.ordered import with_balanced_chunk, with_preceding_aggregates

# Send durations, in seconds, above which a send counts as blocked or flagged.
BLOCKED_THRESHOLD = 0.05
FLAGGED_THRESHOLD = 0.2

PERCENTILES = (50, 95, 99)


def _filter_finite_durations(sends: DataFrame) -> DataFrame:
    return sends.filter(is_finite("send_seconds"))


def _duration_aggregates(blocked_threshold: float) -> list[Column]:
    duration = F.col("send_seconds")
    blocked_duration = F.when(duration > blocked_threshold, duration)
    return [
        *[
            F.expr(f"coalesce({agg_func}(send_seconds), 0) AS {agg_func}_seconds")
            for agg_func in ("avg", "min", "max")
        ],
        F.count(blocked_duration).alias("frames_blocked"),
        total(blocked_duration).alias("blocked_seconds"),
        F.try_divide(F.count(blocked_duration) * 100, F.count("*")).alias(
            "blocked_pct"
        ),
    ]


def camera_send_stats(
    sends: DataFrame,
    blocked_threshold: float = BLOCKED_THRESHOLD,
    flagged_threshold: float = FLAGGED_THRESHOLD,
) -> DataFrame:
    """Compute send latency statistics and counts of blocked and flagged sends per camera."""
    flagged_count = F.count_if(F.col("send_seconds") > flagged_threshold)
    return (
        _filter_finite_durations(sends)
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("total_frames"),
            *_duration_aggregates(blocked_threshold),
            flagged_count.alias("frames_flagged"),
        )
    )


def overall_send_stats(
    sends: DataFrame, blocked_threshold: float = BLOCKED_THRESHOLD
) -> DataFrame:
    """Return one row of throughput, send latency and blocking statistics across all cameras."""
    span_seconds = times.seconds_between(F.min("sent_at"), F.max("sent_at"))
    return _filter_finite_durations(sends).agg(
        F.count_distinct("camera_id").alias("total_cameras"),
        F.count("*").alias("total_frames"),
        F.coalesce(span_seconds, F.lit(0.0)).alias("span_seconds"),
        F.try_divide(F.count("*"), span_seconds).alias("frames_per_second"),
        *_duration_aggregates(blocked_threshold),
    )


def exact_percentiles(sends: DataFrame) -> DataFrame:
    """Return one row of exact send latency percentiles, taken at the zero-based sorted positions floor(n * p).

    The log is scanned once to count each distinct value. Positions come from a distributed cumulative sum, so no single
    task has to hold all the values.
    """
    order_cols = ["send_seconds"]
    value_counts = checkpoint_rows(
        _filter_finite_durations(sends)
        .groupBy(*order_cols)
        .agg(F.count("*").alias("sends"))
    )
    chunked = with_balanced_chunk(value_counts, order_cols)
    positions = with_preceding_aggregates(
        chunked, [], order_cols, F.col("chunk"), faster=(F.sum, F.col("sends"))
    )
    positions = positions.withColumn("n", value_counts.agg(F.sum("sends")).scalar())
    percentile_exprs = [
        F.expr(
            f"coalesce(min(send_seconds) FILTER (WHERE reached > n * {p} div 100), 0) AS p{p}_seconds"
        )
        for p in PERCENTILES
    ]
    cumulative_counts = positions.selectExpr(
        "*", "coalesce(faster, 0) + sends AS reached"
    )
    return cumulative_counts.agg(
        total("sends").alias("total_frames"), *percentile_exprs
    )


def approx_percentiles(sends: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate send latency percentiles per camera, with a relative rank error of at most 1/``accuracy``."""
    estimates = F.percentile_approx(
        "send_seconds", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        _filter_finite_durations(sends)
        .groupBy("camera_id")
        .agg(F.count("*").alias("total_frames"), estimates.alias("at"))
        .selectExpr(
            "camera_id",
            "total_frames",
            *[f"at[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)],
        )
    )
