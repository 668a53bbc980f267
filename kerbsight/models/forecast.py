"""Forecast vehicle counts per camera from network-wide daily seasonality and camera-specific effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.detections import FRAME_KEY

# (Grouping keys, shrinkage) per effect, in fitting order. Shrinkage is the sample size at which an effect is halved.
_EFFECTS = ((["hour"], 2), (["camera_id"], 4), (["camera_id", "hour"], 16))


def build_hourly_examples(boxes: DataFrame) -> DataFrame:
    """Return the mean number of vehicles per frame for each camera and hour with at least one detection."""
    return (
        boxes.groupBy(*FRAME_KEY)
        .count()
        .groupBy(
            "camera_id", times.period_start("timestamp", times.HOUR).alias("hour_start")
        )
        .agg(F.avg("count").alias("vehicles_per_frame"))
    )


def split_by_date(
    examples: DataFrame, test_fraction: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets, holding out the latest ``test_fraction`` of dates (rounded up)."""
    date = times.utc_date("hour_start")
    dates = examples.agg(F.sort_array(F.collect_set(date), asc=False).alias("dates"))
    cutoff_date = dates.select(
        F.get("dates", F.ceil(F.size("dates") * test_fraction).cast("int") - 1)
    ).scalar()
    return examples.filter(date < cutoff_date), examples.filter(date >= cutoff_date)


def forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows of ``camera_id`` and ``hour_start``. It is null only if ``history`` is empty.

    The forecast is a baseline multiplied by factors for the hour of day, the camera and their interaction. Factors
    with few examples shrink towards 1, so an unseen camera falls back to the network-wide hourly profile.
    """
    hour = times.utc_hour("hour_start")
    log_baseline = history.agg(F.avg(F.log("vehicles_per_frame"))).first()[0]
    residuals = history.select(
        "camera_id",
        hour.alias("hour"),
        (F.log("vehicles_per_frame") - log_baseline).alias("rest"),
    )
    estimates = targets.withColumns(
        {"hour": hour, "estimate": F.lit(log_baseline).cast("double")}
    )
    for keys, shrinkage in _EFFECTS:
        effects = residuals.groupBy(*keys).agg(
            (F.sum("rest") / (F.count("*") + shrinkage)).alias("effect")
        )
        residuals = residuals.join(effects, keys).selectExpr(
            "camera_id", "hour", "rest - effect AS rest"
        )
        estimates = estimates.join(effects, keys, "left").selectExpr(
            "* EXCEPT (estimate, effect)", "estimate + coalesce(effect, 0) AS estimate"
        )
    return estimates.select(
        *targets.columns, F.round(F.exp("estimate"), 6).alias("predicted")
    )
