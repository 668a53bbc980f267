"""Linear speed-density model for each camera (Greenshields, 1935)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times


def fit_speed_density(
    tracks: DataFrame,
    occupancy: DataFrame,
    min_examples: int = 3,
    min_density_range: float = 1.0,
) -> DataFrame:
    """Fit a least-squares regression of mean moving speed on mean road occupancy per camera, using per-minute means.

    The intercept is the free-flow speed, and the fitted speed reaches zero at ``jam_density_pct``. Cameras with too
    few minutes of data or too little variation in occupancy are omitted.
    """
    minute_key = ["camera_id", "batch_group"]
    speeds = (
        tracks.filter("avg_speed > 0")
        .groupBy(*minute_key)
        .agg(F.avg("avg_speed").alias("speed"))
    )
    densities = (
        occupancy.filter("density_pct IS NOT NULL")
        .withColumn("batch_group", times.tracking_minute("timestamp"))
        .groupBy(*minute_key)
        .agg(F.avg("density_pct").alias("density"))
    )
    return (
        speeds.join(densities, minute_key)
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("examples"),
            F.regr_intercept("speed", "density").alias("free_flow_kmh"),
            F.regr_slope("speed", "density").alias("slope"),
            F.expr(
                "if(min(speed) = max(speed), NULL, regr_r2(speed, density)) AS r_squared"
            ),
            F.expr("max(density) - min(density) AS density_range"),
        )
        .filter(
            (F.col("examples") >= min_examples)
            & (F.col("density_range") >= min_density_range)
        )
        .selectExpr(
            "* EXCEPT (density_range)",
            "if(slope < 0, -free_flow_kmh / slope, NULL) AS jam_density_pct",
        )
    )
