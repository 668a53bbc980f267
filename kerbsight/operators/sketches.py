"""Approximate aggregations using bounded-size sketches, for low-latency dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.functions import times
from kerbsight.operators.congestion import rollup_level
from kerbsight.operators.detections import IS_TRACKED, TRACK_KEY, track_speeds


def vehicle_sketches(boxes: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of distinct tracks per day and camera.

    At the default precision, each sketch is at most 16 KB and has a relative error of about 0.8%.
    """
    return (
        boxes.filter(IS_TRACKED)
        .groupBy(times.utc_date("timestamp").alias("date"), "camera_id")
        .agg(
            F.count("*").alias("boxes"),
            F.hll_sketch_agg(F.xxhash64(*TRACK_KEY), precision_bits).alias("sketch"),
        )
    )


def estimate_vehicle_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`vehicle_sketches` into estimates per camera and day, per day, and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.rollup("date", "camera_id")
        .agg(
            rollup_level(),
            F.sum("boxes").alias("boxes"),
            estimate.alias("approx_vehicles"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def speed_percentiles(boxes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 85th-percentile speed of moving tracks per camera and class.

    The relative rank error is at most 1/``accuracy``.
    """
    return (
        track_speeds(boxes)
        .filter("avg_speed > 0")
        .groupBy("camera_id", "class_id")
        .agg(
            F.count("*").alias("tracks"),
            F.percentile_approx("avg_speed", [0.5, 0.85], accuracy).alias("kmh"),
        )
        .selectExpr(
            "camera_id", "class_id", "tracks", "kmh[0] AS p50_kmh", "kmh[1] AS p85_kmh"
        )
    )
