"""Find each camera's typical routes by k-means clustering of track start and end points.

All cameras are clustered at once, with each iteration joining and aggregating over their tracks. Each camera starts
with one centroid. Until it has enough, each Lloyd iteration also adds one, sampled as in k-means++.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_rows
from kerbsight.operators.detections import TRACK_KEY
from kerbsight.operators.tracking import get_track_endpoints

ROUTE_COLUMNS = ("start_x", "start_y", "end_x", "end_y")

_MEAN_ROUTE_SQL = f"array({', '.join(f'avg({name})' for name in ROUTE_COLUMNS)})"


def _nearest_centroid_sql(centroids_col: str, num_clusters: int) -> str:
    """Build SQL for the ``id`` and squared ``distance`` of the nearest of up to ``num_clusters`` centroids."""

    def candidate_sql(cluster_id: int) -> str:
        deltas = [
            f"({name} - get({centroids_col}, {cluster_id})[{axis}])"
            for axis, name in enumerate(ROUTE_COLUMNS)
        ]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        return f"struct(coalesce({distance}, double('inf')) AS distance, {cluster_id} AS id)"

    return f"least({', '.join(map(candidate_sql, range(max(num_clusters, 2))))})"


def _lloyd_step(
    tracks: DataFrame, cluster_state: DataFrame, num_clusters: int, tolerance: float
) -> DataFrame:
    """Mark cameras as stable if their fraction of reassigned tracks is within tolerance, and update the others.

    ``guides`` holds the previous centroids, which define the current cluster assignments, and ``centres`` holds the
    means of those clusters. ``guides`` is null for a camera that has just gained a centroid.
    """
    state_cols = ["camera_id", "wanted", "guides", "centres"]
    updated_state = (
        tracks.join(cluster_state.filter("NOT stable"), "camera_id")
        .withColumn("nearest", F.expr(_nearest_centroid_sql("centres", num_clusters)))
        .groupBy(*state_cols, "nearest.id")
        .agg(
            F.expr(f"{_MEAN_ROUTE_SQL} AS mean"),
            F.expr(
                f"max(struct(nearest.distance * luck, array({', '.join(ROUTE_COLUMNS)}) AS route)) AS drawn"
            ),
            F.expr(
                f"count_if(guides IS NULL OR {_nearest_centroid_sql('guides', num_clusters)}.id != nearest.id) AS misplaced"
            ),
            F.count("*").alias("tracks"),
        )
        .groupBy(*state_cols)
        .agg(
            F.expr("sort_array(collect_list(struct(id, mean))).mean AS means"),
            F.expr("max(drawn).route AS drawn"),
            (F.sum("misplaced") <= F.sum("tracks") * tolerance).alias("stable"),
        )
        .selectExpr(
            "camera_id",
            "wanted",
            "CASE WHEN stable THEN guides WHEN size(means) = wanted THEN centres END AS guides",
            "CASE WHEN stable THEN centres WHEN size(means) = wanted THEN means ELSE array_append(means, drawn) END",
            "stable",
        )
    )
    return lookup(
        cluster_state.filter("stable")
        .union(updated_state)
        .coalesce(tracks.sparkSession.sparkContext.defaultParallelism)
    )


def cluster_routes(
    boxes: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Assign each track of non-zero duration a per-camera ``route_id`` and its cluster's mean start and end points.

    No cluster is empty, and at most a ``tolerance`` fraction of each camera's tracks are closer to another cluster's
    centroid than to their own.
    """
    tracks = checkpoint_rows(
        get_track_endpoints(boxes)
        .filter("first.timestamp < last.timestamp")
        .selectExpr(
            *TRACK_KEY,
            "(first.x1 + first.x2) / 2 AS start_x",
            "first.y2 AS start_y",
            "(last.x1 + last.x2) / 2 AS end_x",
            "last.y2 AS end_y",
            # Weighted sampling key: maximizing weight * luck selects a track with probability proportional to weight.
            "-1 / ln((pmod(xxhash64(first.box_id), 1000000) + 0.5D) / 1000000) AS luck",
        )
    )
    cluster_state = lookup(
        tracks.groupBy("camera_id").agg(
            F.least(F.count_distinct(*ROUTE_COLUMNS), F.lit(num_clusters)).alias(
                "wanted"
            ),
            F.expr("CAST(NULL AS array<array<double>>) AS guides"),
            F.expr(f"array({_MEAN_ROUTE_SQL}) AS centres"),
            F.lit(False).alias("stable"),
        )
    )
    while not cluster_state.filter("NOT stable").isEmpty():
        cluster_state = _lloyd_step(tracks, cluster_state, num_clusters, tolerance)
    centroid_exprs = [
        f"centres[route_id][{axis}] AS {name}"
        for axis, name in enumerate(ROUTE_COLUMNS)
    ]
    return (
        tracks.join(cluster_state, "camera_id")
        .selectExpr(
            *TRACK_KEY,
            f"{_nearest_centroid_sql('guides', num_clusters)}.id AS route_id",
            "centres",
        )
        .selectExpr(*TRACK_KEY, "route_id", *centroid_exprs)
    )
