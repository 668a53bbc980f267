"""Road geometry: annotated polygons, road area per camera and box-road overlap.

Road area is measured in two ways. The live monitor counts the pixels covered by shapes labelled as road. The batch
reports use the exact area of the union of all polygons, regardless of label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import (
    BROADCAST_LIMIT_BYTES,
    lookup,
    checkpoint_with_size,
    with_columns_evaluated_once,
)
from kerbsight.functions.boxes import CORNERS
from kerbsight.functions.numbers import is_finite_array
from kerbsight.functions.text import parse_json_object
from kerbsight.imaging import polygons
from kerbsight.settings import FRAME_HEIGHT, FRAME_WIDTH

SHAPES_FIELD = "shapes array<struct<label string, points array<array<double>>>>"
ROAD_LABEL = "road"

# Defaults for cameras without a geometry file, used by the live monitor and the batch reports respectively.
DEFAULT_ROAD_PIXELS = FRAME_WIDTH * FRAME_HEIGHT
DEFAULT_ROAD_AREA = 1.0

# Overlaps smaller than this, in square pixels, are treated as rounding error.
MIN_ROAD_OVERLAP = 0.001

# Shoelace formula: twice the signed area of the polygon defined by `points`.
_SHOELACE_AREA_SQL = """
    aggregate(
        zip_with(points, concat(slice(points, 2, point_count), slice(points, 1, 1)),
            (a, b) -> a[0] * b[1] - b[0] * a[1]),
        0D, (sum, term) -> sum + term)
"""


def parse_geometry(files: DataFrame) -> DataFrame:
    """Parse each geometry file's ``shapes``. Malformed files get ``readable = false`` and no shapes instead of failing."""
    parsed = with_columns_evaluated_once(
        files, document=parse_json_object(F.col("json_text"), SHAPES_FIELD)
    )
    shapes = F.coalesce("document.shapes", F.array())
    has_invalid_shape = F.exists(
        shapes,
        lambda shape: shape.isNull()
        | F.exists(shape["points"], lambda p: ~is_finite_array(p, 2)),
    )
    is_readable = F.isnotnull("document") & ~has_invalid_shape.eqNullSafe(True)
    return parsed.select(
        "geometry_file",
        is_readable.alias("readable"),
        F.when(is_readable, shapes).otherwise(F.array()).alias("shapes"),
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the geometry files that do not parse as a JSON object with a list of shapes made of coordinate pairs."""
    return parse_geometry(files).filter("NOT readable").select("geometry_file")


def explode_shapes(files: DataFrame) -> DataFrame:
    """Return one row per shape, with its index in the file, label and points."""
    return (
        parse_geometry(files)
        .select("geometry_file", F.posexplode("shapes").alias("shape_idx", "shape"))
        .selectExpr(
            "geometry_file",
            "shape_idx",
            "shape.*",
            "coalesce(array_size(shape.points), 0) AS point_count",
        )
    )


def road_shapes(files: DataFrame) -> DataFrame:
    """Return one row per shape, with its bounding box and polygon area."""
    return explode_shapes(files).selectExpr(
        "geometry_file",
        "shape_idx",
        "label",
        "point_count",
        "array_min(transform(points, p -> p[0])) AS min_x",
        "array_min(transform(points, p -> p[1])) AS min_y",
        "array_max(transform(points, p -> p[0])) AS max_x",
        "array_max(transform(points, p -> p[1])) AS max_y",
        f"if(point_count < 3, 0D, abs({_SHOELACE_AREA_SQL}) / 2) AS area",
    )


def get_camera_shapes(cameras: DataFrame, files: DataFrame) -> DataFrame:
    """Return each camera's road shapes, flagged as used by the live monitor, the batch reports, or both."""
    label = F.col("label")
    return (
        cameras.select("camera_id", "geometry_file")
        .join(explode_shapes(files), "geometry_file")
        .withColumns(
            {
                "used_live": label.eqNullSafe(ROAD_LABEL)
                | label.eqNullSafe(F.col("camera_id")),
                "used_batch": F.col("point_count") >= 3,
            }
        )
        .filter("used_live OR used_batch")
    )


def _count_pixels(roads: pa.Array) -> pa.Array:
    counts = [
        polygons.count_covered_pixels(outlines or [], FRAME_WIDTH, FRAME_HEIGHT)
        for outlines in roads.to_pylist()
    ]
    return pa.array(counts, pa.int32())


def compute_road_pixel_areas(cameras: DataFrame, files: DataFrame) -> DataFrame:
    """Count the pixels on or inside each camera's road shapes; use the whole frame (``is_default``) if there are none."""
    outlines = F.expr(
        f"array_compact(filter(shapes, shape -> shape.label IN ('{ROAD_LABEL}', camera_id)).points)"
    )
    return (
        cameras.join(parse_geometry(files), "geometry_file", "left")
        .select("camera_id", F.arrow_udf(_count_pixels, "int")(outlines).alias("px"))
        .selectExpr(
            "camera_id",
            f"if(px = 0, {DEFAULT_ROAD_PIXELS}, px) AS road_px",
            "px = 0 AS is_default",
        )
    )


def build_road_pixel_lookup(cameras: DataFrame, files: DataFrame) -> DataFrame:
    """Return :func:`compute_road_pixel_areas` as a lookup table for joining to frames."""
    return lookup(
        compute_road_pixel_areas(cameras, files).select("camera_id", "road_px")
    )


def _union_polygons(roads: pa.Array) -> pa.Array:
    boundaries = [polygons.union_boundary(outlines) for outlines in roads.to_pylist()]
    areas = pa.array(map(polygons.enclosed_area, boundaries), pa.float64())
    serialized = pa.array(map(np.ndarray.tobytes, boundaries), pa.binary())
    return pa.StructArray.from_arrays([areas, serialized], ["area", "borders"])


def compute_road_unions(cameras: DataFrame, files: DataFrame) -> DataFrame:
    """Return each camera's ``polygons`` count, and the exact ``road_area`` and serialized ``borders`` of their union.

    The area is 1 for a camera without a file and 0 for a file without polygons. The union is computed once per file.
    """
    unions = (
        parse_geometry(files)
        .selectExpr(
            "geometry_file",
            "filter(shapes.points, points -> array_size(points) >= 3) AS outlines",
        )
        .withColumn(
            "united",
            F.arrow_udf(_union_polygons, "area double, borders binary")("outlines"),
        )
        .selectExpr("geometry_file", "size(outlines) AS polygons", "united.*")
    )
    return cameras.join(unions, "geometry_file", "left").selectExpr(
        "camera_id",
        "coalesce(polygons, 0) AS polygons",
        f"CASE WHEN polygons IS NULL THEN {DEFAULT_ROAD_AREA}D WHEN area > 1e-7 THEN area ELSE 0D END AS road_area",
        "borders",
    )


@dataclass(frozen=True)
class RoadLookup:
    """Per-camera ``road_area`` and ``road``: a key into ``outlines`` if broadcast, otherwise the serialized boundary."""

    cameras: DataFrame
    outlines: Broadcast | None


def build_road_lookup(
    cameras: DataFrame, files: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> RoadLookup:
    """Prepare :func:`compute_road_unions` for clipping, broadcasting the result if it fits within ``limit_bytes``."""
    unions = compute_road_unions(cameras, files).drop("polygons")
    unions, size_bytes = checkpoint_with_size(
        unions.withColumn("road", F.monotonically_increasing_id())
    )
    if size_bytes > limit_bytes:
        return RoadLookup(
            unions.withColumn("road", F.col("borders")).drop("borders"), None
        )
    outlines = dict(unions.select("road", "borders").collect())
    return RoadLookup(
        F.broadcast(unions.drop("borders")),
        cameras.sparkSession.sparkContext.broadcast(outlines),
    )


def with_road_overlap(boxes: DataFrame, roads: RoadLookup) -> DataFrame:
    """Add each box's ``bbox_area``, its ``overlap_area`` with the camera's road, and the ``road_area``.

    Boxes are clipped within their partition by a vectorized Arrow UDF, which is several times faster than
    higher-order array functions.
    """
    outlines = roads.outlines

    def compute_overlap(
        x1: pa.Array, y1: pa.Array, x2: pa.Array, y2: pa.Array, road: pa.Array
    ) -> pa.Array:
        p1, p2 = np.array([x1, y1]), np.array([x2, y2])
        encoded = road.dictionary_encode(null_encoding="encode")
        keys = encoded.dictionary.to_pylist()
        serialized = map(outlines.value.get, keys) if outlines else keys
        boundaries = [
            np.frombuffer(buffer or b"").reshape(-1, 4) for buffer in serialized
        ]
        corners = np.vstack([np.minimum(p1, p2), np.maximum(p1, p2)])
        return pa.array(
            polygons.intersection_areas(corners, boundaries, encoded.indices.to_numpy())
        )

    return (
        boxes.join(roads.cameras, "camera_id", "left")
        .withColumn("_shared", F.arrow_udf(compute_overlap, "double")(*CORNERS, "road"))
        .selectExpr("*", "(x2 - x1) * (y2 - y1) AS bbox_area")
        .selectExpr(
            "* EXCEPT (road, _shared, road_area)",
            f"if(_shared >= {MIN_ROAD_OVERLAP}D, least(_shared, abs(bbox_area), road_area), 0D) AS overlap_area",
            f"coalesce(road_area, {DEFAULT_ROAD_AREA}D) AS road_area",
        )
    )
