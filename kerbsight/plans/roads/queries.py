"""Queries on road geometry and camera calibration."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators import detections, geometry
from kerbsight.plans import inputs
from kerbsight.sources.tables import read_table
from kerbsight.sources.warehouse import Table

UNREADABLE_GEOMETRY = Table("unreadable_geometry", "geometry_file string")


def road_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotated shape with its label, bounds and area. Unreadable files are logged to a separate table."""
    files_df = read_table(spark, data_dir, "road_geometry")
    inputs.create_temp_warehouse(spark, "road-shapes").replace(
        UNREADABLE_GEOMETRY, geometry.find_unreadable_files(files_df)
    )
    return geometry.road_shapes(files_df)


def camera_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's shapes, flagging those used as road by the live monitor and by the batch reports."""
    return geometry.get_camera_shapes(*inputs.road_tables(spark, data_dir)).select(
        "camera_id",
        "shape_idx",
        "geometry_file",
        "label",
        "point_count",
        "used_live",
        "used_batch",
    )


def road_pixel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the road pixels in each camera's frame. The live monitor uses this as the road area."""
    return geometry.compute_road_pixel_areas(*inputs.road_tables(spark, data_dir))


def road_union_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact union area of each camera's road polygons. The batch reports use this as the road area."""
    return geometry.compute_road_unions(*inputs.road_tables(spark, data_dir)).drop(
        "borders"
    )


def road_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each detected box with its camera's road."""
    return inputs.load_boxes_with_road_overlap(spark, data_dir).select(
        "box_id", "camera_id", "bbox_area", "overlap_area"
    )


def ground_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each detected box to ground coordinates in metres, using both the shared and per-camera homography."""
    points_df = detections.with_ground_point(inputs.boxes(spark, data_dir))
    return detections.with_calibrated_point(
        points_df, read_table(spark, data_dir, "cameras")
    ).select(
        "box_id", "world_x", "world_y", "calibrated_x", "calibrated_y", "own_matrix"
    )
