"""Input and output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.execution import repartition_small_scan
from kerbsight.operators import geometry, reports
from kerbsight.operators.detections import filter_valid_boxes
from kerbsight.session import new_temp_path
from kerbsight.sources.tables import read_table, stream_table
from kerbsight.sources.warehouse import Warehouse


def create_temp_warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    """Create an empty warehouse in the cluster's shared directory."""
    return Warehouse(spark, new_temp_path(spark, prefix))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning small scans to parallelise expensive per-row work."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table as a stream, repartitioned like :func:`read_repartitioned_table`.

    The table is read in a single micro-batch because its files have no guaranteed order.
    """
    return repartition_small_scan(
        stream_table(spark, data_dir, table_name, bytes_per_batch=None),
        like=read_table(spark, data_dir, table_name),
    )


def road_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the camera registry and road geometry tables."""
    return read_table(spark, data_dir, "cameras"), read_table(
        spark, data_dir, "road_geometry"
    )


def road_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-camera road pixel lookup used by the live monitor."""
    return geometry.build_road_pixel_lookup(*road_tables(spark, data_dir))


def roads(spark: SparkSession, data_dir: str) -> geometry.RoadLookup:
    """Build the per-camera road geometry lookup used by the batch reports."""
    return geometry.build_road_lookup(*road_tables(spark, data_dir))


def boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid detector boxes."""
    return filter_valid_boxes(read_table(spark, data_dir, "detector_boxes"))


def load_boxes_with_road_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid detector boxes and add their road overlap."""
    raw_boxes = repartition_small_scan(
        read_table(spark, data_dir, "detector_boxes"), task_bytes=2 << 20
    )
    return geometry.with_road_overlap(
        filter_valid_boxes(raw_boxes), roads(spark, data_dir)
    )


def load_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road occupancy for every frame with at least one valid box."""
    return reports.frame_occupancy(load_boxes_with_road_overlap(spark, data_dir))
