"""Queries on images, detectors, training datasets and training runs."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.execution import checkpoint_rows
from kerbsight.functions.boxes import CORNERS, boxes_to_objects
from kerbsight.jobs import metrics
from kerbsight.jobs.detection import detect_in_archive
from kerbsight.models import vehicle_classes
from kerbsight.operators import archive, images
from kerbsight.operators.archive import ARCHIVE_KEY
from kerbsight.plans.inputs import (
    create_temp_warehouse,
    road_tables,
    read_repartitioned_table,
)
from kerbsight.sources.tables import read_table, resolve_table_path
from kerbsight.sources.warehouse import Warehouse


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived image's dimensions and mean colour, with a status that flags missing or corrupt images."""
    return images.with_mean_colour(
        read_repartitioned_table(spark, data_dir, "frame_archive")
    ).selectExpr(
        *ARCHIVE_KEY,
        "image_status AS status",
        "width",
        "height",
        "mean_red",
        "mean_green",
        "mean_blue"
    )


def box_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive's labelled boxes to corner coordinates in each image's pixel space."""
    return archive.extract_box_corners(
        read_repartitioned_table(spark, data_dir, "frame_archive")
    )


def learn_vehicle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the archive's labelled boxes, and return its predictions for the holdout set."""
    warehouse = create_temp_warehouse(spark, "vehicle-classes")
    archive_df = vehicle_classes.with_holdout_flag(
        read_repartitioned_table(spark, data_dir, "frame_archive").drop("captured_at")
    )
    examples_df = checkpoint_rows(vehicle_classes.build_box_examples(archive_df))
    warehouse.replace(
        vehicle_classes.CLASS_MODEL,
        vehicle_classes.fit_class_model(examples_df.filter("NOT held_out")),
    )
    model_df = warehouse.read(vehicle_classes.CLASS_MODEL)
    predictions_df = vehicle_classes.with_predicted_class(
        examples_df.filter("held_out"), model_df
    )
    return predictions_df.select(
        *ARCHIVE_KEY, "object_idx", "class_id", "predicted_class", "score"
    )
