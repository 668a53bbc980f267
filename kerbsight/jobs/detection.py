"""Run object detection on archived images."""

from pyspark.sql import DataFrame

from kerbsight.imaging.detectors import DetectorLoader
from kerbsight.operators.archive import ARCHIVE_KEY
from kerbsight.operators.images import DETECTED_COLUMNS, with_detections
from kerbsight.sources.warehouse import Table, Warehouse

ARCHIVE_DETECTIONS = Table(
    "archive_detections",
    f"camera_id string, image_id string, {DETECTED_COLUMNS}",
    key=tuple(ARCHIVE_KEY),
)


def detect_in_archive(
    archive: DataFrame, load_detector: DetectorLoader, output: Warehouse
) -> DataFrame:
    """Write and return one row per record, with the detected boxes in ``found`` or the failure reason in ``error``."""
    output.replace(
        ARCHIVE_DETECTIONS,
        with_detections(archive.select(*ARCHIVE_KEY, "image"), load_detector),
    )
    return output.read(ARCHIVE_DETECTIONS)
