"""Streaming vehicle detection on camera images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.functions.text import image_bytes
from kerbsight.imaging.detectors import DetectorLoader
from kerbsight.operators.images import with_detections
from kerbsight.operators.messages import RECORD_KEY, parse_frames
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import (
    MicroBatch,
    StreamConfig,
    repartition_batch,
    start_foreach_batch,
)

LIVE_DETECTIONS = Table(
    "live_detections",
    "topic_partition int, log_offset bigint, camera_id string, status string, vehicles int, covered_share double, "
    "error string, batch string",
    key=tuple(RECORD_KEY),
    partition_by=("batch",),
)


def count_vehicles(records: DataFrame, load_detector: DetectorLoader) -> DataFrame:
    """Return the vehicle count and covered fraction of the image, or the error, for each non-corrupt record."""
    frames = parse_frames(records, with_image=True).filter("NOT corrupt")
    images = frames.select(
        *RECORD_KEY, "camera_id", image_bytes(F.col("image")).alias("image")
    )
    covered_pixels_sql = "aggregate(found, 0D, (sum, box) -> sum + box.pixels)"
    return with_detections(images, load_detector).selectExpr(
        *RECORD_KEY,
        "camera_id",
        """CASE WHEN error IS NULL THEN 'ok' WHEN image_status = 'missing' THEN 'no_image'
        WHEN image_status = 'broken' THEN 'bad_image' ELSE 'detector_failed' END AS status""",
        "if(error IS NULL, size(found), NULL) AS vehicles",
        f"if(error IS NULL, {covered_pixels_sql} / (width * height), NULL) AS covered_share",
        "error",
    )


def start_detecting(
    records: DataFrame,
    load_detector: DetectorLoader,
    output: Warehouse,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append the results of :func:`count_vehicles` to :data:`LIVE_DETECTIONS`.

    Per-image errors are recorded in the output; only a failure to load the detector stops the stream.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        output.append(
            LIVE_DETECTIONS,
            count_vehicles(repartition_batch(batch_df), load_detector),
            batch.label,
        )

    return start_foreach_batch(records, process_batch, schedule)
