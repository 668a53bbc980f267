"""Image operators. They run as Arrow UDFs in the stage that reads the images, so image bytes are never shuffled."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from kerbsight.imaging.decoding import (
    BrokenImage,
    checked_size,
    decode_image,
    size_and_colour,
)
from kerbsight.imaging.detectors import Detector, DetectorLoader, Found
from kerbsight.settings import FRAME_HEIGHT, FRAME_WIDTH

_SIZE_FIELDS = [("width", pa.int32()), ("height", pa.int32())]
_COLOUR_FIELDS = [
    (f"mean_{channel}", pa.float64()) for channel in ("red", "green", "blue")
]
_BOX_MEASURES = ("confidence", "x1", "y1", "x2", "y2", "pixels")
DETECTED_COLUMNS = (
    "width int, height int, error string, "
    f"found array<struct<class_id int, {' double, '.join(_BOX_MEASURES)} double>>"
)

JPEG_CONFIG_KEY = "spark.kerbsight.images.jpeg"

# Number of decoded pixels a task buffers before running the detector.
_MAX_STACK_PIXELS = 1 << 20


def is_jpeg_enabled(df: DataFrame) -> bool:
    """Return whether the session enables :data:`JPEG_CONFIG_KEY`. If not, every executor treats JPEGs as broken."""
    return df.sparkSession.conf.get(JPEG_CONFIG_KEY, "false").lower() == "true"


def _with_image_result(
    frames: DataFrame, func: Callable, result_type: DataType | str
) -> DataFrame:
    """Apply ``func`` to ``image`` as an Arrow UDF and replace the column with the result fields and ``image_status``."""
    # Marked non-deterministic so that the optimizer does not evaluate the UDF again for a filter on its result.
    result = F.arrow_udf(func, result_type).asNondeterministic()("image")
    status = "CASE WHEN _result.width IS NOT NULL THEN 'ok' WHEN length(image) > 0 THEN 'broken' ELSE 'missing' END"
    passthrough_cols = "* EXCEPT (image, _result)"
    return frames.withColumn("_result", result).selectExpr(
        passthrough_cols, "_result.*", f"{status} AS image_status"
    )


def _with_image_properties(
    frames: DataFrame, extract_properties: Callable[..., tuple | None], fields: list
) -> DataFrame:
    jpeg = is_jpeg_enabled(frames)

    def describe(images: pa.Array) -> pa.Array:
        return pa.array(
            (extract_properties(image, jpeg) for image in images.to_pylist()),
            pa.struct(fields),
        )

    return _with_image_result(frames, describe, from_arrow_type(pa.struct(fields)))


def with_image_size(frames: DataFrame) -> DataFrame:
    """Replace ``image`` with its ``width``, ``height`` and ``image_status`` (``ok``, ``missing`` or ``broken``)."""
    return _with_image_properties(frames, checked_size, _SIZE_FIELDS)


def with_mean_colour(frames: DataFrame) -> DataFrame:
    """Like :func:`with_image_size`, but also add ``mean_red``, ``mean_green`` and ``mean_blue``."""
    return _with_image_properties(
        frames, size_and_colour, _SIZE_FIELDS + _COLOUR_FIELDS
    )


def decode_image_stacks(
    images: list, sizes: np.ndarray, errors: list, jpeg: bool
) -> Iterator[dict[int, np.ndarray]]:
    """Decode images and yield stacks of the same shape, keyed by row index. Fills ``sizes`` and ``errors`` in place."""
    stacks_by_shape: dict[tuple, dict[int, np.ndarray]] = {}
    buffered_pixels = 0
    for row_idx, data in enumerate(images):
        try:
            pixels = decode_image(data or b"", jpeg)
        except BrokenImage as error:
            errors[row_idx] = str(error) if data else "no image"
            continue
        sizes[row_idx] = pixels.shape[1::-1]
        stacks_by_shape.setdefault(pixels.shape, {})[row_idx] = pixels
        buffered_pixels += pixels.size // 3
        if buffered_pixels >= _MAX_STACK_PIXELS:
            yield from stacks_by_shape.values()
            stacks_by_shape, buffered_pixels = {}, 0
    yield from stacks_by_shape.values()


def _detect_with_fallback(
    detector: Detector, stack: dict[int, np.ndarray], errors: list
) -> Iterator[Found]:
    """Run the detector on a stack. On failure, retry each image individually so that only failing images are skipped."""
    try:
        detections = detector(np.stack(list(stack.values())))
        yield detections._replace(
            image=np.array(list(stack))[np.asarray(detections.image, int)]
        )
    except MemoryError:
        raise
    except Exception as error:
        for row_idx, pixels in stack.items():
            if len(stack) == 1:
                errors[row_idx] = f"{type(error).__name__}: {error}"
            else:
                yield from _detect_with_fallback(detector, {row_idx: pixels}, errors)


def _build_box_lists(results: list[Found], num_rows: int) -> pa.Array:
    """Combine a batch's detector results into an Arrow array with one list of boxes per row."""
    table = np.vstack(
        [
            np.empty((0, 2 + len(_BOX_MEASURES))),
            *[np.column_stack(r) for r in results if len(r.image)],
        ]
    )
    row_idx, class_id, *measures = table[np.argsort(table[:, 0], kind="stable")].T
    boxes = pa.StructArray.from_arrays(
        [class_id.astype(np.int32), *measures], ["class_id", *_BOX_MEASURES]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32), boxes
    )


def with_detections(frames: DataFrame, load_detector: DetectorLoader) -> DataFrame:
    """Replace ``image`` with its detected boxes (``found``), ``width``, ``height``, ``image_status`` and ``error``.

    A frame that cannot be decoded, or on which the detector fails, has an error and no boxes. Failure to load the
    detector fails the job.
    """
    jpeg = is_jpeg_enabled(frames)

    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = load_detector()
        for images in batches:
            sizes, errors = np.zeros((len(images), 2), np.int32), [None] * len(images)
            stacks = decode_image_stacks(images.to_pylist(), sizes, errors, jpeg)
            box_lists = _build_box_lists(
                [
                    result
                    for stack in stacks
                    for result in _detect_with_fallback(detector, stack, errors)
                ],
                len(images),
            )
            width, height = (
                pa.array(dimension, mask=dimension == 0) for dimension in sizes.T
            )
            yield pa.StructArray.from_arrays(
                [width, height, pa.array(errors, pa.string()), box_lists],
                ["width", "height", "error", "found"],
            )

    return _with_image_result(frames, detect, DETECTED_COLUMNS)


def explode_detections(detections: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per detected box, with its index within the frame as ``object_idx``."""
    return detections.selectExpr(
        *keys, "posexplode(found) AS (object_idx, box)"
    ).select(*keys, "object_idx", "box.*")


def scale_to_full_frame(detections: DataFrame) -> DataFrame:
    """Scale the corners in ``found`` from image coordinates to the full-frame ones used by roads and calibrations."""
    scaled_boxes = f"""transform(found, box -> struct(
        box.class_id, box.confidence,
        box.x1 * {FRAME_WIDTH} / width AS x1, box.y1 * {FRAME_HEIGHT} / height AS y1,
        box.x2 * {FRAME_WIDTH} / width AS x2, box.y2 * {FRAME_HEIGHT} / height AS y2))"""
    return detections.withColumn("found", F.expr(scaled_boxes))
