"""Column expressions for vehicle bounding boxes.

An *object* is a struct of ``class_id`` and ``bbox``, where ``bbox`` is [centre x, centre y, width, height] normalised
to the image size. *Corners* are a struct of ``x1``, ``y1``, ``x2`` and ``y2`` in pixels, with y increasing downwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbsight.functions.numbers import is_finite_array, truncate
from kerbsight.settings import (
    FRAME_HEIGHT,
    FRAME_WIDTH,
    MONITOR_CLASSES,
    SHARED_HOMOGRAPHY,
)

CORNERS = ("x1", "y1", "x2", "y2")
_PIXEL_SCALE = (FRAME_WIDTH, FRAME_HEIGHT, FRAME_WIDTH, FRAME_HEIGHT)


def class_name(
    class_id: Column | str, names: Sequence[str] = MONITOR_CLASSES
) -> Column:
    """Map a class id to its name, or to ``other`` if the id is unknown or null."""
    return F.coalesce(F.get(F.lit(list(names)), class_id), F.lit("other"))


def has_box(item: Column) -> Column:
    """Check whether an object has a non-empty ``bbox``."""
    return F.array_size(item["bbox"]) > 0


def is_malformed(item: Column) -> Column:
    """Check whether an object is null or has a non-empty ``bbox`` that is not four finite numbers. Never null."""
    return item.isNull() | (
        has_box(item) & ~is_finite_array(item["bbox"], 4)
    ).eqNullSafe(True)


def validity(objects: Column | str) -> Column:
    """Return ``ERROR`` if any object is malformed, ``OK`` if there are objects, and ``EMPTY`` otherwise."""
    return (
        F.when(F.exists(objects, is_malformed), "ERROR")
        .when(F.array_size(objects) > 0, "OK")
        .otherwise("EMPTY")
    )


def bbox_value_to_pixels(bbox: Column, index: int) -> Column:
    """Scale one ``bbox`` value to the full frame and truncate it to whole pixels.

    The value is widened to double first, so a width of 0.7 gives 895.
    """
    return truncate(F.get(bbox, index) * float(_PIXEL_SCALE[index]))


def are_valid_label_rows(boxes: Column | str) -> Column:
    """Check whether every stored box starts with five finite numbers. True for a null or empty array."""
    return F.coalesce(
        F.forall(boxes, lambda box: is_finite_array(F.slice(box, 1, 5), 5)), F.lit(True)
    )


def boxes_to_objects(boxes: Column | str) -> Column:
    """Convert stored [class, x, y, w, h] rows to objects. Null input gives an empty array."""

    def to_object(box: Column) -> Column:
        return F.struct(
            F.get(box, 0).try_cast("int").alias("class_id"),
            F.slice(box, 2, 4).alias("bbox"),
        )

    return F.coalesce(F.transform(boxes, to_object), F.array())


def box_corners(
    bbox: Column, width: Column | int = FRAME_WIDTH, height: Column | int = FRAME_HEIGHT
) -> Column:
    """Convert a ``bbox`` to pixel corners for the given image size, without truncating or clipping."""
    x, y, w, h = (F.get(bbox, index) for index in range(4))
    half_w, half_h = w / 2.0, h / 2.0
    coords = (
        (x - half_w) * width,
        (y - half_h) * height,
        (x + half_w) * width,
        (y + half_h) * height,
    )
    return F.struct(*[coord.alias(name) for coord, name in zip(coords, CORNERS)])


def intersection_over_union(a: Column, b: Column) -> Column:
    """Compute the IoU of two corner structs, from 0 to 1. Returns 0 unless both have finite, positive sides."""
    ax1, ay1, ax2, ay2 = (a[name] for name in CORNERS)
    bx1, by1, bx2, by2 = (b[name] for name in CORNERS)
    width = F.least(ax2, bx2) - F.greatest(ax1, bx1)
    height = F.least(ay2, by2) - F.greatest(ay1, by1)
    intersection = width * height
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - intersection
    zero = F.lit(0.0)
    return F.coalesce(
        F.when(
            (width > 0) & (height > 0), F.nanvl(F.try_divide(intersection, union), zero)
        ),
        zero,
    )


def project_to_ground(
    u: Column, v: Column, matrix: Sequence[Column | float] = SHARED_HOMOGRAPHY
) -> tuple[Column, Column]:
    """Project a pixel to ground metres using a row-major 3 x 3 homography. Both values are null on the horizon."""
    x, y, w = (
        u * matrix[offset] + v * matrix[offset + 1] + matrix[offset + 2]
        for offset in (0, 3, 6)
    )
    return F.try_divide(x, w), F.try_divide(y, w)
