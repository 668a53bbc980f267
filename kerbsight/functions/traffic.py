"""Per-frame metrics for the live monitor: counts, covered area, status and speeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbsight.functions.boxes import has_box, bbox_value_to_pixels
from kerbsight.settings import CLASS_IDS, DEFAULT_RULES, MonitorRules

# Alert message by status. Statuses not listed here have no alert.
ALERT_MESSAGES = {"JAMMED": "Jammed!", "CROWDED": "Crowded!", "ERROR": "Invalid frame"}


def class_ids_with_boxes(objects: Column | str) -> Column:
    """Return the class ids of the objects that have a bounding box."""
    return F.coalesce(F.filter(objects, has_box)["class_id"], F.array())


def class_count(class_ids: Column | str, class_id: int) -> Column:
    """Count the occurrences of ``class_id`` in an array from :func:`class_ids_with_boxes`."""
    return F.array_size(class_ids) - F.array_size(F.array_remove(class_ids, class_id))


def class_centres(objects: Column | str) -> Column:
    """Return the box centres (``cx``, ``cy``) in whole pixels for each known class, indexed by class id."""

    def to_centre(obj: Column) -> Column:
        bbox = obj["bbox"]
        return F.struct(
            bbox_value_to_pixels(bbox, 0).alias("cx"),
            bbox_value_to_pixels(bbox, 1).alias("cy"),
        )

    def get_centres(class_id: Column) -> Column:
        return F.transform(
            F.filter(objects, lambda obj: (obj["class_id"] == class_id) & has_box(obj)),
            to_centre,
        )

    return F.transform(F.lit(list(CLASS_IDS)), get_centres)


def total_box_area(objects: Column | str) -> Column:
    """Sum the areas of all boxes in whole pixels, regardless of position or class."""
    zero = F.lit(0.0)

    def add_area(acc: Column, obj: Column) -> Column:
        bbox = obj["bbox"]
        return acc + F.coalesce(
            bbox_value_to_pixels(bbox, 2) * bbox_value_to_pixels(bbox, 3), zero
        )

    return F.coalesce(F.aggregate(objects, zero, add_area), zero)


def congestion_status(density: Column, rules: MonitorRules = DEFAULT_RULES) -> Column:
    """Classify the fraction of road covered as ``JAMMED``, ``CROWDED`` or ``NORMAL``."""
    jammed = F.when(density > rules.jammed_above, "JAMMED")
    return jammed.when(density > rules.crowded_above, "CROWDED").otherwise("NORMAL")


def alert_message(status: Column) -> Column:
    """Return the alert message for a status, or null when traffic is normal."""
    return F.coalesce(
        *[F.when(status == name, message) for name, message in ALERT_MESSAGES.items()]
    )


def centre_distance(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two structs with ``cx`` and ``cy`` fields."""
    return F.sqrt((a["cx"] - b["cx"]) ** 2 + (a["cy"] - b["cy"]) ** 2)


def pixels_to_speed_kmh(
    distance: Column, seconds: Column, rules: MonitorRules = DEFAULT_RULES
) -> Column:
    """Convert a pixel displacement to a speed in km/h. Displacements below the noise threshold give 0."""
    return F.when(distance < rules.min_move_px, 0.0).otherwise(
        F.try_divide(distance / rules.pixels_per_metre, seconds) * 3.6
    )


def is_valid_frame_gap(seconds: Column, rules: MonitorRules = DEFAULT_RULES) -> Column:
    """Check whether the time between two frames is within the valid range for measuring speed. Never null."""
    return (
        (seconds > rules.min_gap_seconds) & (seconds < rules.max_gap_seconds)
    ).eqNullSafe(True)


def class_speeds(
    centres: Column,
    prev_centres: Column,
    seconds: Column,
    rules: MonitorRules = DEFAULT_RULES,
) -> Column:
    """Compute the mean speed per class between two :func:`class_centres` values. Classes with no match give null.

    Each box is matched to its nearest neighbour of the same class in the previous frame. Matches can be many-to-one.
    """

    def mean_speed(current: Column, previous: Column) -> Column:
        min_distances = F.transform(
            current,
            lambda a: F.array_min(
                F.transform(previous, lambda b: centre_distance(a, b))
            ),
        )
        return F.aggregate(
            F.filter(min_distances, lambda distance: distance < rules.max_match_px),
            F.expr("struct(0D AS kmh, 0 AS boxes)"),
            lambda acc, distance: F.struct(
                acc["kmh"] + pixels_to_speed_kmh(distance, seconds, rules),
                acc["boxes"] + 1,
            ),
            lambda acc: F.try_divide(acc["kmh"], acc["boxes"]),
        )

    return F.when(
        is_valid_frame_gap(seconds, rules),
        F.zip_with(centres, prev_centres, mean_speed),
    )
