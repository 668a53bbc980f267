"""Camera id parsing, topic partition assignment and named camera sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbsight.settings import TOPIC_PARTITIONS

_CAMERA_NUMBER_PATTERN = r"^[^_]*_\s*([+-]?\d+)\s*(_|\z)"


def _extract_camera_number(camera_id: Column | str) -> Column:
    return F.regexp_extract(camera_id, _CAMERA_NUMBER_PATTERN, 1)


def camera_number(camera_id: Column | str) -> Column:
    """Parse the second ``_``-separated token of the id as an integer, or return null if it is not one."""
    return _extract_camera_number(camera_id).try_cast("int")


def camera_partition(
    camera_id: Column | str, partitions: int = TOPIC_PARTITIONS
) -> Column:
    """Return a camera's topic partition: ``(number - 1) mod partitions``, or 0 for an id without a number."""
    remainder = F.pmod(
        _extract_camera_number(camera_id).try_cast("decimal(38,0)"), partitions
    ).cast("int")
    return F.coalesce(F.pmod(remainder - 1, partitions), F.lit(0))


def camera_set(mode: str) -> list[str]:
    """Return the ten camera ids for a mode: cam_11 to cam_20 for ``demo``, otherwise cam_01 to cam_10."""
    start = 11 if mode.lower() == "demo" else 1
    return [f"cam_{number:02d}" for number in range(start, start + 10)]
