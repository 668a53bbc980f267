"""Backfill the monitor table from previously ingested frames."""

from pyspark.sql import DataFrame

from kerbsight.functions import times
from kerbsight.operators.geometry import build_road_pixel_lookup
from kerbsight.operators.monitor import COUNT_COLUMNS, SPEED_COLUMNS, build_monitor_rows
from kerbsight.settings import DEFAULT_RULES, MonitorRules
from kerbsight.sources.warehouse import Table, Warehouse

MONITOR_COLUMNS = ", ".join(
    [
        "camera_id string, timestamp string, traffic_status string, density float, alert_message string",
        *[f"{name} int" for name in COUNT_COLUMNS],
        *[f"{name} float" for name in SPEED_COLUMNS],
    ]
)

# A query for one camera and day prunes to that date's partition and skips other cameras using file statistics.
MONITOR_HISTORY = Table(
    "monitor_history",
    f"frame_id bigint, {MONITOR_COLUMNS}, event_time timestamp, date date",
    key=("frame_id",),
    partition_by=("date",),
    cluster_by=("date", "camera_id"),
    sort_by=("camera_id", "event_time"),
)


def backfill(
    frames: DataFrame,
    cameras: DataFrame,
    geometry: DataFrame,
    output: Warehouse,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Analyse frames in event-time order, upsert their rows into :data:`MONITOR_HISTORY`, and return that table.

    Rows for other frames are unchanged. Speeds are computed only from the input frames, so pass a late-arriving frame
    together with its neighbours.
    """
    monitor_rows = build_monitor_rows(
        frames, build_road_pixel_lookup(cameras, geometry), rules
    )
    output.upsert(
        MONITOR_HISTORY, monitor_rows.withColumn("date", times.utc_date("event_time"))
    )
    return output.read(MONITOR_HISTORY)
