"""Real-time monitor that writes one row of counts, speeds, density and status for each frame in the topic."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import cached
from kerbsight.functions import times
from kerbsight.jobs.monitor import MONITOR_COLUMNS
from kerbsight.operators import monitor
from kerbsight.operators.messages import RECORD_KEY, parse_frames
from kerbsight.operators.ordered import chunk_by_counter, with_preceding_aggregates
from kerbsight.session import run_concurrently
from kerbsight.settings import DEFAULT_RULES, MonitorRules
from kerbsight.sources.documents import DocumentStore
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.streaming.runner import (
    MicroBatch,
    BatchStateStore,
    StreamConfig,
    repartition_batch,
    start_foreach_batch,
)

# How long a continuously running monitor keeps a camera's last frame in state, in wall-clock seconds.
STATE_TTL_SECONDS = 30.0

# Rows are partitioned by event date, however late they arrive, or by arrival date if the event time is null.
REALTIME_MONITOR = Table(
    "realtime_monitor",
    f"topic_partition int, log_offset bigint, {MONITOR_COLUMNS}, "
    "event_time timestamp, appended_at timestamp, date date, batch string",
    key=tuple(RECORD_KEY),
    partition_by=("date", "batch"),
    sort_by=("camera_id", "event_time"),
)
CORRUPT_RECORDS = Table(
    "corrupt_records",
    "topic_partition int, log_offset bigint, raw_value binary, date date, batch string",
    partition_by=("date", "batch"),
    cluster_by=("date",),
)

# Columns used to partition and look up monitor rows.
STORAGE_COLUMNS = ("event_time", "appended_at", "date", "batch")

_STATE_KEY = ["topic_partition", "camera_id"]
_STATE_SCHEMA = (
    "topic_partition int, camera_id string, frame struct<batch_number bigint, log_offset bigint, event_time timestamp, "
    "centres array<array<struct<cx double, cy double>>>, stored_at timestamp>"
)


def _analyse_records(
    records: DataFrame,
    road_pixels: DataFrame,
    batch: MicroBatch,
    now: float,
    rules: MonitorRules,
) -> DataFrame:
    """Parse records and compute stateless metrics. For usable records, ``frame`` holds the state later frames need."""
    parsed_df = monitor.with_event_time(parse_frames(records))
    frames = monitor.with_centres(monitor.with_density(parsed_df, road_pixels, rules))
    frame_state_sql = f"""struct(
        {batch.number}L AS batch_number, log_offset, event_time, centres, timestamp_seconds({now}D) AS stored_at)"""
    return frames.withColumn(
        "date", times.utc_date(F.coalesce("event_time", "appended_at"))
    ).selectExpr(
        "* EXCEPT (msg_key, msg_value, image_id, objects, centres)",
        f"if({monitor.IS_USABLE}, {frame_state_sql}, NULL) AS frame",
        "if(corrupt, msg_value, NULL) AS raw_value",
    )


def _build_batch_monitor_rows(frames: DataFrame, rules: MonitorRules) -> DataFrame:
    """Build monitor rows by pairing each frame with the previous usable frame.

    State rows from earlier batches have a null offset, so they sort first.
    """
    paired_df = with_preceding_aggregates(
        frames,
        _STATE_KEY,
        ["log_offset"],
        chunk_by_counter("log_offset"),
        previous=(F.max, F.col("frame")),
    )
    batch_frames = paired_df.filter("log_offset IS NOT NULL").withColumns(
        {
            "centres": F.col("frame.centres"),
            "gap_seconds": times.seconds_between("previous.event_time", "event_time"),
        }
    )
    speeds_df = monitor.with_speeds_since_previous(batch_frames, rules)
    return speeds_df.select(
        *RECORD_KEY, *monitor.monitor_columns(), "event_time", "appended_at", "date"
    )


def _drop_expired_state(
    state_df: DataFrame, now: float, state_ttl_seconds: float | None
) -> DataFrame:
    if state_ttl_seconds is None:
        return state_df
    return state_df.filter(
        f"frame.stored_at > timestamp_seconds({now - state_ttl_seconds}D)"
    )


def start_monitor(
    records: DataFrame,
    road_pixels: DataFrame,
    output: Warehouse,
    schedule: StreamConfig,
    dashboards: DocumentStore | None = None,
    state_ttl_seconds: float | None = None,
    rules: MonitorRules = DEFAULT_RULES,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Append one row per frame to :data:`REALTIME_MONITOR`, and corrupt records to :data:`CORRUPT_RECORDS`.

    Frames are compared in arrival order: a late frame gets zero speeds and still becomes the previous frame. If
    ``state_ttl_seconds`` is set, a camera's previous frame expires that long after it was stored. Otherwise, the output
    is independent of the clock and of micro-batch boundaries.
    """
    state_store = BatchStateStore(output.spark, schedule, _STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        now = state_store.moment(batch, clock)
        previous_state = _drop_expired_state(
            state_store.before(batch), now, state_ttl_seconds
        )
        with cached(
            _analyse_records(
                repartition_batch(batch_df), road_pixels, batch, now, rules
            )
        ) as analysed_df:
            frames = analysed_df.filter("NOT corrupt").unionByName(
                previous_state, allowMissingColumns=True
            )
            next_state = (
                frames.filter("frame IS NOT NULL")
                .groupBy(*_STATE_KEY)
                .agg(F.max("frame").alias("frame"))
            )
            run_concurrently(
                output.spark,
                lambda: output.append(
                    REALTIME_MONITOR,
                    _build_batch_monitor_rows(frames, rules),
                    batch.label,
                ),
                lambda: output.append(
                    CORRUPT_RECORDS, analysed_df.filter("corrupt"), batch.label
                ),
                lambda: state_store.leave(batch, next_state),
            )
        if dashboards:
            dashboards.upsert(
                REALTIME_MONITOR,
                output.read_batch(REALTIME_MONITOR, batch.label).drop(*STORAGE_COLUMNS),
            )

    return start_foreach_batch(records, process_batch, schedule)


def read_frame_state(
    spark: SparkSession,
    schedule: StreamConfig,
    now: float,
    state_ttl_seconds: float = STATE_TTL_SECONDS,
) -> DataFrame:
    """Return the frames in the monitor's state that have not expired as of ``now``, with their expiry times."""
    return _drop_expired_state(
        BatchStateStore(spark, schedule, _STATE_SCHEMA).latest(), now, state_ttl_seconds
    ).selectExpr(
        *_STATE_KEY,
        "frame.log_offset",
        "frame.event_time",
        "size(flatten(frame.centres)) AS vehicles",
        "frame.stored_at",
        f"timestamp_micros(unix_micros(frame.stored_at) + {round(state_ttl_seconds * 1e6)}) AS expires_at",
    )
