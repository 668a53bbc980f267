"""Listener that logs a streaming query's runs and micro-batch progress to ``stream_runs`` and ``progress_log``."""

import io
import json
import threading
from collections.abc import Callable
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from kerbsight.schemas import SCHEMAS
from kerbsight.sources.warehouse import Table, Warehouse

STREAM_RUNS = Table("stream_runs", SCHEMAS["stream_runs"])
PROGRESS_LOG = Table("progress_log", SCHEMAS["progress_log"])

_EVENT_TIMEOUT_SECONDS = 120


class ProgressRecorder(StreamingQueryListener):
    """Writes one small Parquet file per run and per batch of the named query, without triggering a Spark job."""

    def __init__(self, output: Warehouse, query_name: str):
        self._output = output
        self._query_name = query_name
        self._schemas = {
            t: to_arrow_schema(StructType.fromDDL(t.columns))
            for t in (STREAM_RUNS, PROGRESS_LOG)
        }
        self._open_runs: dict[str, dict] = {}
        self._ended = threading.Event()

    def _write(self, table: Table, file_stem: str, row: dict) -> None:
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist([row], self._schemas[table]), buffer)
        (self._output.root / table.name / f"{file_stem}.parquet").write(
            buffer.getvalue()
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            started_at = datetime.fromisoformat(event.timestamp)
            run = {
                "run_id": str(event.runId),
                "query_id": str(event.id),
                "started_at": started_at,
            }
            self._open_runs[run["run_id"]] = run
            self._write(STREAM_RUNS, run["run_id"], run)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) in self._open_runs:
            start_offset = json.loads(progress.json)["sources"][0].get("startOffset")
            progress_row = {
                "run_id": str(progress.runId),
                "batch_id": progress.batchId,
                "reported_at": datetime.fromisoformat(progress.timestamp),
                "num_input_rows": progress.numInputRows,
                "input_rate": progress.inputRowsPerSecond,
                "process_rate": progress.processedRowsPerSecond,
                "duration_ms": progress.durationMs,
                "start_offset": (
                    None if start_offset is None else json.dumps(start_offset)
                ),
            }
            self._write(
                PROGRESS_LOG, f"{progress.runId}_{progress.batchId:08d}", progress_row
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if run := self._open_runs.pop(str(event.runId), None):
            termination_fields = {
                "ended_at": datetime.now(UTC),
                "error_text": event.exception,
            }
            self._write(STREAM_RUNS, run["run_id"], run | termination_fields)
            self._ended.set()

    def record(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Start the query and block until its termination is recorded. A query failure is recorded, then raised."""
        self._ended.clear()
        self._output.spark.streams.addListener(self)
        try:
            query = start_query()
            try:
                # Poll in Python instead of blocking in the JVM so that Ctrl-C stops the query gracefully.
                while query.isActive:
                    self._ended.wait(1)
                query.awaitTermination()
            finally:
                query.stop()
                termination_recorded = self._ended.wait(_EVENT_TIMEOUT_SECONDS)
        finally:
            self._output.spark.streams.removeListener(self)
        if not termination_recorded:
            raise TimeoutError(
                f"The end of query {self._query_name} could not be recorded."
            )
