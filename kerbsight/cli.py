"""Run a batch job, a streaming job or a named query."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbsight.execution import tidy_step
from kerbsight.imaging.detectors import DetectorLoader, colour_region_detector
from kerbsight.jobs import archive, export, metrics, retraining, serving, totals
from kerbsight.jobs.detection import detect_in_archive
from kerbsight.jobs.input_folders import load_input_folders
from kerbsight.jobs.monitor import backfill
from kerbsight.models.onnx_detector import build_onnx_detector_loader
from kerbsight.operators.geometry import build_road_pixel_lookup
from kerbsight.operators.images import JPEG_CONFIG_KEY
from kerbsight.plans.catalog import QUERIES
from kerbsight.session import build_session
from kerbsight.settings import RETRAIN_THRESHOLD, TOPIC_NAME
from kerbsight.sources.documents import DocumentStore
from kerbsight.sources.files import (
    read_road_geometry,
    read_training_logs,
    read_upload_files,
)
from kerbsight.sources.tables import read_table, stream_table, resolve_table_path
from kerbsight.sources.topic import FolderTopic, KafkaTopic, Topic
from kerbsight.sources.warehouse import Warehouse
from kerbsight.streaming import activity, detection, landing, monitor, status, windows
from kerbsight.streaming.recorder import ProgressRecorder
from kerbsight.streaming.runner import StreamConfig


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder of the result tables"},
    "--topic": {
        "help": "kafka://SERVERS/NAME or a folder topic (default: the frame_log table)"
    },
    "--mongo": {
        "help": "connection string of a MongoDB database that also gets the results"
    },
    "--model": {
        "help": "ONNX file of a trained detector, or the output folder of retrain for its best weights"
    },
    "--jpeg": {
        "action": "store_true",
        "help": "decode JPEG images too; needs Pillow on the executors",
    },
    "--archive": {
        "action": "store_true",
        "help": "analyse the frame archive instead of the topic",
    },
    "--roads": {"help": "folder of road files (default: the road_geometry table)"},
    "--results": {
        "help": "folder of training result files (default: the training_logs table)"
    },
    "--camera": {"required": True},
    "--start": {"required": True, "type": _parse_timestamp, "help": "first ISO time"},
    "--end": {"required": True, "type": _parse_timestamp, "help": "last ISO time"},
    "--before": {
        "required": True,
        "type": _parse_timestamp,
        "help": "ISO time before which rows are retired",
    },
    "--camera-set": {"default": "all", "choices": ["dev", "demo", "all"]},
    "--uploads": {"help": "folder of loose files (default: the upload_files table)"},
    "--threshold": {
        "type": int,
        "default": RETRAIN_THRESHOLD,
        "help": "messages needed to retrain",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "count only messages from this ISO time on",
    },
    "--checkpoint": {"required": True, "help": "folder from which the stream restarts"},
    "--interval": {
        "default": StreamConfig.interval,
        "help": "time between micro-batches",
    },
    "--drain": {"action": "store_true", "help": "process what is there, then stop"},
}
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--drain")


@dataclass(frozen=True)
class _JobContext:
    """A job's inputs and outputs, resolved from the command-line arguments."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def table_stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.args.data, name)

    @property
    def road_tables(self) -> tuple[DataFrame, DataFrame]:
        roads_df = (
            read_road_geometry(self.spark, self.args.roads)
            if self.args.roads
            else self.table("road_geometry")
        )
        return self.table("cameras"), roads_df

    @property
    def road_pixels(self) -> DataFrame:
        return build_road_pixel_lookup(*self.road_tables)

    @property
    def output(self) -> Warehouse:
        return Warehouse(self.spark, self.args.output)

    @property
    def dashboards(self) -> DocumentStore | None:
        return DocumentStore(self.args.mongo) if self.args.mongo else None

    @property
    def detector(self) -> DetectorLoader:
        if not self.args.model:
            return colour_region_detector
        if self.args.model.endswith(".onnx"):
            return build_onnx_detector_loader(self.spark, self.args.model)
        return retraining.load_best_weights(Warehouse(self.spark, self.args.model))

    @property
    def address(self) -> str:
        return self.args.topic or resolve_table_path(
            self.spark, self.args.data, "frame_log"
        )

    @property
    def topic(self) -> Topic:
        if not self.address.startswith("kafka://"):
            return FolderTopic(self.address)
        servers, _, name = self.address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name or TOPIC_NAME)

    @property
    def topic_stream(self) -> DataFrame:
        return self.topic.stream(self.spark, backlog=self.args.drain)

    def follow(
        self,
        start_query: Callable[..., StreamingQuery],
        *sources: object,
        **kwargs: object,
    ) -> None:
        """Run a streaming job until it ends or is interrupted, recording run and batch progress with its output."""
        config = StreamConfig(
            self.args.checkpoint, self.args.drain, self.args.interval, self.args.command
        )
        recorder = ProgressRecorder(self.output, config.name)
        with suppress(KeyboardInterrupt):
            recorder.record(
                lambda: start_query(*sources, self.output, config, **kwargs)
            )


_JOBS: dict[str, tuple[Callable[[_JobContext], object], tuple[str, ...]]] = {}


def _register_job(name: str, *options: str, reads_tables: bool = True) -> Callable:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(
        func: Callable[[_JobContext], object],
    ) -> Callable[[_JobContext], object]:
        _JOBS[name] = (func, (*["--data"] * reads_tables, "--output", *options))
        return func

    return register


@_register_job("merge-uploads", "--uploads")
def _merge_uploads(run: _JobContext) -> None:
    """Upsert uploaded image and label files into the frame archive."""
    files_df = (
        read_upload_files(run.spark, run.args.uploads)
        if run.args.uploads
        else run.table("upload_files")
    )
    archive.merge_uploads(files_df, run.output)


@_register_job("load-folders", "--roads", "--results", reads_tables=False)
def _load_folders(run: _JobContext) -> None:
    """Load road and training result files into input tables, and show file counts by kind and status."""
    load_input_folders(run.output, run.args.roads, run.args.results).groupBy(
        "kind", "status"
    ).count().show()


@_register_job("publish", "--topic", "--camera-set")
def _publish(run: _JobContext) -> None:
    """Publish archived frames to the topic."""
    archive.publish_frames(
        run.table("frame_archive"), run.topic, run.output, run.args.camera_set
    )


@_register_job("backfill", "--roads")
def _backfill(run: _JobContext) -> None:
    """Recompute the monitor rows for all ingested frames."""
    backfill(run.table("frames"), *run.road_tables, run.output)


@_register_job(
    "metrics", "--topic", "--archive", "--roads", "--model", "--jpeg", "--mongo"
)
def _metrics(run: _JobContext) -> None:
    """Compute the minute, day and heatmap tables, using a model if given or the detector_boxes table otherwise."""
    detector = run.detector if run.args.model else run.table("detector_boxes")
    if run.args.archive:
        frames_df = metrics.frames_from_archive(run.table("frame_archive"))
    else:
        frames_df = metrics.frames_from_topic(run.topic.read(run.spark))
    metrics.analyse_frames(
        frames_df, detector, *run.road_tables, run.output, run.dashboards
    )


@_register_job("daily-totals")
def _update_daily_totals(run: _JobContext) -> None:
    """Incrementally update the daily totals from a batch of detector boxes."""
    totals.apply_increment(run.table("detector_boxes"), run.output)


@_register_job("detect", "--model", "--jpeg")
def _detect(run: _JobContext) -> None:
    """Run detection on the archived images, using a model if given or the fallback detector otherwise."""
    detect_in_archive(run.table("frame_archive"), run.detector, run.output)


@_register_job("export", "--topic", "--jpeg")
def _export(run: _JobContext) -> None:
    """Export the topic as a training set."""
    export.export_training_set(run.topic.read(run.spark), run.output)
    run.output.read(export.EXPORT_COUNTS).show()


@_register_job("gate", "--topic", "--threshold", "--since")
def _check_retraining_threshold(run: _JobContext) -> None:
    """Issue a training job if the topic's message count meets the threshold."""
    topic_df = run.topic.read(run.spark)
    print(
        retraining.check_gate(
            topic_df,
            run.output,
            run.args.threshold,
            run.args.since,
            location=run.address,
        )
    )


@_register_job("retrain", "--topic", "--threshold", "--jpeg")
def _retrain(run: _JobContext) -> None:
    """Run the full retraining cycle with the baseline detector."""
    print(
        retraining.retrain(
            run.topic.read(run.spark),
            run.output,
            threshold=run.args.threshold,
            location=run.address,
        )
    )


@_register_job("run-reports", "--results")
def _publish_run_reports(run: _JobContext) -> None:
    """Publish a JSON report for every training run."""
    logs_df = (
        read_training_logs(run.spark, run.args.results)
        if run.args.results
        else run.table("training_logs")
    )
    retraining.publish_run_reports(logs_df, run.output)


@_register_job("lookup", "--camera", "--start", "--end", reads_tables=False)
def _lookup(run: _JobContext) -> None:
    """Show the live monitor's rows for one camera and time range."""
    lookup_rows = [(run.args.camera, run.args.start, run.args.end)]
    lookups_df = run.spark.createDataFrame(
        lookup_rows, "camera_id string, first_time timestamp, last_time timestamp"
    )
    matched_df = serving.look_up_monitor_rows(run.output, lookups_df).drop(
        "first_time", "last_time"
    )
    for row in matched_df.orderBy("event_time").toJSON().toLocalIterator():
        print(row)


@_register_job("retire", "--before", reads_tables=False)
def _roll_up_monitor_rows(run: _JobContext) -> None:
    """Roll up expired rows of the live monitor table into hourly summaries."""
    serving.roll_up_expired_rows(run.output, run.output, run.args.before)


@_register_job("monitor", "--topic", "--roads", "--mongo", *_STREAM_OPTIONS)
def _monitor(run: _JobContext) -> None:
    """Stream: compute counts, speeds, density and status for every frame."""
    ttl = None if run.args.drain else monitor.STATE_TTL_SECONDS
    topic_df = run.topic_stream
    run.follow(
        monitor.start_monitor,
        topic_df,
        run.road_pixels,
        dashboards=run.dashboards,
        state_ttl_seconds=ttl,
    )


@_register_job("land", "--topic", *_STREAM_OPTIONS)
def _ingest(run: _JobContext) -> None:
    """Stream: ingest the topic into a typed table and quarantine invalid records."""
    run.follow(landing.start_landing, run.topic_stream)


@_register_job("detect-live", "--topic", "--model", "--jpeg", *_STREAM_OPTIONS)
def _detect_live(run: _JobContext) -> None:
    """Stream: count the vehicles detected in each image."""
    run.follow(detection.start_detecting, run.topic_stream, run.detector)


@_register_job("arrivals", "--topic", *_STREAM_OPTIONS)
def _count_arrivals(run: _JobContext) -> None:
    """Stream: count messages per day."""
    run.follow(activity.start_counting_arrivals, run.topic_stream)


@_register_job("drop-resent", *_STREAM_OPTIONS)
def _deduplicate_frames(run: _JobContext) -> None:
    """Stream: deduplicate ingested frames."""
    run.follow(landing.start_dropping_resent, run.table_stream("frames"))


@_register_job("latest-status", "--roads", *_STREAM_OPTIONS)
def _track_latest_status(run: _JobContext) -> None:
    """Stream: track each camera's latest status."""
    run.follow(status.start_latest_status, run.table_stream("frames"), run.road_pixels)


@_register_job("alerts", "--roads", *_STREAM_OPTIONS)
def _emit_alerts(run: _JobContext) -> None:
    """Stream: raise an alert when a camera's status changes."""
    run.follow(status.start_alerts, run.table_stream("frames"), run.road_pixels)


@_register_job("sessions", *_STREAM_OPTIONS)
def _track_sessions(run: _JobContext) -> None:
    """Stream: track each camera's activity sessions."""
    run.follow(activity.start_sessions, run.table_stream("frames"))


@_register_job("windows", *_STREAM_OPTIONS)
def _count_windowed_vehicles(run: _JobContext) -> None:
    """Stream: count distinct vehicles per one-minute sliding window."""
    run.follow(windows.start_window_stats, run.table_stream("detector_boxes"))


def _run_query(run: _JobContext) -> None:
    with tidy_step(run.spark):
        result_df = QUERIES[run.args.name](run.spark, run.args.data)
        if run.args.save:
            result_df.write.parquet(run.args.save)
        else:
            result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a named query."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", **_OPTIONS["--data"])
    query_parser.add_argument(
        "--save", help="new folder to write the result to as Parquet"
    )
    query_parser.set_defaults(function=_run_query)
    for name, (func, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        job_parser.set_defaults(function=func)
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
    else:
        spark = SparkSession.getActiveSession() or build_session(
            f"kerbsight {args.command}"
        )
        if getattr(args, "jpeg", False):
            spark.conf.set(JPEG_CONFIG_KEY, "true")
        args.function(_JobContext(spark, args))
