"""Health metrics for streaming jobs, computed from the micro-batch progress log and the runs table.

:func:`get_latest_reports` deduplicates the log to one row per batch. All other operators take its output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.execution import checkpoint_rows
from kerbsight.functions import times
from kerbsight.functions.text import parse_json_object
from kerbsight.operators.ordered import chunk_by_counter, with_preceding_aggregates
from kerbsight.settings import TOPIC_NAME

BATCH_KEY = ["run_id", "batch_id"]

# Short names of the main micro-batch phases, mapped to their keys in `duration_ms`.
PHASES = {"trigger": "triggerExecution", "add": "addBatch", "get": "getBatch"}

_HAS_DATA = "num_input_rows > 0"


def _phase_ms_sql(phase: str) -> str:
    return f"coalesce(duration_ms['{PHASES[phase]}'], 0)"


def _valid_rate_sql(rate_col: str) -> str:
    """Return a SQL expression that yields the rate if it is finite and non-zero, otherwise null."""
    return f"if({rate_col} != 0 AND abs({rate_col}) < double('inf'), {rate_col}, NULL)"


def get_latest_reports(progress: DataFrame) -> DataFrame:
    """Return the latest progress report for each batch. Earlier ones were emitted while it was waiting for data."""
    newest_first = Window.partitionBy("batch_id", "run_id").orderBy(
        F.desc("reported_at")
    )
    return (
        progress.withColumn("_rank", F.row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def progress_fields(batches: DataFrame, topic: str = TOPIC_NAME) -> DataFrame:
    """Return each batch's main phase durations and the number of topic partitions it read.

    ``total_duration_ms`` sums all entries, although ``triggerExecution`` already includes the others.
    """
    offsets = parse_json_object(
        F.col("start_offset"), f"`{topic}` map<string, string>"
    )[topic]
    return batches.withColumn(
        "partition_count", F.array_size(F.map_keys(offsets))
    ).selectExpr(
        *BATCH_KEY,
        f"{_phase_ms_sql('trigger')} AS trigger_execution_ms",
        f"{_phase_ms_sql('add')} AS add_batch_ms",
        f"{_phase_ms_sql('get')} AS get_batch_ms",
        "coalesce(aggregate(map_values(duration_ms), 0L, (sum, ms) -> sum + coalesce(ms, 0)), 0) AS total_duration_ms",
        "partition_count",
    )


def phase_timings(batches: DataFrame) -> DataFrame:
    """Return one row per phase of each non-empty batch, ranked by phase name."""
    return (
        batches.filter(_HAS_DATA)
        .selectExpr(
            *BATCH_KEY,
            "posexplode(sort_array(map_entries(duration_ms))) AS (position, entry)",
        )
        .selectExpr(
            *BATCH_KEY,
            "entry.key AS phase",
            "position + 1 AS phase_rank",
            "entry.value AS phase_ms",
        )
    )


def falling_behind(batches: DataFrame, min_rate_ratio: float = 0.8) -> DataFrame:
    """Return the non-empty batches whose processing rate is below ``min_rate_ratio`` times their input rate."""
    is_lagging = (
        F.expr(_valid_rate_sql("process_rate"))
        < F.expr(_valid_rate_sql("input_rate")) * min_rate_ratio
    )
    return (
        batches.filter(_HAS_DATA)
        .filter(is_lagging)
        .selectExpr(
            *BATCH_KEY,
            "input_rate",
            "process_rate",
            "input_rate - process_rate AS shortfall",
        )
    )


def first_data_batches(batches: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` non-empty batches of each run, with a count of the remaining ones."""
    data_batches = batches.filter(_HAS_DATA)
    remaining_counts = data_batches.groupBy("run_id").agg(
        F.greatest(F.count("*") - n, F.lit(0)).alias("more_batches")
    )
    return (
        data_batches.withColumn(
            "batch_rank",
            F.row_number().over(Window.partitionBy("run_id").orderBy("batch_id")),
        )
        .filter(F.col("batch_rank") <= n)
        .join(remaining_counts, "run_id")
        .selectExpr(
            *BATCH_KEY,
            "batch_rank",
            "num_input_rows",
            f"coalesce({_valid_rate_sql('process_rate')}, 0) AS process_rate",
            f"{_phase_ms_sql('trigger')} AS trigger_ms",
            "more_batches",
        )
    )


def cumulative_progress(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return cumulative rows, time since run start and overall rate, from each run's first non-empty batch onwards."""
    increments = batches.selectExpr(
        "*",
        "greatest(num_input_rows, 0) AS added",
        f"if({_HAS_DATA}, batch_id, NULL) AS data_batch",
    )
    running_totals = with_preceding_aggregates(
        increments,
        ["run_id"],
        ["batch_id"],
        chunk_by_counter("batch_id"),
        added_before=(F.sum, F.col("added")),
        first_data=(F.min, F.col("data_batch")),
    )
    return (
        running_totals.filter("coalesce(first_data, data_batch) IS NOT NULL")
        .join(runs.select("run_id", "started_at"), "run_id", "left")
        .select(
            *BATCH_KEY,
            F.expr("coalesce(added_before, 0) + added AS total_rows"),
            F.expr(
                "batch_id - coalesce(first_data, data_batch) + 1 AS batches_since_data"
            ),
            times.seconds_between("started_at", "reported_at").alias("elapsed_seconds"),
        )
        .selectExpr(
            "*",
            "if(elapsed_seconds <= 0, 0, total_rows / elapsed_seconds) AS overall_rate",
        )
    )


def summarize_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize batch counts, runtime, row counts, phase durations and rates for each run in either table.

    Row counts, phase durations and rates cover non-empty batches only.
    """
    rate = _valid_rate_sql("process_rate")
    data_batch_aggs = {
        "data_batches": "count(*)",
        "first_data_batch": "min(batch_id)",
        "last_data_batch": "max(batch_id)",
        "total_rows": "sum(num_input_rows)",
        **{f"total_{phase}_ms": f"sum({_phase_ms_sql(phase)})" for phase in PHASES},
        "avg_rate": f"avg({rate})",
        "peak_rate": f"max({rate})",
        "min_rate": f"min({rate})",
    }
    phase_total_cols = [f"total_{phase}_ms" for phase in PHASES]
    return (
        batches.groupBy("run_id")
        .agg(
            F.expr(f"count_if(NOT {_HAS_DATA}) AS empty_batches"),
            F.max("reported_at").alias("last_report"),
            *[
                F.expr(f"{agg_sql} FILTER (WHERE {_HAS_DATA}) AS {name}")
                for name, agg_sql in data_batch_aggs.items()
            ],
        )
        .join(runs, "run_id", "full")
        .fillna(0, ["data_batches", "empty_batches", "total_rows", *phase_total_cols])
        .withColumn(
            "runtime_seconds",
            times.seconds_between("started_at", F.coalesce("ended_at", "last_report")),
        )
        .selectExpr(
            "run_id",
            "data_batches",
            "empty_batches",
            "runtime_seconds",
            "first_data_batch",
            "last_data_batch",
            "total_rows",
            "try_divide(total_rows, data_batches) AS avg_batch_rows",
            "if(runtime_seconds > 0, total_rows / runtime_seconds, NULL) AS throughput",
            *phase_total_cols,
            *[
                f"try_divide(total_{phase}_ms, data_batches) AS avg_{phase}_ms"
                for phase in PHASES
            ],
            "avg_rate",
            "peak_rate",
            "min_rate",
        )
    )


def summarize_run_terminations(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's termination reason, plus the downtime and replayed batches since its query's previous run."""
    batches = checkpoint_rows(batches.select(*BATCH_KEY, "num_input_rows"))
    runs_with_previous = with_preceding_aggregates(
        runs.selectExpr(
            "run_id", "query_id", "started_at", "ended_at", "error_text != '' AS failed"
        ),
        ["query_id"],
        ["started_at", "run_id"],
        times.period("started_at", times.HOUR),
        previous=(F.max, F.struct("started_at", "run_id", "ended_at")),
    ).withColumn("previous_run_id", F.col("previous.run_id"))
    first_data_batch_ids = (
        batches.filter(_HAS_DATA)
        .groupBy("run_id")
        .agg(F.min("batch_id").alias("first_data"))
    )
    enriched_runs = checkpoint_rows(
        runs_with_previous.join(first_data_batch_ids, "run_id", "left")
    )
    previous_run_batches = batches.selectExpr(
        "run_id AS previous_run_id", "batch_id", "true AS repeated"
    )
    batch_stats = (
        batches.join(enriched_runs, "run_id")
        .join(previous_run_batches, ["previous_run_id", "batch_id"], "left")
        .groupBy("run_id")
        .agg(
            F.expr(
                f"min(batch_id) FILTER (WHERE batch_id > first_data AND NOT {_HAS_DATA}) AS stop_batch_id"
            ),
            F.count("repeated").alias("repeated"),
        )
    )
    return (
        enriched_runs.join(batch_stats, "run_id", "left")
        .withColumn(
            "downtime_seconds", times.seconds_between("previous.ended_at", "started_at")
        )
        .selectExpr(
            "run_id",
            "query_id",
            """CASE WHEN failed THEN 'failed' WHEN ended_at IS NULL THEN 'open' WHEN first_data IS NULL THEN 'no_data'
            WHEN stop_batch_id IS NOT NULL THEN 'drained' ELSE 'stopped' END AS ending""",
            "stop_batch_id",
            "previous_run_id",
            "downtime_seconds",
            "coalesce(repeated, 0) AS repeated_batches",
        )
    )
