"""Idempotency and failure recovery tests for the warehouse, the archive, the monitor history and the export."""

import errno
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbsight.execution import checkpoint_to_parquet, tidy_step
from kerbsight.jobs import archive
from kerbsight.jobs.monitor import MONITOR_HISTORY, backfill
from kerbsight.plans.inputs import road_tables
from kerbsight.session import run_concurrently
from kerbsight.sources.tables import read_table
from kerbsight.sources.warehouse import Table, Warehouse
from kerbsight.storage import Location
from tests import building as make
from tests.comparing import collect_sorted_tuples

COUNTS_TABLE = Table(
    "tallies",
    "day int, name string, tally bigint",
    key=("day", "name"),
    partition_by=("day",),
)


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("day", "name")
        .agg(F.sum("tally").alias("tally"))
    )


def add(warehouse: Warehouse, step_id: str, *rows: tuple) -> None:
    warehouse.merge(
        COUNTS_TABLE,
        warehouse.spark.createDataFrame(rows, COUNTS_TABLE.columns),
        add_up,
        step_id,
    )


def fail_after_writes(monkeypatch, num_writes: int) -> None:
    """Patch the warehouse to raise InterruptedError once, immediately after `num_writes` writes."""
    original_save = Warehouse._save
    failure_flags = iter([False] * (num_writes - 1) + [True])

    def save_and_maybe_fail(*args) -> None:
        original_save(*args)
        if next(failure_flags, False):
            raise InterruptedError

    monkeypatch.setattr(Warehouse, "_save", staticmethod(save_and_maybe_fail))


@pytest.mark.parametrize(
    "writes", [1, 2, 3], ids=["first write", "staging", "publishing"]
)
def test_merge_is_idempotent_after_failure_at_any_write(output, monkeypatch, writes):
    def run_merges() -> None:
        add(output, "a", (1, "x", 1), (2, "x", 1), (None, "x", 1))
        add(output, "b", (2, "x", 10), (3, "y", 10), (None, "x", 10))

    fail_after_writes(monkeypatch, writes)
    with pytest.raises(InterruptedError):
        run_merges()
    run_merges()
    run_merges()
    assert collect_sorted_tuples(output.read(COUNTS_TABLE)) == [
        (None, "x", 11),
        (1, "x", 1),
        (2, "x", 11),
        (3, "y", 10),
    ]


def test_next_merge_recovers_partially_overwritten_partition(output, monkeypatch):
    add(output, "a", (1, "x", 1), (1, "y", 1))
    fail_after_writes(monkeypatch, 2)
    with pytest.raises(InterruptedError):
        add(output, "b", (1, "x", 10))
    for partition_file in Path(str(output.root), "tallies", "day=1").iterdir():
        partition_file.unlink()
    add(output, "c", (1, "x", 100))
    assert collect_sorted_tuples(output.read(COUNTS_TABLE)) == [
        (1, "x", 111),
        (1, "y", 1),
    ]


@pytest.mark.parametrize("writes", [1, 2], ids=["staging", "publishing"])
def test_exchange_can_empty_a_partition_and_is_idempotent(
    spark, output, monkeypatch, writes
):
    add(output, "a", (1, "x", 1), (2, "x", 1), (2, None, 1), (None, "x", 1))
    deletes_df = spark.createDataFrame(
        [(1, "x"), (2, None), (None, "x")], "day int, name string"
    ).coalesce(1)
    inserts_df = spark.createDataFrame([(3, "x", 5)], COUNTS_TABLE.columns).coalesce(1)
    fail_after_writes(monkeypatch, writes)
    with pytest.raises(InterruptedError):
        output.exchange(COUNTS_TABLE, deletes_df, inserts_df, "b")
    for _ in range(2):
        output.exchange(COUNTS_TABLE, deletes_df, inserts_df, "b")
    assert collect_sorted_tuples(output.read(COUNTS_TABLE)) == [
        (2, "x", 1),
        (3, "x", 5),
    ]


def test_run_concurrently_raises_if_any_action_fails(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def is_materialized(df) -> bool:
    return Location(df.sparkSession, df.inputFiles()[0]).exists()


def test_step_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    df = spark.range(3)
    preexisting_df = checkpoint_to_parquet(df)
    with tidy_step(spark):
        intermediate_df = checkpoint_to_parquet(df)
        result_df = checkpoint_to_parquet(df, str(tmp_path / "result"))
        with pytest.raises(InterruptedError), tidy_step(spark):
            failed_step_df = checkpoint_to_parquet(intermediate_df)
            raise InterruptedError
        assert is_materialized(intermediate_df) and not is_materialized(failed_step_df)
    assert (
        is_materialized(preexisting_df)
        and is_materialized(result_df)
        and not is_materialized(intermediate_df)
    )


def test_merge_uploads_is_idempotent_and_records_rejected_files(spark, output):
    def make_upload(path: str, content: bytes) -> dict:
        return {
            "file_path": path,
            "modified_at": make.at(86_400),
            "file_bytes": content,
        }

    existing_rows = [
        {
            "camera_id": "Cam 1",
            "image_id": name,
            "captured_at": make.at(0),
            "image": b"old",
        }
        for name in "ab"
    ]
    uploads = [
        make_upload("in/Cam 1/a.txt", b"1 0 0 1 1"),
        make_upload("in/Cam 1/c.png", b"new"),
        make_upload("in/Cam 1/d.txt", b""),
        make_upload("in/Cam 1/c.png.tmp", b""),
    ]
    archive.import_archive(make.table(spark, "frame_archive", existing_rows), output)
    for _ in range(2):
        archive.merge_uploads(make.table(spark, "upload_files", uploads), output)
        assert collect_sorted_tuples(
            output.read(archive.FRAME_ARCHIVE),
            "image_id",
            "captured_at",
            "image",
            "boxes",
        ) == [
            ("a", make.naive_timestamp(0), b"old", [[1, 0, 0, 1, 1]]),
            ("b", make.naive_timestamp(0), b"old", None),
            ("c", make.naive_timestamp(86_400), b"new", None),
        ]
    rejected = dict(collect_sorted_tuples(output.read(archive.REJECTED_UPLOADS)))
    assert rejected == {"in/Cam 1/c.png.tmp": "stray", "in/Cam 1/d.txt": "no_image"}


def test_backfill_replaces_history_in_sorted_date_partitions(
    spark, awkward_dir, output
):
    frames_df = read_table(spark, awkward_dir, "frames")
    for input_df in (frames_df, frames_df.filter("camera_id = 'cam_01'")):
        history_df = backfill(input_df, *road_tables(spark, awkward_dir), output)
    assert history_df.count() == frames_df.count()
    files = list(
        Path(str(output.root), MONITOR_HISTORY.name, "date=2025-03-04").glob(
            "*.parquet"
        )
    )
    assert files
    for file in files:
        rows = [
            row
            for row in pq.read_table(file).to_pylist()
            if row["camera_id"] is not None
        ]
        assert rows == sorted(
            rows, key=lambda row: (row["camera_id"], row["event_time"])
        )
        assert {row["event_time"].date() for row in rows} == {date(2025, 3, 4)}
