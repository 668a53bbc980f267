"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and assigned new ids in the same way, until each document has a single id. Ids
come from byte comparisons, so two documents share a final id only if they are equal: hash collisions cannot occur.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kerbsight.llm.batches import (
    Batches,
    pack_binary,
    expand_ranges,
    slice_batches,
    unpack_texts,
)
from kerbsight.llm.corpus import materialize, select_texts, exclude_documents

BLOCK_BYTES = 4096

# An id holds the partition id in its high bits and the rank within that partition in this many low bits.
_RANK_BITS = 36


def _split_into_blocks(
    batches: Batches, block_bytes: int, ignore_case: bool
) -> Batches:
    """Yield one row per block, with the document's block count as ``width``. An empty text has one empty block."""
    for batch in slice_batches(batches, "text", 8 << 20):
        data, text_offsets = unpack_texts(
            pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
        )
        block_counts = np.maximum(-(-np.diff(text_offsets) // block_bytes), 1)
        row_idx, positions = expand_ranges(0, block_counts)
        blocks = pack_binary(
            data, np.append(text_offsets[row_idx] + positions * block_bytes, len(data))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "position": positions,
                "width": block_counts[row_idx],
                "unit": blocks,
            }
        )


def _assign_run_ids(batches: Batches) -> Batches:
    """Assign an id to each run of equal units in a sorted partition.

    Runs with the partition's first or last ``route`` hash may continue in an adjacent partition, so they are also
    emitted with their ``unit`` in extra rows that have a null ``doc_id``.
    """
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_unit = None
    boundary_runs: dict[int, dict[int, bytes]] = {}
    for batch in filter(len, batches):
        units, hashes = batch["unit"], batch["route"].to_numpy()
        differs_from_previous = pc.not_equal(units[1:], units[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(units[0].as_py() != last_unit, differs_from_previous)
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_unit = units[-1].as_py()
        boundary_runs = {
            key: boundary_runs.get(key, {})
            for key in (next(iter(boundary_runs), hashes[0]), hashes[-1])
        }
        for row_idx in np.flatnonzero(
            is_run_start & np.isin(hashes, list(boundary_runs))
        ):
            boundary_runs[hashes[row_idx]][int(run_ids[row_idx])] = units[
                row_idx
            ].as_py()
        output_batch = batch.select(["doc_id", "position", "width"]).append_column(
            "name", pa.array(run_ids)
        )
        output_batch = output_batch.append_column(
            "unit", pa.nulls(len(run_ids), pa.binary())
        )
        yield output_batch
    if boundary_runs:
        boundary_rows = [
            {"name": run_id, "unit": unit}
            for runs in boundary_runs.values()
            for run_id, unit in runs.items()
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, output_batch.schema)


def _assign_unit_ids(units_df: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``unit`` with an id (``name``) unique to its value. Also return the maximum ``width``.

    The hash is used only to route rows and keep the range boundaries small. The partitioning key includes ``doc_id``
    to avoid skew: copies of a frequent block are spread across partitions, and their ids are merged afterwards.
    """
    sorted_df = (
        units_df.withColumn("route", F.xxhash64("unit"))
        .repartitionByRange("route", "doc_id", "position")
        .sortWithinPartitions("route", "unit")
    )
    observation = Observation()
    run_ids_df = sorted_df.mapInArrow(
        _assign_run_ids,
        "doc_id long, position long, width long, name long, unit binary",
    )
    materialized_df = materialize(
        run_ids_df.observe(observation, F.max("width").alias("width"))
    )
    canonical_id = F.min("name").over(Window.partitionBy("unit")).alias("shared")
    # Safe to broadcast: two boundary runs per partition, regardless of the data.
    id_mapping_df = F.broadcast(
        materialized_df.filter("doc_id IS NULL").select("name", canonical_id)
    )
    joined_df = materialized_df.filter("doc_id IS NOT NULL").join(
        id_mapping_df, "name", "left"
    )
    return (
        joined_df.selectExpr(
            "doc_id", "position", "width", "coalesce(shared, name) AS name"
        ),
        observation.get["width"] or 0,
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Build the next level's units by pairing adjacent ids in each document. An unpaired last id forms its own unit."""
    left, right = (f"max(if(position % 2 = {parity}, name, NULL))" for parity in (0, 1))
    return (
        ids_df.groupBy(
            "doc_id",
            F.expr("position div 2 AS pair"),
            F.expr("(width + 1) div 2 AS pairs"),
        )
        .agg(F.expr(f"binary(concat_ws(' ', hex({left}), hex({right})))"))
        .toDF("doc_id", "position", "width", "unit")
    )


def compute_content_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, ignore_case: bool = True
) -> DataFrame:
    """Return each document's content id (``level``, ``name``). Within one result, ids match exactly when texts do."""
    split_blocks = partial(
        _split_into_blocks, block_bytes=block_bytes, ignore_case=ignore_case
    )
    units_df = select_texts(docs).mapInArrow(
        split_blocks, "doc_id long, position long, width long, unit binary"
    )
    level_results = []
    while True:
        ids_df, max_width = _assign_unit_ids(units_df)
        level_results.append(
            ids_df.filter("width = 1").select(
                "doc_id", F.lit(len(level_results)).alias("level"), "name"
            )
        )
        if max_width <= 1:
            return materialize(reduce(DataFrame.union, level_results))
        units_df = _pair_adjacent_ids(ids_df.filter("width > 1"))


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, ignore_case: bool = True
) -> DataFrame:
    """Group identical texts and return ``group_size``, ``keep_id`` (the group's largest id) and ``kept`` per document.

    ``ignore_case`` applies to A-Z only. Null and empty texts form one group, texts of any length are compared in full,
    and empty input produces no rows. See :mod:`kerbsight.llm.corpus` for null and duplicate ids and other columns.
    """
    content_ids_df = compute_content_ids(docs, block_bytes, ignore_case)
    groups_df = content_ids_df.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return content_ids_df.join(
        materialize(groups_df.filter("group_size > 1")), ["level", "name"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, ignore_case=ignore_case).filter("NOT kept")
    )
