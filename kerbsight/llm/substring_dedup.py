"""Exact substring deduplication using a sparse suffix array built by deep-shallow sorting.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is the position of its minimizer, the n-gram with the
smallest hash. The anchor depends only on the window's content, so equal windows have the same anchor offset and only
suffixes that start at anchors need sorting. Consecutive windows that share an anchor form a *segment*.

1. Count anchors by n-gram. An anchor whose n-gram occurs only once cannot be in a repeated window.
2. Partition the remaining segments into buckets by n-gram. Within each bucket, sort both the suffixes that start at the
   anchors and the reversed prefixes that precede them.
3. A window with ``n`` bytes before its anchor is repeated if another anchor matches ``n`` bytes backwards and the rest
   forwards. This is read from the longest common prefix (LCP) arrays of the two suffix arrays, so hash collisions
   cannot cause false matches.
4. Split oversized buckets by salting and sort each part separately. Their distinct segments go through another pass,
   with longer n-grams to separate them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_to_parquet, written
from kerbsight.llm import batches as arrays
from kerbsight.llm.batches import Batches
from kerbsight.llm.corpus import lean_steps, select_texts
from kerbsight.llm.suffix_sorting import compute_ranks_and_lcp

MIN_BYTES = 200
BUCKET_ROWS = 2000
CHUNK_BYTES = 128 << 10

_LOCATIONS_FIELD = "places array<struct<doc_id long, start long>>"


def _extend_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + right


def _find_anchors(batches: Batches, min_bytes: int, gram_bytes: int) -> Batches:
    """Compute each segment's minimizer hash (``gram``) and ``shape``.

    ``shape`` packs the segment's start, window count and anchor offset (``lead``) into one integer.
    """
    for batch in arrays.slice_batches(batches, "text", 64 << 10):
        data, bounds = arrays.unpack_texts(batch["text"])
        base_bytes = min(gram_bytes, 8)
        base_hashes = arrays.mix64(
            arrays.truncate_ngrams(arrays.byte_ngrams(data), base_bytes)
        )
        hashes = _extend_by_doubling(
            base_hashes, base_bytes, gram_bytes, _combine_hashes
        )
        # Store the position in the low bits so the minimum also identifies the leftmost n-gram with the smallest hash.
        position_mask = np.uint64((1 << 31) - 1)
        keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = _extend_by_doubling(keys, 1, min_bytes - gram_bytes + 1, np.minimum)

        window_end = bounds[1:] - min_bytes + 1
        splits = np.unique(
            np.concatenate(
                [np.flatnonzero(minima[1:] != minima[:-1]) + 1, bounds, window_end]
            )
        )
        row_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < window_end[row_idx]
        starts = splits[:-1][in_bounds]
        n_windows = np.diff(splits)[in_bounds]
        row_idx = row_idx[in_bounds]
        anchors = (minima[starts] & position_mask).astype(np.int64)
        shape = (
            ((starts - bounds[row_idx]) * min_bytes + n_windows - 1) * min_bytes
            + anchors
            - starts
        )
        chunks = batch.select(["doc_id", "start"]).take(row_idx)
        yield chunks.append_column("shape", pa.array(shape)).append_column(
            "gram", pa.array(hashes[anchors].view("i8"))
        )


def _extract_segments(batches: Batches, min_bytes: int) -> Batches:
    """Extract the ``wanted`` segments from their chunks.

    Duplicate segments within a batch are collapsed into one row before the shuffle, with their locations in ``places``.
    """
    for batch in arrays.slice_batches(batches, "text"):
        data, bounds = arrays.unpack_texts(batch["text"])
        row_idx, _ = arrays.expand_ranges(0, batch["wanted"].value_lengths().to_numpy())
        shape, bucket = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        offset, extra_windows, anchor_offset = (
            shape // min_bytes**2,
            shape // min_bytes % min_bytes,
            shape % min_bytes,
        )
        text, starts, id_by_key = data.tobytes(), bounds[row_idx] + offset, {}
        segments = (
            text[start:end]
            for start, end in zip(
                starts.tolist(), (starts + extra_windows + min_bytes).tolist()
            )
        )
        ids = [
            id_by_key.setdefault(key, len(id_by_key))
            for key in zip(bucket.tolist(), anchor_offset.tolist(), segments)
        ]

        locations = [
            batch["doc_id"].take(row_idx),
            pa.array(batch["start"].to_numpy()[row_idx] + offset),
        ]
        locations = pa.StructArray.from_arrays(locations, ["doc_id", "start"]).take(
            np.argsort(ids)
        )
        locations = pa.ListArray.from_arrays(
            arrays.offsets(np.bincount(ids)).astype(np.int32), locations
        )
        yield pa.record_batch(
            [*map(pa.array, zip(*id_by_key)), locations],
            ["bucket", "lead", "text", "places"],
        )


def _flag_repeated_windows(
    texts: list[bytes], anchors: np.ndarray, counts: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag each segment's windows that occur more than once across all segments, weighted by occurrence ``counts``."""
    suffix_ranks, suffix_lcp = compute_ranks_and_lcp(
        [text[anchor:] for text, anchor in zip(texts, anchors.tolist())]
    )
    prefix_ranks, prefix_lcp = compute_ranks_and_lcp(
        [text[:anchor][::-1] for text, anchor in zip(texts, anchors.tolist())]
    )
    n_windows = np.array([len(text) for text in texts]) - min_bytes + 1
    is_repeated = np.zeros((len(texts), n_windows.max()), bool)
    for prefix_len in range(anchors.max() + 1):
        rows = np.flatnonzero(
            (prefix_len <= anchors) & (anchors - prefix_len < n_windows)
        )
        prefix_groups = np.cumsum(prefix_lcp < prefix_len)[prefix_ranks[rows]]
        suffix_groups = np.cumsum(suffix_lcp < min_bytes - prefix_len)[
            suffix_ranks[rows]
        ]
        _, content_ids = np.unique(
            prefix_groups * (len(texts) + 1) + suffix_groups, return_inverse=True
        )
        is_repeated[rows, anchors[rows] - prefix_len] = (
            np.bincount(content_ids, counts[rows])[content_ids] > 1
        )
    return is_repeated


def _find_bucket_spans(batches: Batches, min_bytes: int) -> Batches:
    """Find each bucket's repeated spans. Salted buckets (odd ids) also emit distinct segments for the next pass."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        texts, counts = (
            batch["text"].to_pylist(),
            batch["places"].value_lengths().to_numpy(),
        )
        doc_ids, starts = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        loc_offsets = arrays.offsets(counts)
        is_repeated = _flag_repeated_windows(
            texts, batch["lead"].to_numpy(), counts, min_bytes
        )
        rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
        run_idx, loc_idx = arrays.expand_ranges(
            loc_offsets[rows[::2]], counts[rows[::2]]
        )
        begin = starts[loc_idx] + edges[::2][run_idx]
        end = starts[loc_idx] + edges[1::2][run_idx] - 1 + min_bytes
        names = ["doc_id", "start", "end", "text"]
        yield pa.record_batch(
            [doc_ids[loc_idx], begin, end, pa.nulls(len(loc_idx), pa.binary())], names
        )

        distinct = {
            texts[row]: loc_offsets[row]
            for row in np.flatnonzero(batch["bucket"].to_numpy() & 1)
        }
        loc_idx = list(distinct.values())
        pending = pa.array(list(distinct), pa.binary())
        yield pa.record_batch(
            [
                doc_ids[loc_idx],
                starts[loc_idx],
                pa.nulls(len(loc_idx), pa.int64()),
                pending,
            ],
            names,
        )


def _select_candidate_segments(
    anchors: DataFrame, counts: DataFrame, bucket_rows: int
) -> DataFrame:
    """Collect each chunk's segments whose n-gram appears in ``counts`` and assign buckets, salting skewed n-grams."""
    salt = f"pmod(xxhash64(doc_id, start, shape), ceil(count / {bucket_rows}))"
    bucket = f"if(count > {bucket_rows}, xxhash64(gram, {salt}) | 1, gram & -2)"
    return (
        anchors.join(counts, "gram")
        .groupBy("doc_id", "start")
        .agg(F.expr(f"collect_list(struct(shape, {bucket} AS bucket)) AS wanted"))
    )


def _run_search_pass(
    chunks: DataFrame, min_bytes: int, gram_bytes: int, bucket_rows: int
) -> DataFrame:
    """Run one search pass, returning repeated spans (null ``text``) and chunks for the next pass (non-null)."""
    find_anchors = partial(_find_anchors, min_bytes=min_bytes, gram_bytes=gram_bytes)
    with (
        lean_steps(chunks.sparkSession),
        written(
            chunks.mapInArrow(
                find_anchors, "doc_id long, start long, shape long, gram long"
            )
        ) as anchors,
        written(anchors.groupBy("gram").count().filter("count > 1")) as counts,
        written(_select_candidate_segments(anchors, counts, bucket_rows)) as candidates,
    ):
        return checkpoint_to_parquet(
            chunks.join(candidates, ["doc_id", "start"])
            .mapInArrow(
                partial(_extract_segments, min_bytes=min_bytes),
                f"bucket long, lead long, text binary, {_LOCATIONS_FIELD}",
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_bucket_spans, min_bytes=min_bytes),
                "doc_id long, start long, end long, text binary",
            )
        )


def _iter_search_passes(
    texts: DataFrame, min_bytes: int, bucket_rows: int, piece_bytes: int
) -> Iterator[DataFrame]:
    """Yield the spans found by each pass. They may overlap, and together they cover all repeated windows.

    Documents are chunked so that each window starts in exactly one chunk.
    """
    chunks = (
        texts.filter(f"octet_length(text) >= {min_bytes}")
        .selectExpr("doc_id", "binary(text) AS text")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(text) - {min_bytes}L, {piece_bytes}L)) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(text, start + 1, {piece_bytes + min_bytes - 1}) AS text",
        )
    )
    gram_bytes = -(-min_bytes // 3)
    while True:
        results = _run_search_pass(chunks, min_bytes, gram_bytes, bucket_rows)
        yield results.filter("text IS NULL").drop("text")
        chunks = results.filter("text IS NOT NULL").drop("end")
        if chunks.isEmpty():
            return
        gram_bytes = min_bytes - (min_bytes - gram_bytes) // 8


def _find_merged_spans(
    texts: DataFrame, min_bytes: int, bucket_rows: int, piece_bytes: int
) -> DataFrame:
    if bucket_rows < 4 or not 0 < min_bytes < 1 << 16:
        raise ValueError(
            "A bucket must hold at least 4 rows, and a window 1 to 65,535 bytes."
        )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reduce(
            DataFrame.union,
            _iter_search_passes(texts, min_bytes, bucket_rows, piece_bytes),
        )
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_rows: int = BUCKET_ROWS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the maximal UTF-8 byte ranges (``doc_id``, ``start``, exclusive ``end``) covered by repeated windows.

    A window is repeated if it also occurs at any other position, even an overlapping one. Windows never cross document
    boundaries. All occurrences are reported, including the first. ``bucket_rows`` and ``piece_bytes`` only control how
    the work is partitioned and do not affect the result.
    """
    return _find_merged_spans(select_texts(docs), min_bytes, bucket_rows, piece_bytes)


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, "text", 4 << 20):
        data, bounds = arrays.unpack_texts(batch["text"])
        row_idx, _ = arrays.expand_ranges(0, batch["spans"].value_lengths().to_numpy())
        start, end = (
            field.to_numpy() + bounds[row_idx]
            for field in batch["spans"].flatten().flatten()
        )
        edges = np.concatenate(
            [[0], np.column_stack([start, end]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        n_removed = np.bincount(row_idx, end - start, len(batch)).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": n_removed,
                "spans": batch["spans"],
                "kept": arrays.pack_binary(
                    data[keep_mask], bounds - arrays.offsets(n_removed)
                ),
            }
        )


def drop_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document.

    Returns one row per ``doc_id`` with ``n_bytes``, ``n_removed``, the sorted ``spans`` and the ``kept`` bytes.

    ``kept`` is binary because a span may end inside a multi-byte character. It is empty for null and empty texts.
    Texts shorter than a window are kept intact, while longer exact duplicates are removed entirely. Texts are searched
    in full regardless of length, and empty input returns no rows. See :mod:`kerbsight.llm.corpus` for how null ids,
    duplicate ids and extra columns are handled.
    """
    texts = select_texts(docs)
    spans_type = "array<struct<start long, end long>>"
    spans = _find_merged_spans(texts, min_bytes, BUCKET_ROWS, CHUNK_BYTES).groupBy(
        "doc_id"
    )
    spans = spans.agg(F.expr("sort_array(collect_list(struct(start, end))) AS spans"))
    annotated = texts.join(lookup(spans), "doc_id", "left").selectExpr(
        "doc_id", "text", f"CAST(coalesce(spans, array()) AS {spans_type}) AS spans"
    )
    return annotated.mapInArrow(
        _remove_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {spans_type}, kept binary",
    )
