"""Benchmark contamination detection using Wu-Manber search for all word windows (n-grams) of the benchmark items."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm import wu_manber
from kerbsight.llm.batches import (
    PUNCTUATION_TABLE,
    SPACE,
    Batches,
    expand_ranges,
    slice_batches,
    normalize_words,
)
from kerbsight.llm.corpus import materialize, select_texts, exclude_documents

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 8 << 20


def _build_window_index(items: pa.Table, window_words: int) -> dict:
    """Build a search index of the items' windows, including surrounding spaces, and map each window to its item."""
    data, text_offsets = normalize_words(
        items["text"].combine_chunks(), PUNCTUATION_TABLE
    )
    space_positions = np.flatnonzero(data == SPACE)
    first_space_idx = np.searchsorted(space_positions, text_offsets)
    word_counts = np.diff(first_space_idx) - 1
    widths = np.minimum(word_counts, window_words)
    item_idx, start_idx = expand_ranges(
        first_space_idx[:-1], np.where(word_counts > 0, word_counts - widths + 1, 0)
    )
    index = wu_manber.build_index(
        data,
        space_positions[start_idx],
        space_positions[start_idx + widths[item_idx]] + 1,
    )
    return {
        "index": index,
        "item": item_idx,
        "width": widths,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark into one or more shards of roughly ``shard_bytes`` each."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "make_valid_utf8(string(text)) AS text"
    )
    items = items.filter("text IS NOT NULL").distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', item_id, text)) + 16), 1)"
    ).first()[0]
    num_shards = -(-total_bytes // shard_bytes)
    return (
        items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        for shard in range(num_shards)
    )


def _to_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _find_hits(batches: Batches, shard: Broadcast) -> Batches:
    """Yield each document's matched word positions (``hit``) and matching benchmark item ids (``items``)."""
    window_index = shard.value
    for batch in slice_batches(batches, "text", 4 << 20):
        data, text_offsets = normalize_words(batch["text"], PUNCTUATION_TABLE)
        space_positions = np.flatnonzero(data == SPACE)
        first_space_idx = np.searchsorted(space_positions, text_offsets)
        match_starts, window_idx = np.fromiter(
            wu_manber.find_occurrences(window_index["index"], data), (np.int64, 2)
        ).T
        item_idx = window_index["item"][window_idx]

        hit_words = np.unique(
            expand_ranges(
                np.searchsorted(space_positions, match_starts),
                window_index["width"][item_idx],
            )[1]
        )
        word_rows = np.searchsorted(first_space_idx, hit_words, "right") - 1
        item_rows, item_idx = np.unique(
            [np.searchsorted(text_offsets, match_starts, "right") - 1, item_idx], axis=1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(first_space_idx) - 1,
                "hit": _to_list_array(
                    pa.array(hit_words - first_space_idx[word_rows], pa.int32()),
                    word_rows,
                    len(batch),
                ),
                "items": _to_list_array(
                    window_index["item_ids"].take(item_idx).cast(pa.string()),
                    item_rows,
                    len(batch),
                ),
            }
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, zero-based ``hit_words``, ``item_ids`` and ``contaminated`` for each ``doc_id``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark row (``item_id``, ``text``), or all words of a shorter row. A word
    is a hit if it is part of a window match. ``item_ids`` are distinct and sorted as strings. A document is
    contaminated if it has at least one hit and at least ``min_hit_percent`` percent of its words are hits.

    Document texts are never shuffled. The corpus is scanned once per ``shard_bytes`` of benchmark data, which bounds
    the size of each broadcast.

    Null and empty texts have no words in either input. Items with a null id produce hits but are omitted from
    ``item_ids``, and duplicate items count once. An empty benchmark produces no hits, and an empty corpus produces no
    rows. See :mod:`kerbsight.llm.corpus` for the handling of null and duplicate document ids and other columns.
    """
    texts, shard_results = select_texts(docs), []
    for items in _shard_benchmark(benchmark, shard_bytes):
        shard = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(items, window_words)
        )
        schema = "doc_id long, n_words long, hit array<int>, items array<string>"
        shard_results.append(
            materialize(texts.mapInArrow(partial(_find_hits, shard=shard), schema))
        )
        shard.destroy()
    merged_hits, items = (
        f"sort_array(array_distinct(flatten(collect_list({column}))))"
        for column in ("hit", "items")
    )
    return (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "n_words")
        .agg(
            F.expr(f"{merged_hits} AS hit_words"),
            F.expr(f"array_compact({items}) AS item_ids"),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(hit_words)) AS n_hit",
            "hit_words",
            "item_ids",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. ``options`` are passed to :func:`detect_contamination`."""
    return exclude_documents(
        docs, detect_contamination(docs, benchmark, **options).filter("contaminated")
    )
