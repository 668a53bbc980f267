"""Near-duplicate document detection using SimHash over word shingles and covering locality-sensitive hashing (LSH)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.batches import (
    WHITESPACE_TABLE,
    SPACE,
    Batches,
    offsets,
    expand_ranges,
    slice_batches,
    normalize_words,
)
from kerbsight.llm.corpus import materialize, select_texts, exclude_documents
from kerbsight.llm.hamming import covering_masks, find_near_edges, compute_simhashes
from kerbsight.operators.graphs import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        data, bounds = normalize_words(batch["text"], WHITESPACE_TABLE)
        spaces = np.flatnonzero(data == SPACE)
        first_space = np.searchsorted(spaces, bounds)
        n_words = np.diff(first_space) - 1
        width = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
        row_idx, word_idx = expand_ranges(first_space[:-1], n_shingles)
        text, starts, ends = (
            data.tobytes(),
            spaces[word_idx] + 1,
            spaces[word_idx + width[row_idx]],
        )
        shingles = (text[start:end] for start, end in zip(starts.data, ends.data))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(word_idx),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": compute_simhashes(hashes, offsets(n_shingles)),
            }
        )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each document's 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half of the document's shingles. Words are split on ASCII
    whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints match when their Hamming distance is at most ``max_distance``, with no false negatives. Identical
    fingerprints are deduplicated before the search. Null and empty texts are matched like any other, texts are never
    truncated, and empty input returns no rows. See :mod:`kerbsight.llm.corpus` for how null ids, duplicate ids and
    extra columns are handled.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_near_edges(nodes, covering_masks(max_distance), max_distance)
    )
    node_components = nodes.join(components, "node", "left")
    return doc_fingerprints.join(node_components, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "coalesce(component, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each :func:`find_near_duplicates` group, preserving all columns."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )
