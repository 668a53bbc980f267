"""Fuzzy line deduplication: keep one occurrence from each group of exact and near-duplicate lines in a corpus.

Lines are normalised by lowercasing and collapsing each run of ASCII punctuation and whitespace to a single space. Each
line gets several independently seeded, weighted SimHash fingerprints of its byte n-grams. Joining on the pigeonhole
blocks of each fingerprint produces candidate pairs. Pairs that meet the edit similarity threshold become graph edges,
and the connected components are the duplicate groups.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup
from kerbsight.llm import batches as arrays
from kerbsight.llm.batches import Batches
from kerbsight.llm.corpus import NO_DICTIONARY_OPTIONS, materialize, select_texts
from kerbsight.llm.edit_distance import edit_similar
from kerbsight.llm.hamming import (
    find_candidate_tables,
    pigeonhole_masks,
    find_multi_seed_edges,
    compute_weighted_simhashes,
)
from kerbsight.operators.graphs import connected_components

_CONTENT_KEY = ["digest", "fingerprint"]

# Bytes of text fingerprinted per chunk. A chunk's n-gram hashes should fit in the CPU cache.
_CHUNK_BYTES = 32 << 10


@dataclass(frozen=True)
class LineMatchConfig:
    """Parameters that determine when two lines match.

    Fingerprints are split into ``blocks`` blocks, and a candidate pair must agree on all but ``radius`` of them. This
    covers every pair within Hamming distance ``radius`` and many more distant pairs, which are also verified unless
    their distance exceeds ``max_distance``. Five blocks give 25-bit join keys, suitable for a few billion lines; six
    scale to a hundred times as many, with lower recall on distant pairs.

    A single fingerprint misses many sufficiently similar pairs, so each line gets ``seeds`` independently seeded
    fingerprints, and a pair is a candidate if it qualifies under any of them. Cost is linear in the number of seeds.
    Lines of only a few words may share no n-gram with their near duplicates, in which case no seed will find them.

    N-grams are ``gram_bytes`` bytes long, at most 8. Shorter n-grams improve recall because an edit changes fewer of
    them, but below 5 bytes unrelated lines share so many that false positives grow quadratically with corpus size.
    """

    min_similarity: float = 0.8
    radius: int = 3
    blocks: int = 5
    max_distance: int = 8
    gram_bytes: int = 5
    seeds: int = 10

    def __post_init__(self):
        if not 1 <= self.gram_bytes <= 8:
            raise ValueError("A gram has 1 to 8 bytes.")
        if self.seeds < 1:
            raise ValueError("There must be at least one seed.")


def _normalize_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise lines to lowercase, space-delimited words.

    ``normalize_words`` already lowercases A-Z, so only non-ASCII lines need the slower Unicode lowercasing.
    """
    non_ascii = pc.invert(pc.string_is_ascii(lines))
    lowercased = pc.replace_with_mask(
        lines, non_ascii, pc.utf8_lower(lines.filter(non_ascii))
    )
    return arrays.normalize_words(lowercased, arrays.PUNCTUATION_TABLE)


def _compute_fingerprints(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
    gram_bytes: int,
    seeds: int,
) -> np.ndarray:
    """Compute a row of fingerprints per line from its byte n-grams. A line under ``gram_bytes`` is a single n-gram."""
    fingerprints = np.empty((len(starts), seeds), np.int64)
    all_ngrams = arrays.byte_ngrams(data)
    first_ngrams = arrays.truncate_ngrams(
        all_ngrams[starts], np.minimum(ends - starts, gram_bytes)
    )
    ngram_ends = np.maximum(ends - gram_bytes, starts) + 1
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(starts // _CHUNK_BYTES, prepend=-1)), len(starts)]
    ):
        chunk, base = slice(first, end), starts[first]
        ngrams = arrays.truncate_ngrams(
            all_ngrams[base : ngram_ends[end - 1]], gram_bytes
        )
        ranges = starts[chunk] - base, ngram_ends[chunk] - base
        ngrams[ranges[0]] = first_ngrams[chunk]
        fingerprints[chunk] = compute_weighted_simhashes(
            arrays.mix64(ngrams), *ranges, digests[chunk], seeds
        )
    return fingerprints


def _hash_lines(batches: Batches, gram_bytes: int, seeds: int) -> Batches:
    """Hash every line that contains a word.

    A line's 128-bit content key consists of the digest of its normalised text and its first fingerprint.
    """
    for batch in arrays.slice_batches(batches, "text", 512 << 10):
        lines = pc.split_pattern(batch["text"], "\n")
        row_idx, line_numbers = arrays.expand_ranges(
            0, lines.value_lengths().to_numpy()
        )
        data, bounds = _normalize_lines(lines.flatten())
        has_words = np.diff(bounds) > 1
        starts, ends = bounds[:-1][has_words], bounds[1:][has_words]
        text = data.tobytes()
        normalized = (text[start:end] for start, end in zip(starts.data, ends.data))
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(starts)
        ).view(np.int64)
        simhashes = _compute_fingerprints(
            data, starts, ends, digests, gram_bytes, seeds
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx[has_words]),
                "line": line_numbers[has_words].astype(np.int32),
                "digest": digests,
                "fingerprint": simhashes[:, 0],
                "fingerprints": pa.FixedSizeListArray.from_arrays(
                    simhashes.ravel(), seeds
                ).cast(pa.list_(pa.int64())),
            }
        )


def _extract_requested_lines(batches: Batches) -> Batches:
    """Extract the normalised text of the lines listed in each document's ``wanted`` column."""
    for batch in arrays.slice_batches(batches, "text"):
        lines = pc.split_pattern(batch["text"], "\n")
        requested = batch["wanted"].flatten()
        first_line = np.repeat(
            lines.offsets.to_numpy()[:-1], batch["wanted"].value_lengths().to_numpy()
        )
        selected = lines.values.take(first_line + requested.field("line").to_numpy())
        normalized = arrays.pack_binary(*_normalize_lines(selected))
        texts = pc.ascii_trim(normalized.cast(pa.string()), " ")
        yield pa.record_batch({"node": requested.field("node"), "text": texts})


def _cluster_lines(
    texts: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``component`` of each distinct line that is connected to a line with a smaller node id.

    The search first runs on fingerprints alone, so text is shuffled only for lines that have a close neighbour.
    """
    search_args = (
        config.seeds,
        pigeonhole_masks(config.radius, config.blocks),
        config.max_distance,
    )
    collisions = lookup(find_candidate_tables(lines, *search_args))
    nearby = materialize(
        lines.select("node", "source", "fingerprints").join(collisions, "node"),
        NO_DICTIONARY_OPTIONS,
    )
    requested = nearby.groupBy("source.doc_id").agg(
        F.expr("collect_list(struct(source.line, node)) AS wanted")
    )
    source_docs = texts.join(lookup(requested), "doc_id")
    candidates = source_docs.mapInArrow(
        _extract_requested_lines, "node long, text string"
    ).join(nearby.drop("source"), "node")
    is_similar = partial(edit_similar, min_similarity=config.min_similarity)
    return connected_components(
        find_multi_seed_edges(
            materialize(candidates, NO_DICTIONARY_OPTIONS), *search_args, is_similar
        )
    )


def _find_duplicates(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    hash_lines = partial(_hash_lines, gram_bytes=config.gram_bytes, seeds=config.seeds)
    schema = (
        "doc_id long, line int, digest long, fingerprint long, fingerprints array<long>"
    )
    occurrences = materialize(
        texts.mapInArrow(hash_lines, schema), NO_DICTIONARY_OPTIONS
    )
    # Any occurrence can supply the line's text. Aggregating numeric columns instead of a struct avoids a sort.
    distinct = occurrences.groupBy(*_CONTENT_KEY, "fingerprints").agg(
        F.expr("struct(first(doc_id) AS doc_id, first(line) AS line) AS source"),
        F.expr("count(*) AS n"),
    )
    lines = materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()),
        NO_DICTIONARY_OPTIONS,
    )
    components = _cluster_lines(texts, lines, config)
    components = lookup(
        components.union(
            components.selectExpr("component AS node", "component").distinct()
        )
    )
    duplicates = lines.join(components, "node", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates = lookup(
        duplicates.selectExpr(*_CONTENT_KEY, "coalesce(component, node) AS component")
    )
    members = materialize(
        occurrences.join(duplicates, _CONTENT_KEY).select("component", "doc_id", "line")
    )
    canonical_lines = lookup(
        members.groupBy("component").agg(F.expr("min(struct(doc_id, line)) AS keeper"))
    )
    return (
        members.join(canonical_lines, "component")
        .selectExpr(
            "doc_id", "line", "keeper.doc_id AS keep_doc_id", "keeper.line AS keep_line"
        )
        .filter("doc_id != keep_doc_id OR line != keep_line")
    )


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Map each duplicate (``doc_id``, zero-based ``line``) to the retained line (``keep_doc_id``, ``keep_line``)."""
    return _find_duplicates(select_texts(docs), config)


def _remove_lines(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, "text", 4 << 20):
        lines = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        removed = batch["removed_lines"]
        bounds = lines.offsets.to_numpy()
        mask = np.ones(len(lines.values), bool)
        mask[
            np.repeat(bounds[:-1], removed.value_lengths().to_numpy())
            + removed.flatten().to_numpy()
        ] = False
        remaining = pa.ListArray.from_arrays(
            arrays.offsets(mask)[bounds].astype(np.int32), lines.values.filter(mask)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(remaining, "\n"),
                "n_lines": lines.value_lengths().cast(pa.int64()),
                "n_removed": removed.value_lengths().cast(pa.int64()),
                "removed_lines": removed,
            }
        )


def drop_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    Returns one row per ``doc_id`` with the remaining ``text``, the original line count ``n_lines``, ``n_removed`` and
    ``removed_lines``.

    Lines are split on line feeds. In each duplicate group, the first line of the lowest ``doc_id`` is kept unchanged.
    Lines without words are always kept, so a null or empty text counts as one retained line. Lines are compared in full
    regardless of length, and empty input returns no rows. See :mod:`kerbsight.llm.corpus` for how null ids, duplicate
    ids and extra columns are handled.
    """
    texts = select_texts(docs)
    removed = (
        _find_duplicates(texts, config)
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(line)) AS lines"))
    )
    annotated = texts.join(lookup(removed), "doc_id", "left").selectExpr(
        "doc_id",
        "text",
        "CAST(coalesce(lines, array()) AS array<int>) AS removed_lines",
    )
    schema = "doc_id long, text string, n_lines long, n_removed long, removed_lines array<int>"
    return annotated.mapInArrow(_remove_lines, schema)
