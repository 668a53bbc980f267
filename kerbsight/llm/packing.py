"""Pack documents into training sequences, ordered along a Hilbert curve over their token counts.

Each document's token ids are feature-hashed into a count vector and randomly projected to a few dimensions. Documents
are range-sorted by the Hilbert key of that point, concatenated and split into sequences. As a result, similar documents
share a context window and only the final sequence needs padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.batches import (
    Batches,
    mix64,
    pack_binary,
    expand_ranges,
    slice_batches,
    unpack_texts,
)
from kerbsight.llm.corpus import materialize, select_texts
from kerbsight.llm.hilbert import hilbert_keys
from kerbsight.llm.tokenizer import BytePairEncoder, broadcast_tokenizer
from kerbsight.operators.ordered import with_preceding_aggregates

SEQUENCE_TOKENS = 1024
END_ID = 0

_FEATURE_BITS = 10
_DIMENSIONS = 6
_AXIS_BITS = 10
_SORT_KEY = ["curve_key", "doc_id"]
_DOCUMENT_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def _compute_curve_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each document's feature-hashed and randomly projected token counts."""
    n_docs = len(bounds) - 1
    n_features = 1 << _FEATURE_BITS
    feature_idx = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _FEATURE_BITS
    )
    flat_idx = np.repeat(np.arange(n_docs) * n_features, np.diff(bounds)) + feature_idx
    counts = np.bincount(flat_idx, minlength=n_docs * n_features).reshape(
        n_docs, n_features
    )
    unit_vectors = np.sqrt(counts / np.maximum(np.diff(bounds), 1)[:, None])
    signs = np.sign(
        mix64(np.arange(_DIMENSIONS * n_features, dtype=np.uint64)).view(np.int64)
    ).astype(float)
    projected = np.einsum(
        "df,af->da", unit_vectors, signs.reshape(_DIMENSIONS, n_features)
    )
    # The projections are approximately standard normal, so the logistic function spreads them evenly along each axis.
    return hilbert_keys(
        (((1 << _AXIS_BITS) - 1) / (1 + np.exp(-1.7 * projected))).astype(np.int64),
        _AXIS_BITS,
    )


def _tokenize_batches(batches: Batches, tokenizer: Broadcast, end_id: int) -> Batches:
    """Compute each document's curve key and token ids, storing the ids in the narrowest type the vocabulary allows."""
    encoder = BytePairEncoder(tokenizer.value)
    id_type = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
    for batch in slice_batches(batches, "text", 3 << 20, 1024):
        ids, bounds = encoder.encode(batch["text"])
        with_eos = np.insert(ids.astype(id_type), bounds[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": _compute_curve_keys(ids, bounds),
                "doc_tokens": np.diff(bounds) + 1,
                "ids": pack_binary(
                    with_eos.view(np.uint8),
                    (bounds + np.arange(len(bounds))) * with_eos.itemsize,
                ),
            }
        )


def _split_at_sequence_boundaries(batches: Batches, sequence_tokens: int) -> Batches:
    """Split each document at sequence boundaries, using the ``before`` column as its global token offset."""
    for batch in slice_batches(batches, "ids", 2 << 20):
        doc_offsets = batch["before"].to_numpy()
        n_tokens = batch["doc_tokens"].to_numpy()
        data, _ = unpack_texts(batch["ids"])
        ids = data.view(f"<u{len(data) // n_tokens.sum()}").astype(np.int32)
        first_seq = doc_offsets // sequence_tokens
        last_seq = (doc_offsets + n_tokens - 1) // sequence_tokens
        row_idx, sequence_ids = expand_ranges(first_seq, last_seq - first_seq + 1)
        starts = np.maximum(sequence_ids * sequence_tokens, doc_offsets[row_idx])
        lengths = (
            np.minimum(
                (sequence_ids + 1) * sequence_tokens, (doc_offsets + n_tokens)[row_idx]
            )
            - starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts - doc_offsets[row_idx],
                "length": lengths,
                "doc_tokens": n_tokens[row_idx],
                "sequence_id": sequence_ids,
                "offset": starts % sequence_tokens,
                "curve_key": batch["curve_key"].take(row_idx),
                "ids": pack_binary(
                    ids.view(np.uint8), np.append(0, np.cumsum(lengths)) * ids.itemsize
                ),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, the part of a document within one sequence.

    Each document is encoded as its token ids followed by ``end_id``. A piece holds ``length`` of the document's
    ``doc_tokens`` ids, beginning at ``start``, and is placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are
    little-endian 32-bit integers. Sequences are numbered from 0 in curve order, and the result is independent of the
    input partitioning.

    Ties on the curve key are broken by ``doc_id``, so even heavily skewed keys are spread across tasks. A null or empty
    text is encoded as just ``end_id``, a long text spans as many sequences as needed, and empty input returns no rows.
    See :mod:`kerbsight.llm.corpus` for how null ids, duplicate ids and extra columns are handled.
    """
    tokenize = partial(
        _tokenize_batches,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id=end_id,
    )
    tokenized = materialize(select_texts(docs).mapInArrow(tokenize, _DOCUMENT_SCHEMA))
    partitioned = tokenized.drop("ids").repartitionByRange(*_SORT_KEY)
    with_partition_id = materialize(
        partitioned.withColumn("stretch", F.spark_partition_id())
    )
    doc_offsets = with_preceding_aggregates(
        with_partition_id,
        [],
        _SORT_KEY,
        F.col("stretch"),
        before=(F.sum, F.col("doc_tokens")),
    )
    with_offsets = tokenized.join(
        doc_offsets.selectExpr("doc_id", "coalesce(before, 0) AS before"), "doc_id"
    )
    return with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, sequence_tokens=sequence_tokens),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``sequence_tokens`` unless ``n_tokens`` is a power of two.
    """
    pad_length = f"if(bit_count(n_tokens) = 1, 0, {sequence_tokens} - n_tokens)"
    padding = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({pad_length})))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.expr("sort_array(collect_list((offset, doc_id, ids))) AS parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"concat(aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)), {padding}) AS ids",
        )
    )
