"""Count tokens without building token ids, by counting each distinct pre-token's pieces and joining to documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.batches import Batches, slice_batches
from kerbsight.llm.corpus import materialize, select_texts
from kerbsight.llm.piece_counters import CounterLoader, broadcast_counter

MAX_FREQUENT_BYTES = 16 << 20

_SLICE_BYTES = 4 << 20


def _count_pre_tokens(batches: Batches, load_counter: CounterLoader) -> Batches:
    counter = load_counter()
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            counter.split(batch["text"])[0].value_counts().flatten(),
            ["pre_token", "frequency"],
        )


def _with_piece_counts(batches: Batches, load_counter: CounterLoader) -> Batches:
    counter = load_counter()
    for batch in slice_batches(batches, "pre_token"):
        yield batch.append_column("pieces", counter.count_pieces(batch["pre_token"]))


def _build_vocabulary(texts: DataFrame, load_counter: CounterLoader) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``frequency`` and number of ``pieces``."""
    count_fn = partial(_count_pre_tokens, load_counter=load_counter)
    partial_counts = texts.mapInArrow(count_fn, "pre_token binary, frequency long")
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    schema = "pre_token binary, frequency long, pieces long"
    return materialize(
        frequencies.mapInArrow(
            partial(_with_piece_counts, load_counter=load_counter), schema
        )
    )


def _collect_frequent_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens whose total measured size fits within ``max_bytes``."""
    banded = vocabulary.withColumn("band", F.expr("int(4 * log2(frequency))"))
    sizes = dict(
        banded.groupBy("band").agg(F.expr("sum(length(pre_token) + 12)")).collect()
    )
    top_bands = [
        band
        for band in sizes
        if sum(size for other, size in sizes.items() if other >= band) <= max_bytes
    ]
    return (
        banded.filter(F.col("band").isin(top_bands))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens_per_document(
    batches: Batches, load_counter: CounterLoader, frequent: Broadcast
) -> Batches:
    """Count the occurrences of each pre-token in each document.

    Frequent pre-tokens are joined to their piece counts map-side and summed into one row per document, with a null
    ``pre_token``.
    """
    counter = load_counter()
    frequent_table = frequent.value
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        pre_tokens, text_offsets = counter.split(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        sentinel = len(encoded.dictionary)
        pieces = np.zeros(sentinel + 1, np.int32)
        pieces[
            pc.index_in(frequent_table["pre_token"], encoded.dictionary).fill_null(
                sentinel
            )
        ] = frequent_table["pieces"].to_numpy()
        pieces = pieces[codes]
        row_idx = np.repeat(np.arange(len(batch)), np.diff(text_offsets))

        names = ["doc_id", "pre_token", "frequency", "n_bytes"]
        sums = np.bincount(row_idx, pieces, len(batch)).astype(np.int64)
        sizes = pc.binary_length(batch["text"])
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.nulls(len(batch), pa.binary()),
                sums,
                sizes.cast("int64"),
            ],
            names,
        )
        pairs, counts = np.unique(
            row_idx[pieces == 0] << 32 | codes[pieces == 0], return_counts=True
        )
        rare_pre_tokens = encoded.dictionary.take(pairs & 0xFFFFFFFF)
        yield pa.record_batch(
            [
                batch["doc_id"].take(pairs >> 32),
                rare_pre_tokens,
                counts,
                np.zeros_like(counts),
            ],
            names,
        )


def compute_token_counts(
    docs: DataFrame, tokenizer_file: str, frequent_bytes: int = MAX_FREQUENT_BYTES
) -> DataFrame:
    """Return the UTF-8 size (``n_bytes``) and token count (``n_tokens``) for each ``doc_id``.

    Counts match ``tokenizers`` for a ``.json`` file and ``sentencepiece`` for a ``.model`` file. No special tokens are
    added. A special token's string inside a text is one token for the former and ordinary text for the latter.

    To avoid skew from hot keys, up to ``frequent_bytes`` of the most frequent pre-tokens are broadcast, and the rest
    use a shuffle join. This threshold does not affect the result.

    Null and empty texts have zero bytes and tokens, long texts are never truncated, and empty input returns no rows.
    See :mod:`kerbsight.llm.corpus` for the handling of null ids, duplicate ids and extra columns.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    load_counter = broadcast_counter(spark, tokenizer_file)
    vocabulary = _build_vocabulary(texts, load_counter)
    frequent = spark.sparkContext.broadcast(
        _collect_frequent_pre_tokens(vocabulary, frequent_bytes)
    )
    count_fn = partial(
        _count_pre_tokens_per_document, load_counter=load_counter, frequent=frequent
    )
    counts = materialize(
        texts.mapInArrow(
            count_fn, "doc_id long, pre_token binary, frequency long, n_bytes long"
        )
    )
    frequent_counts = counts.filter("pre_token IS NULL").selectExpr(
        "doc_id", "n_bytes", "frequency AS n_tokens"
    )
    rare_counts = counts.join(vocabulary.drop("frequency"), "pre_token").selectExpr(
        "doc_id", "0L", "frequency * pieces"
    )
    return (
        frequent_counts.union(rare_counts)
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")])
    )
