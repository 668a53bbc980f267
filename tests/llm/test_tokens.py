"""Token counts and packed sequences agree with the tokenizer library."""

import json
import zlib
from itertools import product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbsight.llm import packing, queries
from kerbsight.llm.hilbert import hilbert_keys
from kerbsight.llm.piece_counters import broadcast_counter
from kerbsight.llm.token_counts import compute_token_counts
from kerbsight.llm.tokenizer import BytePairEncoder, broadcast_tokenizer, tokenizer_path
from tests.brute_force import group_rows
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    create_edge_case_documents,
    random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sdlre1.é  \x85\x1c²",
    "'ll",
    "'S",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
EDGE_CASE_FRAGMENTS += [*"▁Σİ\u0301", "<s>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def sample_ids(sample_dir, ids_of):
    return {
        row["doc_id"]: ids_of(row["text"]) for row in read_rows(sample_dir, "documents")
    }


@settings(max_examples=600)
@given(st.lists(TEXTS, max_size=5))
def test_pre_token_encoding_matches_library_ids(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def other_file(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def other_count(other_file):
    if other_file.endswith(".model"):
        model = SentencePieceProcessor(model_file=other_file)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(other_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def other_counter(spark, other_file):
    return broadcast_counter(spark, other_file)()


@settings(max_examples=600)
@given(texts=st.lists(TEXTS, max_size=5))
def test_piece_counts_sum_to_library_count_for_other_tokenizers(
    other_counter, other_count, texts
):
    pre_tokens, offsets = other_counter.split(pa.array(texts, pa.string()))
    piece_counts = other_counter.count_pieces(pre_tokens).to_pylist()
    assert [
        sum(piece_counts[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == list(map(other_count, texts))


def test_edge_case_token_counts_with_other_tokenizers(spark, other_file, other_count):
    counts = compute_token_counts(
        create_edge_case_documents(spark), other_file, frequent_bytes=3000
    )
    assert collect_sorted_tuples(counts.drop("n_bytes")) == [
        (doc_id, other_count(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]


def test_counter_rejects_tokenizer_without_pre_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "whole.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="pre-tokens"):
        broadcast_counter(spark, str(tmp_path / "whole.json"))


def test_token_count_query_matches_library(spark, sample_dir, sample_ids):
    expected = sorted(
        (doc_id, len(ids), len(ids) > 1024) for doc_id, ids in sample_ids.items()
    )
    assert (
        collect_sorted_tuples(
            queries.document_token_counts(spark, sample_dir).drop("n_bytes")
        )
        == expected
    )


@pytest.mark.parametrize("frequent_bytes", [0, 3000])
def test_edge_case_token_counts_are_independent_of_join_split(
    spark, ids_of, frequent_bytes
):
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert (
        collect_sorted_tuples(
            compute_token_counts(
                create_edge_case_documents(spark), tokenizer_path(), frequent_bytes
            )
        )
        == expected
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_query_packs_every_token_once_into_full_sequences(
    spark, sample_dir, sample_ids
):
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))

    def check_contiguous_length(group: list[dict], offset_col: str) -> int:
        ends = np.cumsum(
            [piece["length"] for piece in sorted(group, key=itemgetter(offset_col))]
        ).tolist()
        assert sorted(map(itemgetter(offset_col), group)) == [0, *ends[:-1]]
        return ends[-1]

    for piece in pieces:
        ids = np.array([*sample_ids[piece["doc_id"]], 0], "<u4")
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(ids)
    totals = {
        doc_id: check_contiguous_length(group, "start")
        for doc_id, group in group_rows(pieces, itemgetter("doc_id")).items()
    }
    assert totals == {doc_id: len(ids) + 1 for doc_id, ids in sample_ids.items()}
    sequences = group_rows(pieces, itemgetter("sequence_id"))
    *full_lengths, last_length = (
        check_contiguous_length(sequences[seq_id], "offset")
        for seq_id in range(len(sequences))
    )
    assert set(full_lengths) == {1024} and last_length <= 1024


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rows = collect_sorted_tuples(
        packing.assemble_sequences(
            packing.pack_documents(create_edge_case_documents(spark), tokenizer_path()),
            pad_id=7,
        )
    )
    doc_order = list(
        dict.fromkeys(doc_id for _, _, doc_ids, _, _ in rows for doc_id in doc_ids)
    )
    expected = [
        token for doc_id in doc_order for token in [*ids_of(EDGE_CASE_TEXTS[doc_id]), 0]
    ]
    assert sorted(doc_order) == list(EDGE_CASE_TEXTS)
    assert np.frombuffer(
        b"".join(row[-1] for row in rows), "<u4"
    ).tolist() == expected + [7] * (-len(expected) % 1024)


def test_similar_documents_are_packed_adjacently(spark):
    texts = {
        doc_id: edited(random_text(doc_id % 10, 200), doc_id) for doc_id in range(100)
    }
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path()).filter(
        "start = 0"
    )
    cluster_ids = [
        doc_id % 10
        for *_, doc_id in collect_sorted_tuples(
            pieces, "sequence_id", "offset", "doc_id"
        )
    ]
    assert np.mean(np.diff(cluster_ids) == 0) > 0.6
