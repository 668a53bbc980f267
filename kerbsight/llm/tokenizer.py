"""Byte-level BPE with separate pre-tokenization and merge stages, so costly merges run once per distinct pre-token.

A *pre-token* is a word, a number, a run of punctuation or whitespace, or an English contraction. Tokens never span
pre-token boundaries, so a text's token ids are the concatenation of its pre-tokens' ids.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbsight.llm.batches import SPACE, offsets, pack_binary, unpack_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# One sample character for each class that the pre-tokenizer groups by: letter, number, other and whitespace.
_CHAR_CLASSES = "a1!\t"
_WHITESPACE_CLASS = _CHAR_CLASSES.index("\t")
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_MAX_CACHE_BYTES = 6 << 20


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def has_deterministic_pieces(config: dict) -> bool:
    """Return whether a ``tokenizers`` config has no dropout and matches added tokens regardless of context."""
    context_sensitive = any(
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    return not context_sensitive and not config["model"].get("dropout")


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a ``tokenizers`` config is deterministic and splits unmodified text the way this module does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and has_deterministic_pieces(config)
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``tokenizers`` JSON file and broadcast its contents, so executors do not need a local copy."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    if not is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return spark.sparkContext.broadcast(tokenizer_json)


def _byte_alphabet() -> np.ndarray:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100."""
    is_remapped = np.array(
        [not chr(byte).isprintable() or byte == SPACE for byte in range(256)]
    )
    return np.where(is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u2"
    )


class BytePairEncoder:
    """Executor-side encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = np.dtype(
            "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._alphabet = _byte_alphabet()
        added_tokens = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added = {
            self._spelt(np.frombuffer(content, np.uint8)): [token_id]
            for content, token_id in added_tokens.items()
        }
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(0x110000, len(_CHAR_CLASSES), np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(256) % 128).tobytes()
        self._known = pa.array([], pa.binary())
        self._known_ids = self.pieces(self._known)

    def _spelt(self, data: np.ndarray) -> str:
        return self._alphabet[data].tobytes().decode("utf-16-le")

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, probing ``tokenizers`` so that its Unicode version applies."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == len(_CHAR_CLASSES)]
        ):
            split_counts = [
                len(self._splitter.pre_tokenize_str(sample + chr(code_point)))
                for sample in _CHAR_CLASSES
            ]
            self._kinds[code_point] = split_counts.index(1)
        return self._kinds[code_points]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offset into it."""
        data, text_offsets = unpack_texts(texts)
        raw = data.tobytes()
        non_ascii = np.flatnonzero(data >= 0x80)
        char_class = np.frombuffer(
            bytearray(raw).translate(self._ascii_kinds), np.uint8
        )
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_class[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )

        added_spans = [
            match.span()
            for start, end in zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(added_spans, int)
        ] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_class[1:] != char_class[:-1]

        # The last whitespace character before non-whitespace is its own pre-token or, if a space, prefixes the next.
        is_whitespace = char_class == _WHITESPACE_CLASS
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != SPACE
        while (is_continuation_byte := data[last_whitespace] >> 6 == 2).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True

        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)

    def _words(self, pre_tokens: pa.Array) -> list[str]:
        data, word_offsets = unpack_texts(pre_tokens)
        mapped_text, word_offsets = self._spelt(data), word_offsets.tolist()
        return [
            mapped_text[start:end] for start, end in zip(word_offsets, word_offsets[1:])
        ]

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        tokenize = self._model.tokenize
        added_tokens = self._added
        return pa.array(
            [
                len(added_tokens.get(word) or tokenize(word))
                for word in self._words(pre_tokens)
            ],
            pa.int64(),
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        tokenize = self._model.tokenize
        added_tokens = self._added
        ids = (
            added_tokens.get(word) or [token.id for token in tokenize(word)]
            for word in self._words(pre_tokens)
        )
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Caches pre-tokens up to a size limit."""
        pre_tokens, text_offsets = self.split(texts)
        encoded = pre_tokens.dictionary_encode()
        cached_codes = (
            pc.index_in(self._known, encoded.dictionary)
            .fill_null(len(encoded.dictionary))
            .to_numpy()
        )
        table_idx = np.full(len(encoded.dictionary) + 1, -1)
        table_idx[cached_codes] = np.arange(len(cached_codes))
        uncached_codes = np.flatnonzero(table_idx[:-1] < 0)
        table_idx[uncached_codes] = len(cached_codes) + np.arange(len(uncached_codes))
        uncached = encoded.dictionary.take(uncached_codes)
        id_table = pa.concat_arrays([self._known_ids, self.pieces(uncached)])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                id_table,
            )
        ids = id_table.take(table_idx[:-1]).take(encoded.indices)
        return (
            ids.flatten().to_numpy(),
            offsets(ids.value_lengths().to_numpy())[text_offsets],
        )
