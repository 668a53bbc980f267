"""Pre-tokenization and subword piece counting for ``tokenizers`` files and SentencePiece models.

Every counter implements the same ``split`` and ``count_pieces`` methods as
:class:`kerbsight.llm.tokenizer.BytePairEncoder`, which is the fastest counter but only supports plain byte-level files.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbsight.llm.tokenizer import (
    BytePairEncoder,
    has_deterministic_pieces,
    is_plain_byte_level,
)

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PRE_TOKEN_PATTERN = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*")


def _pre_tokenize_texts(
    texts: pa.Array, pre_tokenize: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray]:
    pre_tokens = pa.array(
        (pre_tokenize(text.as_py()) for text in texts), pa.list_(pa.binary())
    )
    return pre_tokens.flatten(), pre_tokens.offsets.to_numpy()


class NormalizingCounter:
    """Token counter for a ``tokenizers`` file with any normalizer and pre-tokenizer.

    An empty pre-token is a placeholder for an added token.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._added_pattern = re.compile(
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )

    @staticmethod
    def accepts(config: dict) -> bool:
        """Check that added tokens are matched on raw text and all segments between them are tokenized the same way."""
        pre_tokenizer = config["pre_tokenizer"]
        normalizes_added_tokens = config["normalizer"] and any(
            token["normalized"] for token in config["added_tokens"]
        )
        if (
            not pre_tokenizer
            or normalizes_added_tokens
            or not has_deterministic_pieces(config)
        ):
            return False
        return all(
            step.get("prepend_scheme") != "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for segment in self._added_pattern.split(text):
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            pre_tokens += [
                word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ] + [""]
        return pre_tokens[:-1]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offset into them."""
        return _pre_tokenize_texts(texts, self._pre_tokens)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token."""
        tokenize = self._library.model.tokenize
        return pa.array(
            [
                len(tokenize(word.decode())) if word else 1
                for word in pre_tokens.to_pylist()
            ],
            pa.int64(),
        )


class SentencePieceCounter:
    """Token counter for a SentencePiece model. A pre-token is a normalised word with its leading spaces."""

    def __init__(self, definition: bytes):
        self._library = SentencePieceProcessor(model_proto=definition)

    @staticmethod
    def accepts(definition: bytes) -> bool:
        """Check that the model prepends a space to each text and that no piece crosses a word boundary."""
        processor = SentencePieceProcessor(model_proto=definition)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        within_words = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        return (
            processor.normalize("a") == f"{_SPACE_MARKER}a"
            and _SPACE_MARKER in pieces
            and within_words
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offset into them."""
        return _pre_tokenize_texts(
            texts,
            lambda text: _PRE_TOKEN_PATTERN.findall(self._library.normalize(text)),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token. SentencePiece adds the leading space itself, except to empty input."""
        encode = self._library.encode
        return pa.array(
            [len(encode(word.decode()[1:])) or 1 for word in pre_tokens.to_pylist()],
            pa.int64(),
        )


CounterLoader = Callable[
    [], BytePairEncoder | NormalizingCounter | SentencePieceCounter
]


def broadcast_counter(spark: SparkSession, path: str) -> CounterLoader:
    """Broadcast a ``.json`` or ``.model`` tokenizer file and return a factory that tasks call to build a counter.

    Raises ``ValueError`` if a text's token count is not guaranteed to equal the sum of its pre-tokens' counts.
    """
    if path.endswith(".model"):
        definition = Path(path).read_bytes()
        counter_cls, is_supported = SentencePieceCounter, SentencePieceCounter.accepts(
            definition
        )
    else:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        counter_cls = (
            BytePairEncoder if is_plain_byte_level(config) else NormalizingCounter
        )
        is_supported = NormalizingCounter.accepts(config)
    if not is_supported:
        raise ValueError(f"The tokens of {path} cannot be counted by pre-tokens.")
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: counter_cls(broadcast_definition.value)
