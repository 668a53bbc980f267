"""Arrow batches of bounded size, and NumPy views of their bytes, for the work that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SPACE = ord(" ")


def slice_batches(
    batches: Batches, column: str, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Batches:
    """Cut batches so that each holds at most so many bytes of a column. A longer value comes whole, by itself."""
    for batch in batches:
        bounds = offsets(pc.binary_length(batch[column]).to_numpy())
        first = 0
        while first < batch.num_rows:
            fitting = (
                np.searchsorted(bounds, bounds[first] + max_bytes, "right") - 1 - first
            )
            rows = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(first, rows)
            first += rows
        # Workers outlive their tasks, so what Arrow no longer needs goes back to the system.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Cut batches that are sorted by an integer key anew, so that no key's rows are divided."""
    waiting = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (waiting and waiting[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every value of many integer ranges, preceded by the number of the range that it belongs to."""
    bounds = offsets(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(bounds[-1]) + (starts - bounds[:-1])[owner]


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the :func:`offsets` of the texts in them. No byte is copied."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`unpacked`, as a binary column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """A table for :func:`spaced_words` that lower-cases A-Z and makes the given bytes separate words."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def normalize_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`unpacked`, with each text rewritten as ``" one two three "``, or as ``" "`` if it has no words."""
    data, bounds = unpack_texts(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    kept = data != SPACE
    kept[1:] |= kept[:-1].copy()
    kept[bounds[:-1]] = True
    return data[kept], bounds - np.searchsorted(np.flatnonzero(~kept), bounds)


def byte_ngrams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian integer. Zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def truncate_ngrams(values: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Shorten :func:`grams` to their first one to eight bytes."""
    return values & (~np.uint64(0) >> np.uint64(64 - 8 * count))


def mix64(values: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers in which every bit depends on every other. The constants are SplitMix64's."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
