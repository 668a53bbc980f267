"""Wu-Manber (1994) multi-pattern search, vectorized across many scan positions."""

from collections.abc import Iterator

import numpy as np

from kerbsight.llm.batches import truncate_ngrams, byte_ngrams, expand_ranges

# Maximum pattern prefix length that a table indexes, so that each shift fits in one byte.
_MAX_WIDTH = 127
_LANE_BYTES = 2048


def _hash_blocks(blocks: np.ndarray, block_bytes: int, hash_bits: int) -> np.ndarray:
    hashed = truncate_ngrams(blocks, block_bytes) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(64 - hash_bits)).view(np.int64)


def _bucket_keys(
    blocks: np.ndarray, starts: np.ndarray, width: int, block_bytes: int
) -> np.ndarray:
    """Return a key per window, with the suffix hash (its bucket) in the high bits and the prefix hash in the low."""
    suffix_hash = _hash_blocks(blocks[starts + width - block_bytes], block_bytes, 31)
    return suffix_hash << 32 | _hash_blocks(blocks[starts], min(width, 8), 32)


def _build_search_table(
    blocks: np.ndarray, starts: np.ndarray, pattern_ids: np.ndarray, width: int
) -> dict:
    block_bytes = min(8, (width + 1) // 2)
    max_offset = width - block_bytes
    hash_bits = min(max(len(starts).bit_length() + 7, 16), 25)
    shifts = np.full(1 << hash_bits, max_offset + 1, np.uint8)
    for offset in range(max_offset + 1):
        shifts[_hash_blocks(blocks[starts + offset], block_bytes, hash_bits)] = (
            max_offset - offset
        )
    keys = _bucket_keys(blocks, starts, width, block_bytes)
    order = np.argsort(keys)
    return dict(
        width=width,
        block_bytes=block_bytes,
        shifts=shifts,
        keys=keys[order],
        numbers=pattern_ids[order],
    )


def build_index(source: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Build search tables for the patterns ``source[start:end]``, as plain data that can be broadcast.

    Shifts are bounded by the length of the shortest pattern. Patterns are therefore grouped by length into separate
    tables, so that a few short ones do not slow down the search for the rest.
    """
    widths = np.minimum(ends - starts, _MAX_WIDTH)
    blocks = byte_ngrams(source)
    exponents = np.frexp(widths)[1]
    groups = [
        np.flatnonzero(exponents == exponent) for exponent in np.unique(exponents)
    ]
    tables = [
        _build_search_table(blocks, starts[ids], ids, int(widths[ids].min()))
        for ids in groups
    ]
    return {
        "source": source.tobytes(),
        "starts": starts,
        "ends": ends,
        "tables": tables,
    }


def _find_candidate_starts(
    blocks: np.ndarray, width: int, block_bytes: int, shifts: np.ndarray
) -> np.ndarray:
    """Return the start offsets of windows with a zero shift. Each lane scans a separate chunk of the text."""
    num_windows = len(blocks) - width + 1
    hash_bits = len(shifts).bit_length() - 1
    positions = np.arange(0, num_windows, _LANE_BYTES)
    lane_ends = np.minimum(positions + _LANE_BYTES, num_windows)
    candidates = [positions[:0]]
    suffix_blocks = blocks[width - block_bytes :]
    while len(positions):
        shift = shifts[_hash_blocks(suffix_blocks[positions], block_bytes, hash_bits)]
        candidates.append(positions[shift == 0])
        positions = positions + np.maximum(shift, 1)
        is_active = positions < lane_ends
        positions = positions[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def find_occurrences(index: dict, data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (start offset, pattern index) for every pattern match in ``data``, in no particular order."""
    text = data.tobytes()
    blocks = byte_ngrams(data)
    source = index["source"]
    for table in index["tables"]:
        window_starts = _find_candidate_starts(
            blocks, table["width"], table["block_bytes"], table["shifts"]
        )
        keys = _bucket_keys(blocks, window_starts, table["width"], table["block_bytes"])
        left, right = (
            np.searchsorted(table["keys"], keys, side) for side in ("left", "right")
        )
        window_idx, entry_idx = expand_ranges(left, right - left)
        pattern_ids = table["numbers"][entry_idx]
        candidates = (
            window_starts[window_idx],
            pattern_ids,
            index["starts"][pattern_ids],
            index["ends"][pattern_ids],
        )
        for position, pattern_id, start, end in zip(
            *(column.data for column in candidates)
        ):
            if text.startswith(source[start:end], position):
                yield position, pattern_id
