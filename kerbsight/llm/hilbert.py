"""Hilbert curve indexing (Skilling, 2004). Points with nearby indices are also close in space."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2^bits. Requires dimensions * bits <= 63."""
    axes = np.array(points.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            in_upper_half = (axis >> bit) & 1 == 1
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index, so decode them while interleaving.
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
