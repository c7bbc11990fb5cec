"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords`` in a grid with ``2 ** bits`` cells per dimension.

    Consecutive indices map to adjacent cells. The number of dimensions times ``bits`` must not exceed 63.
    """
    axes = coords.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("A Hilbert key has at most 63 bits.")
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            reflect = axis & mask > 0
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(reflect, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    flip_bits = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        flip_bits ^= np.where(axes[-1] & mask, mask - 1, 0)
    axes ^= flip_bits

    keys = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
