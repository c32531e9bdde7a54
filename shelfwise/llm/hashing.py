"""Hashes of many overlapping spans at once."""

from __future__ import annotations

import numpy as np

# Odd factors, so that each has an inverse among 64-bit integers.
BASES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of values[start:end] for many spans at once, from one pass of prefix sums."""
    def powers(of):
        out = np.full(len(values) + 1, of, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * powers(base)[:-1])])
    return mixed((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64))[starts])
