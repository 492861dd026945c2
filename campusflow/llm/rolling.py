"""Hashes of any stretch of a byte buffer from one pass over it."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _symbols() -> np.ndarray:
    return np.random.default_rng(20240131).integers(0, 1 << 64, 256, dtype=np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """64-bit polynomial hashes of stretches of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_symbols()[data] * _powers(_BASE, size)[: len(data)], out=self._sums[1:])
        self._shift = _powers(_INVERSE, size)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``start`` to ``stop`` (exclusive)."""
        value = (self._sums[stop] - self._sums[start]) * self._shift[start]
        return value ^ (value >> np.uint64(31))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` bytes, by their start."""
        n = max(0, len(self._sums) - length)
        value = (self._sums[length:] - self._sums[:n]) * self._shift[:n]
        return value ^ (value >> np.uint64(31))


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of every window of ``width`` consecutive keys (a power of two)."""
    span = 1
    while span < width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return keys
