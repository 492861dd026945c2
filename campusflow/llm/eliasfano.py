"""Elias-Fano coding of ascending integers, with direct access to any of them."""

from __future__ import annotations

import numpy as np

# Every so many set bits the position of one is kept, from which a lookup starts.
SAMPLE = 256

_HEADER = np.dtype([("count", "<u4"), ("low_bits", "<u4"), ("low_bytes", "<u4"), ("high_bytes", "<u4")])


def encode(values: np.ndarray) -> bytes:
    """Ascending non-negative ``values`` in about 2 + log2(largest / count) bits each.

    The lower bits of each value are packed as they are; the upper ones are a bit
    vector in which value ``i`` sets bit ``upper + i``.
    """
    values = np.asarray(values, dtype=np.uint64)
    count = len(values)
    top = int(values[-1]) if count else 0
    low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    bits = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little")
    header = np.array([(count, low_bits, len(low), len(high))], dtype=_HEADER)
    return b"".join(x.tobytes() for x in (header, ones[::SAMPLE].astype("<u4"), low, high))


class EliasFano:
    """A coded sequence at ``start`` of ``data``; reads only what it needs."""

    def __init__(self, data: bytes | memoryview, start: int = 0):
        header = np.frombuffer(data, dtype=_HEADER, count=1, offset=start)[0]
        self._count, self._low_bits, low_bytes, high_bytes = map(int, header)
        at = start + _HEADER.itemsize
        samples = -(-self._count // SAMPLE)
        self._samples = np.frombuffer(data, dtype="<u4", count=samples, offset=at)
        self._low = np.frombuffer(data, dtype=np.uint8, count=low_bytes, offset=at + 4 * samples)
        self._high = np.frombuffer(data, dtype=np.uint8, count=high_bytes, offset=at + 4 * samples + low_bytes)
        self.end = at + 4 * samples + low_bytes + high_bytes

    def __len__(self) -> int:
        return self._count

    def _select(self, i: int) -> int:
        """Position of the set bit number ``i`` of the upper bits."""
        start = int(self._samples[i // SAMPLE])
        left, byte = i % SAMPLE, start // 8
        window = self._high[byte : byte + 1] & np.uint8(0xFF << start % 8 & 0xFF)
        while left >= (found := int(np.bitwise_count(window).sum())):
            left -= found
            byte += len(window)
            window = self._high[byte : byte + SAMPLE // 4]
        return byte * 8 + int(np.flatnonzero(np.unpackbits(window, bitorder="little"))[left])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._count:
            raise IndexError(i)
        first = i * self._low_bits
        window = self._low[first // 8 : (first + self._low_bits + 7) // 8]
        low = int.from_bytes(window.tobytes(), "little") >> first % 8 & ((1 << self._low_bits) - 1)
        return (self._select(i) - i) << self._low_bits | low

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self._count)
        bits = np.unpackbits(self._low, count=self._count * self._low_bits, bitorder="little")
        places = np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        low = (bits.reshape(self._count, self._low_bits) * places).sum(axis=1, dtype=np.uint64)
        return (ones.astype(np.uint64) << np.uint64(self._low_bits)) | low
