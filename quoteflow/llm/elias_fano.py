"""Elias-Fano lists: non-decreasing integers in about 2 + log2(largest / count) bits each.

The low bits of each value are packed; the high bits are a unary bitmap in which the position of
the i-th set bit, minus i, gives the i-th value's high part. Every 512th set bit's position is
kept, so that `select` reads a bounded piece of the bitmap instead of a table of 64-bit offsets.
"""

from dataclasses import dataclass

import numpy as np

_SAMPLE = 512


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        if values[0] < 0 or np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano lists hold non-negative integers in ascending order")
        width = max(0, (int(values[-1]) // count).bit_length() - 1)
        low_bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(count)
        bitmap = np.zeros(int(ones[-1]) + 1, np.uint8)
        bitmap[ones] = 1
        return cls(
            count, width, np.packbits(low_bits.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(bitmap, bitorder="little").tobytes(), ones[::_SAMPLE].astype("<i8").tobytes(),
        )

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(_bits(self.high))[: self.count]
        return self._join(ones - np.arange(self.count), np.arange(self.count))

    def select(self, i: int) -> int:
        """The i-th value, read from the sampled position before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        samples = np.frombuffer(self.samples, "<i8")
        start = int(samples[i // _SAMPLE])
        end = int(samples[i // _SAMPLE + 1]) if i // _SAMPLE + 1 < len(samples) else len(self.high) * 8
        bits = _bits(self.high[start // 8 : end // 8 + 1])[start % 8 :]
        one = start + int(np.flatnonzero(bits)[i % _SAMPLE])
        return int(self._join(np.array([one - i]), np.array([i]))[0])

    def _join(self, high: np.ndarray, index: np.ndarray) -> np.ndarray:
        if not self.low_width:
            return high.astype(np.int64)
        first, last = int(index[0]) * self.low_width, (int(index[-1]) + 1) * self.low_width
        bits = _bits(self.low[first // 8 : (last + 7) // 8])[first % 8 :][: last - first]
        low = bits.reshape(-1, self.low_width) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return (high.astype(np.int64) << self.low_width) | low


def _bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
