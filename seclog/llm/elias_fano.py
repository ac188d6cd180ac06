"""Elias-Fano codes of non-decreasing integer sequences.

Each of n values below u takes about 2 + log2(u / n) bits. The low bits are stored
as they are; the high bits as a bit vector in which the i-th one stands at
``high + i``. The position of every 256th one is kept, so one value can be
selected without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqBqq")
_SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing int64 array; negative values are fine."""
    n = len(values)
    base = int(values[0]) if n else 0
    rest = values.astype(np.int64).view(np.uint64) - np.uint64(base % 2**64)
    top = int(rest[-1]) if n else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    low = np.zeros((n, width), np.uint8)
    for k in range(width):
        low[:, k] = rest >> np.uint64(k) & np.uint64(1)
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    low_bits, high_bits = np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little")
    return (_HEAD.pack(n, base, width, len(low_bits), len(high_bits)) + low_bits.tobytes()
            + high_bits.tobytes() + ones[::_SAMPLE].astype("<i8").tobytes())


class Sequence:
    """Read access to a coded sequence."""

    def __init__(self, data: bytes):
        self._n, self._base, self._width, low, high = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._low = np.frombuffer(data, np.uint8, low, at)
        self._high = np.frombuffer(data, np.uint8, high, at + low)
        self._samples = np.frombuffer(data, "<i8", -(-self._n // _SAMPLE), at + low + high)

    def __len__(self) -> int:
        return self._n

    def _values(self, ones: np.ndarray, first: int) -> np.ndarray:
        n, width = len(ones), self._width
        high = (ones - np.arange(first, first + n)).astype(np.uint64) << np.uint64(width)
        if width:
            begin = first * width
            bits = np.unpackbits(self._low[begin // 8:-(-(begin + n * width) // 8)], bitorder="little")
            bits = bits[begin % 8:begin % 8 + n * width].reshape(n, width)
            for k in range(width):
                high |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return (high + np.uint64(self._base % 2**64)).view(np.int64)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sampled position on."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        start, left = int(self._samples[i // _SAMPLE]), i % _SAMPLE
        byte = start // 8
        skip = start % 8
        while True:
            bits = np.unpackbits(self._high[byte:byte + 256], bitorder="little")
            bits[:skip] = 0
            found = np.flatnonzero(bits)
            if left < len(found):
                return int(self._values(np.array([byte * 8 + found[left]]), i)[0])
            left, byte, skip = left - len(found), byte + 256, 0

    def decode(self) -> np.ndarray:
        """All values."""
        return self._values(np.flatnonzero(np.unpackbits(self._high, bitorder="little")), 0)
