"""64-bit hashes of words, word shingles and byte windows, vectorised over one text.

Words are runs of bytes other than ASCII white space, compared with A-Z in lower
case. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240501)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x5851F42D4C957F2D
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * _M1
    x ^= x >> np.uint64(29)
    x *= _M2
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]), 1 << 14)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[i] = np.cumprod(row)
    return _POWERS[0], _POWERS[1]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of the text, in order."""
    return span_hashes(data, *word_spans(data))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes between each start and end, A-Z in lower case."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLDED[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(data: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not data:
        return np.empty(0, np.uint64)
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        runs = runs * _STEP + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mix(runs + np.uint64(width)))


def gram_hashes(data: bytes, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each offset on; ``size`` is 8 at least."""
    out, width = _BYTE[np.frombuffer(data, np.uint8)], 1
    while width < size:
        shift = min(width, size - width)
        out = out[:len(out) - shift] * (_STEP + np.uint64(2 * width)) + out[shift:]
        width += shift
        if width == 8:
            out = mix(out)
    return mix(out)
