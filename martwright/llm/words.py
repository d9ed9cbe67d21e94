"""Vectorised word hashing, shared by the operators that compare word sequences.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLICE_BYTES = 2_000_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent runs from the hashes of each."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + mix(right + np.uint64(0xA0761D6478BD642F)))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)


def _slices(data: bytes) -> Iterable[np.ndarray]:
    """Pieces of at most SLICE_BYTES, cut between words; a longer word stays whole."""
    buffer, start = np.frombuffer(data, np.uint8), 0
    while start < len(buffer):
        end = start + SLICE_BYTES
        if end < len(buffer):
            gaps = np.flatnonzero(_SEPARATOR[buffer[start:end]])
            while not len(gaps) and end < len(buffer):
                gaps = np.flatnonzero(_SEPARATOR[buffer[end : end + SLICE_BYTES]]) + (end - start)
                end += SLICE_BYTES
            end = start + int(gaps[-1]) + 1 if len(gaps) else len(buffer)
        yield buffer[start:end]
        start = end


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of the text; ``lower`` treats A-Z as a-z. NULL has no words."""
    parts = []
    for piece in _slices((text or "").encode("utf-8", "surrogatepass")):
        n = len(piece)
        up, down = (_UP, _DOWN) if n <= SLICE_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        gap = np.ones(n + 2, bool)
        gap[1:-1] = _SEPARATOR[piece]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER if lower else _BYTE)[piece] * up[:n], out=sums[1:])
        parts.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, by the run's start."""
    out, length = hashes, 1
    for bit in bin(size)[3:]:
        out, length = pair(out[:-length], out[length:]) if len(out) > length else out[:0], length * 2
        if bit == "1":
            out, length = pair(out[:-1], hashes[length : length + len(out) - 1]) if len(out) > 1 else out[:0], length + 1
    return out


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's runs of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text, lower=True)
    if len(words) >= size:
        return np.unique(windows(words, size))
    whole = np.array([len(words)], np.uint64)
    for x in words:
        whole = pair(whole, x[None])
    return whole if len(words) else words
