"""64-bit hashes of the words and shingles of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

#: The white space that separates words, as a table over byte values.
ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input touches every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base``, modulo 2 ** 64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_bounds(data: np.ndarray, gap: np.ndarray = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that are not in ``gap``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap[data], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for every span; the spans are ordered and do not overlap.

    Works through the bytes in blocks, so memory does not grow with the text.
    """
    out, at = np.empty(len(starts), np.uint64), 0
    block = min(len(data), _BLOCK)
    up, down = _powers(_BASE, block + 1), _powers(_INVERSE, block + 1)
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        piece = data[first : ends[upto - 1]]
        if len(piece) > block:  # one word longer than a block
            block = len(piece)
            up, down = _powers(_BASE, block + 1), _powers(_INVERSE, block + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        s, e = starts[at:upto] - first, ends[at:upto] - first
        out[at:upto] = mix((sums[e] - sums[s]) * down[s])
        at = upto
    return out


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array with a line end after each, and where each one begins (and the last ends)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` neighbouring hashes, in order."""
    n = len(hashes) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + n] if n > 0 else total
    return mix(total)
