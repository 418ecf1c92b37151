"""Hashes of words and word sequences, computed for many texts at once with numpy.

A word's hash is a polynomial over its bytes, read off running sums over the joined texts,
so no Python object is made per word. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)


def byte_table(separators: bytes) -> np.ndarray:
    """Marks the byte values that belong to words: all but the given ones."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts: start, end and text number of each, in order."""

    def __init__(self, texts: list[bytes], in_word: np.ndarray):
        joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        inside = in_word[joined]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
        self.text = np.searchsorted(ends, self.start, side="right")
        self.bounds = np.searchsorted(self.text, np.arange(len(texts) + 1))
        up, self._down = _powers(1 << max(20, (len(joined) + 1).bit_length()))
        self._sums = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)], out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """One hash per word, of the whole word or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` (at most 5) neighbouring word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += mix(words[i : i + n] + np.uint64(i)) * np.uint64(_STEPS[i])
    return mix(total)
