"""Fingerprints of any stretch of bytes, from one pass over many texts at once.

A polynomial over randomized byte values modulo 2**64 gives each prefix a number; two prefixes give the
number of the stretch between them.  A final scramble spreads it over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Texts are joined up to about this many bytes; a longer text stands alone.
BATCH_BYTES = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Stretches:
    """The prefixes of ``data``; ``of(start, end)`` fingerprints stretches given as arrays of positions."""

    _up, _down = powers(BASE, 1), powers(pow(BASE, -1, 1 << 64), 1)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Stretches._up) < n:
            size = max(n, BATCH_BYTES + 1)
            Stretches._up, Stretches._down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        self.prefix = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * self._up[: n - 1], out=self.prefix[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return scramble((self.prefix[end] - self.prefix[start]) * self._down[: len(self.prefix)][start])


def joined(texts: list[bytes], gap: bytes = b"\n", most: int = BATCH_BYTES) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Runs of texts joined by ``gap`` up to about ``most`` bytes, each with the start of its texts and their lengths."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) <= most:
            size += len(texts[end])
            end += 1
        lengths = np.array([len(t) for t in texts[at:end]], np.int64)
        yield gap.join(texts[at:end]), np.cumsum(lengths + len(gap)) - lengths - len(gap), lengths
        at = end
