"""64-bit hashes of all words of a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two in their order."""
    return mix(a * np.uint64(3) + (b ^ np.uint64(0x5851F42D4C957F2D)))


class WordHasher:
    """Hashes words as polynomials over a random value for each byte, modulo 2**64, then mixed."""

    def __init__(self) -> None:
        self.value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.value[[9, 10, 11, 12, 13, 32]] = 0
        self.letter = self.value != 0
        self.power = self.inverse = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.power):
            n = max(n, CHUNK_BYTES + 1)
            for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def _hash(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self._powers(len(joined))
        inside = self.letter[joined]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        ends = np.cumsum([len(x) + 1 for x in texts])
        counts = np.diff(np.searchsorted(starts, ends), prepend=0)
        if not len(starts):
            return np.zeros(0, np.uint64), counts
        sums = np.add.reduceat(self.value[joined] * self.power[: len(joined)], starts)
        return mix(sums * self.inverse[starts]), counts

    def chunks(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word hashes in text order and the number of words of each text, a few megabytes of text at a time."""
        first = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > CHUNK_BYTES:
                yield self._hash(texts[first:i])
                first, size = i, 0
            size += len(text) + 1
        if first < len(texts):
            yield self._hash(texts[first:])
