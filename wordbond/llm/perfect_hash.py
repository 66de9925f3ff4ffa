"""Minimal perfect hashing of 64-bit keys, over numpy arrays."""

from __future__ import annotations

import numpy as np

from wordbond.llm.wordhash import mix

ROOM = 2  # places per key at each level


def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(places)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """Bit arrays, one a level: a key that is alone at its place is settled there, the others go on."""
    levels: list[bytes] = []
    while len(keys):
        places = -(-ROOM * len(keys) // 64) * 64
        at = _place(keys, len(levels), places)
        alone = np.bincount(at, minlength=places) == 1
        levels.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~alone[at]]
    return levels


def index(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The number of each key, from 0 to the number of keys less one; of a key that was not built in, any number or -1."""
    out = np.full(len(keys), -1, np.int64)
    left, base = np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        words = np.frombuffer(packed, "<u8")
        before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        at = _place(keys[left], level, 64 * len(words))
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        here = (word >> bit & np.uint64(1)).astype(bool)
        ahead = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        number = base + before[at >> 6] - np.bitwise_count(word) + ahead
        out[left[here]] = number[here]
        left, base = left[~here], base + int(before[-1])
    return out
