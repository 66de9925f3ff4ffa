"""A K2-treap: a compressed quadtree over a sparse grid that knows the largest value below every cell.

Levels follow each other from the whole grid down to single cells. Every cell above the last
level has a mask of its four quarters that hold anything; the number of set bits before a
cell's mask tells where its quarters lie. Largest values are stored as the drop from the cell above.
"""

from __future__ import annotations

import numpy as np
import zstandard

_ONES = np.array([bin(m).count("1") for m in range(16)], np.int64)


def _spread(x: np.ndarray) -> np.ndarray:
    """Moves bit i to bit 2 * i, for numbers below 2**32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def packed_tree(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> bytes:
    """The tree of a grid of ``2**height`` rows and columns, from its distinct filled cells and their positive values."""
    code = (_spread(rows) << np.uint64(1)) | _spread(columns)
    order = np.argsort(code)
    code, largest = code[order], values[order].astype(np.int32)
    masks, drops = [], []
    for _ in range(height):
        above = code >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (code & np.uint64(3)).astype(np.uint8), first))
        top = np.maximum.reduceat(largest, first)
        drops.append(np.repeat(top, np.diff(first, append=len(code))) - largest)
        code, largest = above[first], top
    drops = np.concatenate([largest, *drops[::-1]]).astype("<i4")
    masks = np.concatenate(masks[::-1]) if masks else np.zeros(0, np.uint8)
    planes = drops.view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(np.array([height, len(masks)], "<i8").tobytes() + masks.tobytes() + planes.tobytes())


class Treap:
    """A packed tree opened for searches."""

    def __init__(self, packed: bytes):
        data = zstandard.ZstdDecompressor().decompress(packed)
        self.height, inner = (int(x) for x in np.frombuffer(data, "<i8", 2))
        masks = np.frombuffer(data, np.uint8, inner, 16)
        planes = np.frombuffer(data, np.uint8, offset=16 + inner).reshape(4, -1)
        self.largest = np.append(np.ascontiguousarray(planes.T).view("<i4").ravel(), 0)
        quarters = _ONES[masks]
        self.first = np.append(1 + np.cumsum(quarters) - quarters, 0)
        begin, end = 0, 1
        while begin < inner:
            below = self.first[begin], self.first[end] if end < inner else len(self.largest) - 1
            self.largest[below[0] : below[1]] = np.repeat(self.largest[begin:end], quarters[begin:end]) - self.largest[below[0] : below[1]]
            begin, end = end, below[1]
        #: A last mask and a last value, of nothing, stand for all that is not there.
        self.masks, self.inner, self.nothing = np.append(masks, np.uint8(0)), inner, len(self.largest) - 1

    def best(self, rows: np.ndarray, weights: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``limit`` largest weighted sums over the given rows, and the sums; of equal ones the first columns.

        All rows descend together over ranges of columns. The weighted largest values bound
        the sums of a range. The ranges of highest bound are halved first, a batch at a time,
        until no bound is left that could enter the result.
        """
        weights = weights.astype(np.int64)
        #: The cells of every range seen so far, by the range's number.
        cells, known = np.zeros((1024, len(rows)), np.int64), 1
        number = start = level = np.zeros(1, np.int64)
        bound = np.array([(self.largest[0] * weights).sum()])
        columns = sums = np.zeros(0, np.int64)
        while len(open_ := np.flatnonzero(self._in_reach(bound, start, columns, sums, limit))):
            number, start, level, bound = number[open_], start[open_], level[open_], bound[open_]
            take = np.lexsort((start, -bound))
            now, later = take[: 2 * limit], take[2 * limit :]
            done = now[level[now] == self.height]
            if len(done):
                columns, sums = np.concatenate([columns, start[done]]), np.concatenate([sums, bound[done]])
                order = np.lexsort((columns, -sums))[:limit]
                columns, sums = columns[order], sums[order]
                now = now[level[now] < self.height]
            below, first, step = self._halves(rows, cells[number[now]], start[now], level[now])
            if known + len(below) > len(cells):
                cells = np.concatenate([cells, np.zeros_like(cells)])
            cells[known : known + len(below)] = below
            number = np.concatenate([number[later], np.arange(known, known + len(below))])
            known += len(below)
            start, level = np.concatenate([start[later], first]), np.concatenate([level[later], step])
            bound = np.concatenate([bound[later], self.largest[below] @ weights])
        return columns, sums

    @staticmethod
    def _in_reach(bound: np.ndarray, start: np.ndarray, columns: np.ndarray, sums: np.ndarray, limit: int) -> np.ndarray:
        """Whether ranges can still hold a column that belongs among the best."""
        if len(sums) < limit:
            return bound > 0
        return (bound > sums[-1]) | ((bound == sums[-1]) & (start < columns[-1]))

    def _halves(self, rows: np.ndarray, cell: np.ndarray, start: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both halves of ranges of columns, each with its cells in the given rows."""
        at = np.minimum(cell, self.inner)
        mask, first = self.masks[at], self.first[at]
        step = self.height - 1 - level
        lower = ((rows[None] >> step[:, None]) & 1) * 2
        cells = []
        for right in (0, 1):
            quarter = lower + right
            there = (mask >> quarter) & 1 > 0
            cells.append(np.where(there, first + _ONES[mask & ((1 << quarter) - 1)], self.nothing))
        return np.concatenate(cells), np.concatenate([start, start + (1 << step)]), np.concatenate([level, level]) + 1
