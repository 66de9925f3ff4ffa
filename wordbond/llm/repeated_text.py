"""Removes text that occurs elsewhere: every byte of a string of a given length that is found twice.

This is prefix doubling over all byte positions of a corpus. A position's name stands for
the string that starts there. Names of twice the length come from the pair of names at the
position and further on, inside a block of documents up to half the wanted length, and are then
sorted and counted over the corpus by ``key_sums``, first at half and then at full length.
A position whose name is unique is out.

At half length one position speaks for many: each full-length string is represented by the
least half-length name inside it. Equal strings have equal representatives at equal
distances, so a string with a unique representative cannot repeat. At full length every
position that is left speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import table, utf8
from wordbond.llm.key_sums import Row, new_block, read_answer, rows_of, stored, sums_by_key
from wordbond.llm.wordhash import mix

#: Bytes of text in a block, at most, unless one document is longer.
BLOCK_BYTES = 1 << 22
_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))
_POSITION = np.uint64((1 << 32) - 1)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    name = a * np.uint64(0x9E3779B97F4A7C15) + b
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    name ^= name >> np.uint64(32)
    return name


def names(text: np.ndarray, length: int) -> np.ndarray:
    """The name of the string of this length at every position where one fits."""
    name, size = _BYTE_NAMES[text], 1
    while 2 * size <= length:
        name, size = _pair(name[:-size], name[size:]), 2 * size
    return _pair(name[: len(text) - length + 1], name[length - size :]) if size < length else name


def least_within(name: np.ndarray, span: int) -> np.ndarray:
    """The position of the least name among each position and the ``span - 1`` after it, the first if several are alike."""
    least, size = (name & ~_POSITION) | np.arange(len(name), dtype=np.uint64), 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[: len(name) - span + 1], least[span - size :])
    return (least & _POSITION).astype(np.int64)


class Strings:
    """Start positions in a block of documents of the strings that may repeat."""

    def __init__(self, row: Row, length: int):
        self.text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"]), np.uint8)
        self.sizes = np.array(row["sizes"], np.int64)
        self.length, self.half = length, length // 2
        fits = np.maximum(self.sizes - length + 1, 0)
        begin = np.cumsum(self.sizes) - self.sizes
        self.at = np.arange(fits.sum()) + np.repeat(begin - (np.cumsum(fits) - fits), fits)
        self.half_names = names(self.text, self.half) if len(self.at) else np.zeros(0, np.uint64)

    def representatives(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the half-length names that represent strings, how many positions bear each, and the key of each string.

        The names are least ones and so mostly small; mixing them spreads the keys evenly.
        """
        if not len(self.at):
            return self.half_names, np.zeros(0), np.zeros(0, np.int64)
        speaker = least_within(self.half_names, self.length - self.half + 1)[self.at]
        new = np.diff(speaker, prepend=-1) != 0
        distinct, which, count = np.unique(mix(self.half_names[speaker[new]]), return_inverse=True, return_counts=True)
        return distinct, count, which[np.cumsum(new) - 1]

    def narrow(self, answer: object) -> None:
        """Leaves only strings whose representative's name is borne more than once in the corpus."""
        which = self.representatives()[2]
        self.at = self.at[read_answer(answer, 1)[1][which] > 1]

    def whole(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``representatives``, for the full-length names of the strings left."""
        full = _pair(self.half_names[self.at], self.half_names[self.at + self.length - self.half])
        distinct, which, count = np.unique(full, return_inverse=True, return_counts=True)
        return distinct, count, which


def text_blocks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), utf8(batch.column("text"))
            first = size = 0
            for i in range(len(texts) + 1):
                if i == len(texts) or (i > first and size + len(texts[i]) > BLOCK_BYTES):
                    if i > first:
                        joined = b"".join(texts[first:i])
                        row = {"block": new_block(), "doc_ids": ids[first:i], "sizes": [len(x) for x in texts[first:i]], "text": zstandard.ZstdCompressor(level=6).compress(joined)}
                        yield pa.RecordBatch.from_pylist([row], schema)
                    first, size = i, 0
                if i < len(texts):
                    size += len(texts[i])

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "block bigint, doc_ids array<bigint>, sizes array<bigint>, text binary")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Removes each byte covered by a ``length``-byte string that also starts anywhere else.

    All strings are judged on the input, so every copy goes, the first included; overlapping
    repeats count, and strings never cross documents. Texts are UTF-8 bytes, null is empty.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the other bytes joined, for every row; repeated rows remove each other's text.
    """
    blocks = stored(text_blocks(docs), "text-blocks")
    halves = stored(sums_by_key(blocks, lambda row: (lambda found: (found[0], [found[1]]))(Strings(row, length).representatives()), "halves"), "half-names")
    narrowed = blocks.join(halves, "block", "left")

    def left(row: Row) -> Strings:
        strings = Strings(row, length)
        strings.narrow(row["halves"])
        return strings

    def ask(row: Row) -> tuple[np.ndarray, list[np.ndarray]]:
        distinct, count, _ = left(row).whole()
        return distinct, [count]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            strings = left(row)
            at = strings.at[read_answer(row["wholes"], 1)[1][strings.whole()[2]] > 1]
            cover = np.zeros(len(strings.text) + 1, np.int32)
            cover[at] += 1
            cover[at + length] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            out = []
            for end, size in zip(np.cumsum(strings.sizes).tolist(), strings.sizes.tolist()):
                mask = gone[end - size : end]
                out.append((size, int(mask.sum()), int(np.count_nonzero(np.diff(mask.view(np.int8), prepend=0) == 1)), strings.text[end - size : end][~mask].tobytes()))
            columns = [pa.array(row["doc_ids"], pa.int64()), *(pa.array([x[k] for x in out], pa.int64()) for k in range(3)), pa.array([x[3] for x in out], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    answered = narrowed.join(sums_by_key(narrowed, ask, "wholes"), "block", "left")
    return answered.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
