"""Byte-level BPE encoding and decoding with a rank queue.

Every match of the split pattern is merged on its own, but all new matches of a stretch of
text are merged together. Adjacent token pairs wait in buckets, one per merge rank, that
hold positions of a linked list. A two-level bitmap marks the buckets in use, so the next
rank is found by find-first-set at both levels. Entries whose pair has changed since they
were queued are skipped. The work for a match therefore grows with its length, not with
its square, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import table

#: The split pattern that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches whose ids a worker remembers.
REMEMBERED = 700_000
#: Characters of text whose new matches are merged together.
STRETCH = 6_000_000


class Ranks:
    """Merge ranks of byte strings, parsed from lines of a base64 token and its rank."""

    def __init__(self, raw: bytes):
        self.of = {base64.b64decode(a): int(b) for a, b in (x.split() for x in raw.splitlines() if x.strip())}
        self.token = {rank: token for token, rank in self.of.items()}
        self.single = np.array([self.of[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.of.items():
            for cut in range(1, len(token)):
                left, right = self.of.get(token[:cut]), self.of.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs) or [-1])
        self.pair_ranks = np.array([pairs.get(k, -1) for k in self.pairs.tolist()])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 where they don't merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1)


class RankQueue:
    """Positions by the rank of the pair that starts there."""

    GROUP = 8  # bits of a rank that count inside a group

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.used: dict[int, int] = {}
        self.groups = 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                group = rank >> self.GROUP
                self.used[group] = self.used.get(group, 0) | 1 << (rank & (1 << self.GROUP) - 1)
                self.groups |= 1 << group

    def pop(self) -> tuple[int, np.ndarray]:
        """The least rank in use and the positions in its bucket, in order."""
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.used[group]
        self.used[group] = bits & (bits - 1)
        if not self.used[group]:
            self.groups &= self.groups - 1
        rank = (group << self.GROUP) + (bits & -bits).bit_length() - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


def merge(pieces: list[bytes], ranks: Ranks) -> list[np.ndarray]:
    """Token ids of each non-empty piece: lowest rank first, leftmost first among equal ranks."""
    if not pieces:
        return []
    sizes = np.array([len(x) for x in pieces])
    n, starts = int(sizes.sum()), np.cumsum(sizes) - sizes
    token = np.append(ranks.single[np.frombuffer(b"".join(pieces), np.uint8)], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[starts + sizes - 1] = before[starts] = n  # n stands for no neighbour
    alive, queue = np.ones(n, bool), RankQueue()
    queued = np.full(n + 1, -1)

    def rank(at: np.ndarray) -> None:
        following = after[at]
        queued[at] = now = np.where(following < n, ranks.of_pairs(token[at], token[following]), -1)
        queue.push(at, now)

    rank(np.arange(n))
    while queue.groups:
        lowest, at = queue.pop()
        at = at[queued[at] == lowest]
        if not len(at):
            continue
        # Of pairs that overlap in a row, such as those of "aaaa", every other one merges.
        new_row = np.append(True, after[at[:-1]] != at[1:])
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(new_row, place, 0))) % 2 == 0]
        gone = after[at]
        token[at], after[at] = lowest, after[gone]
        before[after[at]] = at
        alive[gone], queued[gone] = False, -1
        ahead = before[at]
        rank(np.unique(np.append(at, ahead[ahead < n])))
    ends = np.cumsum(np.add.reduceat(alive.astype(np.int64), starts))
    ids = np.split(token[:-1][alive].astype("<u4"), ends[:-1])
    # A piece that is a token itself is never taken apart.
    return [np.array([ranks.of[x]], "<u4") if x in ranks.of else found for x, found in zip(pieces, ids)]


class _Remembered:
    """Packed ids by match. Half of the entries, the longest unused, go when it is full."""

    def __init__(self, ranks: Ranks):
        self.ranks, self.packed, self.older = ranks, {}, {}

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids that cover all the pieces, merging those that are new."""
        new = []
        for piece in pieces - self.packed.keys():
            if piece in self.older:
                self.packed[piece] = self.older[piece]
            else:
                new.append(piece)
        if new:
            self.packed.update(zip(new, [x.tobytes() for x in merge([x.encode() for x in new], self.ranks)]))
        found = self.packed
        if len(found) > REMEMBERED // 2:
            self.older, self.packed = found, {}
        return found


@lru_cache(maxsize=1)
def _remembered(ranks_file: bytes) -> _Remembered:
    """What a Python worker keeps from one task to the next."""
    return _Remembered(Ranks(ranks_file))


def _stretches(texts: list[str]) -> Iterator[list[str]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= STRETCH:
            yield texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes, pattern: str) -> Iterator[pa.RecordBatch]:
    known = _remembered(ranks_file)
    find = regex.compile(pattern).findall
    for batch in batches:
        packed = []
        for texts in _stretches([x or "" for x in batch.column("text").to_pylist()]):
            pieces = [find(x) for x in texts]
            ids = known.learn(set().union(*pieces)).__getitem__
            packed += [b"".join(map(ids, x)) for x in pieces]
        counts = pa.array([len(x) // 4 for x in packed], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    token = _remembered(ranks_file).ranks.token
    for batch in batches:
        texts = [b"".join([token[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in batch.column("token_ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def _encoded_columns(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, token_ids binary"


def encode(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, the ids packed as little-endian
    unsigned 32-bit integers. A null text counts as empty and has no ids; every row of
    ``docs`` gives one row, repeated rows included. ``ranks_file`` is the content of a
    rank file, which has a fixed size. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, shared.value, pattern), _encoded_columns(docs))


def decode(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """The bytes that packed ids stand for, as column ``decoded`` beside the given ones."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_file)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value), f"{fields}, decoded binary")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of the tokenizer folder, which defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def round_trip(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encodes and decodes every text: token count and digests of the ids and of the decoded bytes.

    Both steps share one Python worker a task, and so one set of remembered matches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    both = lambda batches: _decoded(_encoded(batches, shared.value, pattern), shared.value)
    return docs.select("doc_id", "text").mapInArrow(both, f"{_encoded_columns(docs)}, decoded binary").select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests that prove the round trip."""
    return round_trip(table(spark, folder, "documents"), read_ranks())
