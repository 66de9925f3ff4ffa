"""Language-model scoring: a Katz backoff bigram model learnt from the corpus itself.

Counts are discounted by Good-Turing estimates. What a history's seen successors leave is
given to the others in proportion to their word probabilities, so the probabilities after
every history add up to one. Words not seen in training are one more word type.

Texts become blocks of word numbers. Word counts, pair counts and the sums behind the
backoff weights are added up over all blocks by ``key_sums``, and every block gets back
what its own words and pairs need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import ASCII_LOWER, table, utf8
from wordbond.llm.key_sums import Row, new_block, pack, pack_sorted, read_answer, rows_of, stored, sums_by_key, unpack, unpack_sorted
from wordbond.llm.quality_model import fold
from wordbond.llm.wordhash import WordHasher, join_pair

#: Hash of the end of a text, which also stands before its first word.
END = np.uint64(0xE0D0E0D0E0D0E0D1)
#: Counts up to this are discounted.
LARGEST_DISCOUNTED = 5
#: Chunks of a few megabytes of text that make a block.
CHUNKS_PER_BLOCK = 2
BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, sizes array<int>, held_out array<boolean>, vocabulary binary, tokens binary"


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as word numbers; ``vocabulary`` has the sorted hashes that they count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            chunks = hasher.chunks([x.translate(ASCII_LOWER) for x in utf8(batch.column("text"))])
            done = 0
            while block := list(islice(chunks, CHUNKS_PER_BLOCK)):
                sizes = np.concatenate([c for _, c in block])
                words = np.insert(np.concatenate([w for w, _ in block]), np.cumsum(sizes), END)
                vocabulary, tokens = np.unique(words, return_inverse=True)
                doc_ids, held_out = (batch.column(c).slice(done, len(sizes)).to_pylist() for c in ("doc_id", "held_out"))
                done += len(sizes)
                row = {"block": new_block(), "doc_ids": doc_ids, "sizes": (sizes + 1).tolist(), "held_out": held_out, "vocabulary": pack_sorted(vocabulary), "tokens": pack(tokens)}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("held_out", pa.list_(pa.bool_())), ("vocabulary", pa.binary()), ("tokens", pa.binary())])
    return docs.select(F.col("doc_id").cast("bigint"), "text", "held_out").mapInArrow(run, BLOCK_SCHEMA)


class Block:
    """A block's words: ``token`` and ``before`` number them in the vocabulary, ``trained`` tells which are learnt from."""

    def __init__(self, row: Row):
        self.vocabulary = unpack_sorted(row["vocabulary"])
        self.token = unpack(row["tokens"], np.int64)
        self.before = np.concatenate([[np.searchsorted(self.vocabulary, END)], self.token[:-1]])
        self.sizes = np.array(row["sizes"])
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct pair keys, a place of each, and the pair of each token."""
        return np.unique(join_pair(self.vocabulary[self.before], self.vocabulary[self.token]), return_index=True, return_inverse=True)


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Katz's factor for each count up to the largest discounted; half a count less where the estimate is unusable."""
    n, top = [of_counts.get(r, 0) for r in range(LARGEST_DISCOUNTED + 2)], LARGEST_DISCOUNTED + 1
    factors = np.ones(top + 1)
    beyond = top * n[top] / n[1] if n[1] else 1.0
    for r in range(1, top):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def counts_of_counts(blocks: DataFrame, answer: str) -> tuple[dict[int, int], int, int]:
    """How many keys have each small count, how many have any, and the sum of all counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            first, count = read_answer(row[answer], 1)
            count = count[first > 0]
            small = np.bincount(np.minimum(count, LARGEST_DISCOUNTED + 2).astype(int), minlength=LARGEST_DISCOUNTED + 3)
            yield pa.RecordBatch.from_arrays([pa.array([small.tolist()], pa.list_(pa.int64())), pa.array([int(count.sum())])], ["small", "total"])

    rows = blocks.select(answer).mapInArrow(run, "small array<bigint>, total bigint")
    sums = rows.agg(*[F.sum(F.get("small", i)).alias(str(i)) for i in range(LARGEST_DISCOUNTED + 3)], F.sum("total").alias("total")).head()
    small = {i: sums[str(i)] or 0 for i in range(1, LARGEST_DISCOUNTED + 3)}
    return small, sum(small.values()), sums["total"] or 0


class Model:
    """The constants of the model; everything that grows with the corpus stays in the blocks' answers."""

    def __init__(self, words: tuple[dict[int, int], int, int], pairs: tuple[dict[int, int], int, int]):
        self.types, self.total = words[1], words[2]
        self.word_factor, self.pair_factor = discounts(words[0]), discounts(pairs[0])
        small = np.array([words[0].get(r, 0) * r for r in range(LARGEST_DISCOUNTED + 1)])
        self.unseen = float((small * (1 - self.word_factor[:-1])).sum() / self.total) if self.total else 1.0
        # Where no word is rare nothing was discounted, and one count more is set aside for unseen words.
        self.size = max(1, self.total)
        if not self.unseen:
            self.size, self.unseen = self.total + 1, 1 / (self.total + 1)

    def word(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word by its count; all unseen words together are one type."""
        seen = self.word_factor[np.minimum(count, LARGEST_DISCOUNTED + 1).astype(int)] * count / self.size
        return np.where(count > 0, seen, self.unseen)

    def successor(self, pair_count: np.ndarray, history_count: np.ndarray) -> np.ndarray:
        """Discounted probability of a seen pair after its history."""
        return self.pair_factor[np.minimum(pair_count, LARGEST_DISCOUNTED + 1).astype(int)] * pair_count / np.maximum(history_count, 1)


def left_over(given: np.ndarray, history_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the seen successors leave, and their scale: one count is set aside where nothing would be left."""
    full = given > 1 - 1e-9
    scale = np.where(full, history_count / (history_count + 1), 1.0)
    return 1 - given * scale, scale


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-half word model) and ``score`` (Katz backoff). A-Z count as
    lower case. Null, empty and blank texts are a single end. Repeated rows count each.
    """

    def word_counts(row: Row) -> tuple[np.ndarray, list[np.ndarray]]:
        b = Block(row)
        return b.vocabulary, [np.bincount(b.token[b.trained], minlength=len(b.vocabulary))]

    def pair_counts(row: Row) -> tuple[np.ndarray, list[np.ndarray]]:
        b = Block(row)
        keys, _, which = b.pairs()
        return keys, [np.bincount(which[b.trained], minlength=len(keys))]

    blocks = stored(text_blocks(docs), "word-blocks")
    counted = stored(sums_by_key(blocks, word_counts, "words").join(sums_by_key(blocks, pair_counts, "pairs"), "block"), "word-counts")
    model = Model(counts_of_counts(counted, "words"), counts_of_counts(counted, "pairs"))

    def given_away(row: Row) -> tuple[np.ndarray, list[np.ndarray]]:
        b = Block(row)
        _, at, _ = b.pairs()
        (_, count), (first, pair_count) = read_answer(row["words"], 1), read_answer(row["pairs"], 1)
        own = (first > 0) & (pair_count > 0)  # every seen pair is added by one block only
        history, word = b.before[at[own]], b.token[at[own]]
        sums = model.successor(pair_count[own], count[history]), model.word(count[word])
        return b.vocabulary, [np.bincount(history, x, len(b.vocabulary)) for x in sums]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            b = Block(row)
            _, at, which = b.pairs()
            (_, count), (_, pair_count) = read_answer(row["words"], 1), read_answer(row["pairs"], 1)
            _, successors, lower = read_answer(row["given"], 2)
            history, word = b.before[at], b.token[at]
            left, scale = left_over(successors, count)
            backoff = np.where(count > 0, left / np.maximum(1 - lower, 1e-12), 1.0)
            p = np.where(pair_count > 0, scale[history] * model.successor(pair_count, count[history]), backoff[history] * model.word(count[word]))
            starts = np.cumsum(b.sizes) - b.sizes
            base = np.log10((count + 0.5) / (model.total + 0.5 * (model.types + 1)))
            per_text = lambda values: np.add.reduceat(values, starts)
            columns = [row["doc_ids"], row["held_out"], b.sizes, per_text((count > 0)[b.token].astype(np.int64)), np.full(len(starts), model.total), per_text(base[b.token]), per_text(np.log10(p)[which])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    known = blocks.join(counted, "block")
    return known.join(sums_by_key(known, given_away, "given"), "block").mapInArrow(texts, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; those of fold 1 of 5, by the CRC-32 of their id, are held out of training."""
    return score(table(spark, folder, "documents").withColumn("held_out", fold(folds=5) == 1))
