"""Quality classifier: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

A text is a sparse vector of its hashed words and word pairs, scaled by the square root
of their number. A pair of equal words counts as the pair "repeat", whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import table, utf8
from wordbond.llm.wordhash import WordHasher, join_pair

HASH_BITS = 18
#: The model is fitted on at most this many labelled documents, those whose hashed id is least.
FITTED_ON = 8_000
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.3, 1.0, 0.02, 0.2


def features(hasher: WordHasher, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-gram slots and the text each belongs to (counted from the first of ``texts``), chunk by chunk."""
    done = 0
    for words, counts in hasher.chunks(texts):
        owner = np.repeat(np.arange(done, done + len(counts)), counts)
        done += len(counts)
        left, right = words[:-1], words[1:]
        pairs = np.where(left == right, np.uint64(1 << 40), join_pair(left, right))
        inside = owner[:-1] == owner[1:]
        slots = np.concatenate([words, pairs[inside]]) >> np.uint64(64 - HASH_BITS)
        yield slots.astype(np.int32), np.concatenate([owner, owner[:-1][inside]])


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """FTRL-proximal weights from (slots, values, label) rows, both labels weighing the same; the last weight is the bias."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)
    ones = sum(label for *_, label in examples)
    weight = {label: len(examples) / (2 * count) if count else 0.0 for label, count in ((0, len(examples) - ones), (1, ones))}

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for slots, values, label in examples:
            w = weights(slots)
            wrong = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
            g = weight[label] * wrong * values
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from ``labels`` (``doc_id``, ``label`` 0 or 1) and their texts; all zero without any."""
    chosen = labels.where("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ON))  # FITTED_ON rows at most

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for text in utf8(batch.column("text")):
                parts = [slots for slots, _ in features(hasher, [text])]
                slots, counts = np.unique(np.concatenate(parts), return_counts=True)
                values = counts / np.sqrt(max(1, counts.sum()))
                rows.append((np.append(slots, 1 << HASH_BITS).astype("<i4").tobytes(), np.append(values, 1.0).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], ["doc_id", "label", "slots", "values"])

    def learn(sample: pa.Table) -> pa.Table:
        order = np.argsort(np.random.default_rng(0).permutation(sample.num_rows))
        sample = sample.sort_by([("doc_id", "ascending"), ("slots", "ascending")])
        slots, values, label = (sample.column(c).to_pylist() for c in ("slots", "values", "label"))
        examples = [(np.frombuffer(slots[i], "<i4"), np.frombuffer(values[i], "<f4").astype(float), label[i]) for i in order]
        return pa.table({"weights": pa.array([fit(examples).tobytes()], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(chosen, "doc_id")
    rows = texts.mapInArrow(extract, "doc_id bigint, label int, slots binary, values binary")
    found = rows.withColumn("model", F.lit("quality")).groupBy("model").applyInArrow(learn, "weights binary").head()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros((1 << HASH_BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = utf8(batch.column("text"))
            total, size = np.zeros(len(texts)), np.zeros(len(texts))
            for slots, owner in features(hasher, texts):
                total += np.bincount(owner, shared.value[slots], len(texts))
                size += np.bincount(owner, minlength=len(texts))
            logit = total / np.sqrt(np.maximum(size, 1)) + shared.value[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def fold(doc_id: str = "doc_id", folds: int = 3):
    """The fold of a document, from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(0))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document by a model that never sees the labels of fold 1 of 3.

    ``labels`` has ``doc_id`` and ``label``. Returns ``doc_id``, ``held_out``, ``score``
    and ``predicted`` (1 from a score of 0.5). Without labels every score is 0.5.
    """
    weights = train(docs, labels.where(fold() != 1))
    return score(docs, weights).select("doc_id", (fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the quality labels outside the held-out fold."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return classify(table(spark, folder, "documents"), labels)
