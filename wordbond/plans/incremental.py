"""Incremental maintenance: landing new records, merging counts, rescoring decades.

New records change only the decades they fall in, so only those decades are
recomputed and rewritten (as a new generation, see
:mod:`wordbond.sources.generations`); every other decade keeps its files.
A ledger of applied record ids makes every merge idempotent: records already
applied are skipped, so repeating or restarting a merge never counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordbond.operators.counts import PAIR, with_marginals
from wordbond.operators.records import RECORD_ID, malformed_records, parse_ngrams
from wordbond.operators.scores import score_npmi
from wordbond.plans.pipeline import clean_records
from wordbond.session import reliable_checkpoint
from wordbond.sources import generations as G
from wordbond.sources.store import COUNTS_SCHEMA, SCORES_SCHEMA

PAIR_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("corpus", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("src_file", T.StringType()), T.StructField("rec_key", T.LongType())])
DECADE_SCHEMA = T.StructType([T.StructField("corpus", T.StringType()), T.StructField("decade", T.IntegerType())])
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occurrences", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The counts table (``c12 > 0`` pairs with ``c1, c2, n``) of a count state."""
    return G.read_current(spark, state_root, "counts", COUNTS_SCHEMA)


# The ledger's rows are dealt into this many buckets by shard file.
LEDGER_BUCKETS = 1024


def ledger_rows(records: DataFrame) -> DataFrame:
    """The ids of ``records`` with their ledger bucket, in the ledger's order."""
    bucket = F.pmod(F.xxhash64("src_file"), F.lit(LEDGER_BUCKETS)).cast("int")
    return records.select(bucket.alias("bucket"), *RECORD_ID).sortWithinPartitions("bucket", *RECORD_ID)


def known_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger rows that can match ``records``: those of the same buckets.

    Ledger files are sorted by bucket, so the filter is pushed to the Parquet scan and
    skips row groups of other buckets. Only bucket numbers reach the driver.
    """
    if ledger.isEmpty():
        return ledger.drop("bucket")
    buckets = ledger_rows(records).select("bucket").distinct().collect()
    return ledger.where(F.col("bucket").isin([r["bucket"] for r in buckets])).drop("bucket")


def merge_new_records(
    records: DataFrame,
    stopwords: DataFrame,
    state_root: str,
    corpora: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the counts of newly arrived records into the count state at ``state_root``.

    Pair sums (kept even when they fall to zero or below, so a later record can
    lift them again) are added by ``(corpus, decade, w1, w2)``; pairs whose sum
    is not positive leave the counts table; ``c1``, ``c2`` and ``n`` are
    recomputed for every touched decade. Records already in the ledger are
    skipped. Returns the touched ``(corpus, decade)`` rows (empty when nothing
    new arrived); an empty state is built from scratch the same way.
    """
    spark = records.sparkSession
    ledger = known_records(records, G.read_all(spark, state_root, "ledger", LEDGER_SCHEMA))
    fresh = clean_records(records, stopwords, corpora).join(ledger, RECORD_ID, "left_anti")
    fresh_path = f"{state_root}/incoming/{uuid.uuid4().hex}"
    # Materialize the batch once: it feeds the deltas, the ledger and the touched list.
    fresh.write.mode("errorifexists").parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    touched = reliable_checkpoint(fresh.select("corpus", "decade").distinct())
    if touched.isEmpty():
        return touched
    old = G.read_current(spark, state_root, "pair_sums", PAIR_SUMS_SCHEMA).join(F.broadcast(touched), ["corpus", "decade"], "left_semi")
    added = fresh.select(*PAIR, F.col("occurrences").alias("total"))
    sums = old.unionByName(added).groupBy(*PAIR).agg(F.sum("total").cast("bigint").alias("total"))
    kept = lambda written: written["pair_sums"].where(F.col("total") > 0).select(*PAIR, F.col("total").alias("c12"))
    G.write_generation(
        state_root,
        touched,
        {"pair_sums": sums, "counts": lambda written: with_marginals(kept(written))},
        {"ledger": ledger_rows(fresh)},
    )
    return touched


def rescore_touched_decades(spark: SparkSession, state_root: str, scores_root: str, touched: DataFrame) -> DataFrame:
    """Rescore the ``touched`` decades from the current counts; others keep their rows.

    Writes a new generation of the scores table holding exactly those decades
    and returns the current scores table.
    """
    touched = reliable_checkpoint(touched.select("corpus", "decade").distinct())
    if not touched.isEmpty():
        counts = current_counts(spark, state_root).join(F.broadcast(touched), ["corpus", "decade"], "left_semi")
        G.write_generation(scores_root, touched, {"scores": score_npmi(counts)}, in_place=True)
    return current_scores(spark, scores_root)


def current_scores(spark: SparkSession, scores_root: str) -> DataFrame:
    """The scores table of a generational scores root."""
    return G.read_current(spark, scores_root, "scores", SCORES_SCHEMA)


def ingest_corpus(records: DataFrame, store_root: str) -> DataFrame:
    """Land records into a typed 2-gram table and a rejects table, exactly once.

    Records whose id is already landed (in either table) are skipped, so a
    replayed delivery, a repeated run or a restart after a stop adds nothing
    twice. Each landing is one committed generation; returns the typed table.
    """
    spark = records.sparkSession
    landed = G.read_all(spark, store_root, "typed", TYPED_SCHEMA).select(*RECORD_ID).unionByName(
        G.read_all(spark, store_root, "rejects", REJECT_SCHEMA).select(*RECORD_ID)
    )
    fresh = records.join(landed, RECORD_ID, "left_anti")
    typed = parse_ngrams(fresh)
    rejects = malformed_records(fresh)
    empty = spark.createDataFrame([], DECADE_SCHEMA)
    G.write_generation(store_root, empty, {}, {"typed": typed, "rejects": rejects})
    return G.read_all(spark, store_root, "typed", TYPED_SCHEMA)


def landed_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    """The rejects table of a landing store."""
    return G.read_all(spark, store_root, "rejects", REJECT_SCHEMA)
