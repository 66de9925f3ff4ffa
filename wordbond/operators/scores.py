"""Association scores: PMI, joint probability, NPMI and the decade-relative share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions import columns as C

DECADE = ["corpus", "decade"]
SCORE_COLUMNS = ["corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n", "pmi", "p12", "npmi"]


def score_pmi(counts: DataFrame) -> DataFrame:
    """Add ``pmi = ln c12 + ln n - ln c1 - ln c2`` (natural logs, no integer products)."""
    return counts.withColumn("pmi", C.pmi(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")))


def joint_probability(counts: DataFrame) -> DataFrame:
    """Add ``p12 = c12 / n`` with exactly 1 -> 0.99 and exactly 0 -> 0.01."""
    return counts.withColumn("p12", C.joint_probability(F.col("c12"), F.col("n")))


def score_npmi(counts: DataFrame) -> DataFrame:
    """Add ``pmi``, ``p12`` and ``npmi = -pmi / ln p12`` to every counts row."""
    scored = joint_probability(score_pmi(counts))
    return scored.withColumn("npmi", C.npmi(F.col("pmi"), F.col("p12")))


def decade_npmi_sum(scores: DataFrame) -> DataFrame:
    """Unweighted sum of every pair's NPMI per decade, negative scores included.

    A partial-then-final aggregate, so the sum always covers the whole decade,
    never just one partition or file.
    """
    return scores.groupBy(*DECADE).agg(F.sum("npmi").alias("npmi_sum"))


def relative_npmi(scores: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Add ``npmi_sum`` and ``rel_npmi = npmi / npmi_sum`` (NULL when the sum is 0).

    ``sums`` may be passed when the caller already has the decade sums (for
    example read from storage), so the scores are not aggregated twice.
    """
    if sums is None:
        sums = decade_npmi_sum(scores)
    # One row per corpus and decade: broadcasting it keeps the scored pairs where they are.
    return scores.join(F.broadcast(sums), DECADE).select(
        *scores.columns, "npmi_sum", C.share(F.col("npmi"), F.col("npmi_sum")).alias("rel_npmi")
    )
