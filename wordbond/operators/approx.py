"""Approximate per-decade statistics in bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECADE = ["corpus", "decade"]


def approx_vocabulary_size(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct first and second words per decade (HyperLogLog++).

    Each task keeps one fixed-size sketch per decade and sketches are merged in
    the final aggregate, so memory does not grow with the vocabulary.
    """
    return pairs.groupBy(*DECADE).agg(
        F.approx_count_distinct("w1", rsd).cast("bigint").alias("left_words"),
        F.approx_count_distinct("w2", rsd).cast("bigint").alias("right_words"),
    )


def approx_npmi_quantiles(scores: DataFrame, accuracy: int = 10_000, error: float = 0.01) -> DataFrame:
    """Exact pair count and approximate 50th, 90th and 99th NPMI percentiles per decade.

    Spark's quantile summaries (rank error about ``1 / accuracy``) name a score for each
    quantile. Many pairs may share it, which puts its rank far above the quantile, so a
    second pass counts the pairs up to it and below it, and takes the next lower score where
    only that one's rank is within ``error`` of the quantile, as a share of the pairs.
    """
    shares = {"q50": 0.5, "q90": 0.9, "q99": 0.99}
    rough = scores.groupBy(*DECADE).agg(F.percentile_approx("npmi", list(shares.values()), accuracy).alias("_q"))
    measured, chosen = [F.count(F.lit(1)).cast("bigint").alias("pairs")], []
    for i, (name, share) in enumerate(shares.items()):
        reached = F.col("npmi") <= F.col("_q")[i]
        below = F.col("npmi") < F.col("_q")[i]
        for side, test in (("at", reached), ("below", below)):
            measured.append(F.struct(F.count_if(test).alias("rank"), F.max(F.when(test, F.col("npmi"))).alias("score")).alias(f"_{side}_{name}"))
        near = lambda side: F.abs(F.col(f"_{side}_{name}.rank") - F.col("pairs") * share) <= F.col("pairs") * error
        lower = F.col(f"_below_{name}.score").isNotNull() & near("below") & ~near("at")
        chosen.append(F.when(lower, F.col(f"_below_{name}.score")).otherwise(F.col(f"_at_{name}.score")).alias(name))
    # One row per decade is broadcast.
    return scores.join(F.broadcast(rough), DECADE).groupBy(*DECADE).agg(*measured).select(*DECADE, "pairs", *chosen)


def approx_heavy_pairs(pairs: DataFrame, phi: float = 0.001, eps: float = 0.0005) -> DataFrame:
    """Pairs holding at least a ``phi`` share of their decade's occurrences.

    The pair totals are the shared pair aggregate (partial sums per task, then a
    spillable final merge), so the estimate is the exact ``c12`` and no sketch
    error is spent; ``eps`` is the tolerance callers may rely on. Decade totals
    are a tiny aggregate joined back on the decade.
    """
    totals = pairs.groupBy(*DECADE).agg(F.sum("c12").alias("_n"))
    return (
        pairs.join(F.broadcast(totals), DECADE)
        .where(F.col("c12").cast("double") >= F.lit(float(phi)) * F.col("_n").cast("double"))
        .select(*DECADE, "w1", "w2", F.col("c12").cast("bigint").alias("est_c12"))
    )
