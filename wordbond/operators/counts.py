"""Pair counts and the marginal totals that scoring needs.

All counts are per ``(corpus, decade)``; no computation spans two decades.

Totals are computed as aggregates (partial per task, then final) and joined back
on their keys, never as window functions: a window over ``decade`` would put a
whole decade in one task, and a window over ``(decade, w1)`` cannot be split when
one word is very frequent. The word totals are stored before the joins: both
sides of a join then come straight from a shuffle, and adaptive execution splits the
partition of a hot word. Decade totals have one row per decade and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import reliable_checkpoint

DECADE = ["corpus", "decade"]
PAIR = ["corpus", "decade", "w1", "w2"]
COUNT_COLUMNS = ["corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n"]


def pair_counts(clean: DataFrame) -> DataFrame:
    """Sum occurrences per ordered pair and decade; keep pairs whose sum is positive.

    Input: ``corpus, decade, w1, w2, occurrences``. Output: ``corpus, decade, w1,
    w2, c12 BIGINT``. ``(a, b)`` and ``(b, a)`` are different pairs.
    """
    # Keys are never NULL here; stating it once keeps the plans of every branch
    # that reads the pairs identical, so their shuffles are computed once and
    # reused instead of each branch rescanning the corpus.
    not_null = F.col("corpus").isNotNull() & F.col("decade").isNotNull()
    not_null = not_null & F.col("w1").isNotNull() & F.col("w2").isNotNull()
    return (
        clean.where(not_null)
        .groupBy(*PAIR)
        .agg(F.sum("occurrences").cast("bigint").alias("c12"))
        .where(F.col("c12").isNotNull() & (F.col("c12") > 0))
    )


def left_counts(pairs: DataFrame) -> DataFrame:
    """``c1``: total of each first word over the decade's kept pairs."""
    return pairs.groupBy("corpus", "decade", "w1").agg(F.sum("c12").cast("bigint").alias("c1"))


def right_counts(pairs: DataFrame) -> DataFrame:
    """``c2``: total of each second word over the decade's kept pairs."""
    return pairs.groupBy("corpus", "decade", "w2").agg(F.sum("c12").cast("bigint").alias("c2"))


def decade_totals(pairs: DataFrame) -> DataFrame:
    """``n`` (total occurrences) and ``pairs`` (distinct kept pairs) per decade."""
    return pairs.groupBy(*DECADE).agg(
        F.sum("c12").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("pairs"),
    )


def _stored(totals: DataFrame) -> DataFrame:
    """Totals in the checkpoint folder, dealt by size and not by word, so that a join shuffles them anew."""
    return reliable_checkpoint(totals.hint("rebalance"))


def attach_left_count(pairs: DataFrame) -> DataFrame:
    """Every pair with the ``c1`` of its first word; no row lost or added."""
    return pairs.join(_stored(left_counts(pairs)), ["corpus", "decade", "w1"]).select(*pairs.columns, "c1")


def attach_right_count(pairs: DataFrame) -> DataFrame:
    """Every pair with the ``c2`` of its second word; no row lost or added."""
    return pairs.join(_stored(right_counts(pairs)), ["corpus", "decade", "w2"]).select(*pairs.columns, "c2")


def attach_decade_total(pairs: DataFrame) -> DataFrame:
    """Every pair with its decade's total ``n``."""
    totals = decade_totals(pairs).select(*DECADE, "n")
    return pairs.join(F.broadcast(totals), DECADE).select(*pairs.columns, "n")


def with_marginals(pairs: DataFrame) -> DataFrame:
    """Pairs with ``c1``, ``c2`` and ``n`` attached: the stored counts table."""
    left = _stored(left_counts(pairs))
    right = _stored(right_counts(pairs))
    totals = decade_totals(pairs).select(*DECADE, "n")
    return (
        pairs.join(left, ["corpus", "decade", "w1"])
        .join(right, ["corpus", "decade", "w2"])
        .join(F.broadcast(totals), DECADE)
        .select(*COUNT_COLUMNS)
    )


def count_grouping_sets(pairs: DataFrame) -> DataFrame:
    """All four count levels in one pass: pair, first word, second word, decade.

    One ``Expand`` over the pairs feeds a single aggregate, the way one map pass
    emits all four kinds of key. ``level`` is ``W1W2``, ``W1``, ``W2`` or ``N``;
    the word a level does not group by is NULL (an empty word stays ``''``).
    """
    grouped = pairs.groupingSets(
        [["corpus", "decade", "w1", "w2"], ["corpus", "decade", "w1"], ["corpus", "decade", "w2"], ["corpus", "decade"]],
        "corpus",
        "decade",
        "w1",
        "w2",
    ).agg(F.sum("c12").cast("bigint").alias("total"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("W1W2"))
        .when(F.col("_gid") == 1, F.lit("W1"))
        .when(F.col("_gid") == 2, F.lit("W2"))
        .otherwise(F.lit("N"))
    )
    return grouped.select("corpus", "decade", "w1", "w2", level.alias("level"), "total")


def pair_frequency_spectrum(pairs: DataFrame) -> DataFrame:
    """How many kept pairs of each decade have exactly each ``c12`` value."""
    return pairs.groupBy("corpus", "decade", "c12").agg(F.count(F.lit(1)).alias("pairs"))
