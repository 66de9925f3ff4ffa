"""Threshold tests, the report order and the report text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.arguments import parse_threshold
from wordbond.functions.columns import order_score
from wordbond.operators.ranking import global_position

COLLOCATION_COLUMNS = ["corpus", "decade", "w1", "w2", "npmi"]
PUBLISHED_MIN_NPMI = 0.5
PUBLISHED_MIN_REL_NPMI = 0.2


def absolute_test(min_npmi: float) -> F.Column:
    return F.col("npmi") >= F.lit(min_npmi)


def relative_test(min_rel_npmi: float) -> F.Column:
    # A NULL share (zero decade sum) must fail, not propagate NULL through OR.
    return F.coalesce(F.col("rel_npmi") >= F.lit(min_rel_npmi), F.lit(False))


def filter_min_npmi(scores: DataFrame, min_npmi: object = PUBLISHED_MIN_NPMI) -> DataFrame:
    """Rows with ``npmi >= min_npmi`` (inclusive), unchanged."""
    return scores.where(absolute_test(parse_threshold(min_npmi, "min_npmi")))


def filter_rel_npmi(shares: DataFrame, min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI) -> DataFrame:
    """Rows with ``rel_npmi >= min_rel_npmi`` (inclusive); a NULL share never passes."""
    return shares.where(relative_test(parse_threshold(min_rel_npmi, "min_rel_npmi")))


def filter_collocations(
    shares: DataFrame,
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
) -> DataFrame:
    """Pairs passing either test, once each, with their unrounded ``npmi``."""
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    return shares.where(absolute_test(low) | relative_test(rel)).select(*COLLOCATION_COLUMNS)


def report_order() -> list[F.Column]:
    """Decade ascending, score rounded to 9 decimals descending, then the words."""
    return [
        F.col("decade").asc(),
        order_score(F.col("npmi")).desc(),
        F.col("w1").asc(),
        F.col("w2").asc(),
    ]


def order_collocations(collocations: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based rank within the corpus in report order.

    Report order is decade ascending, score (rounded to 9 decimals) descending,
    then the words by code point; ties are all kept. The rank is computed with a
    range-partitioned sort and per-partition offsets, never in a single task.
    """
    return global_position(collocations, ["corpus"], report_order())


def report_line() -> F.Column:
    """``decade<TAB>w1 w2<TAB>npmi`` with the score to 5 decimals, rounded half up."""
    return F.format_string("%d\t%s %s\t%.5f", F.col("decade"), F.col("w1"), F.col("w2"), F.col("npmi"))


def report_lines(collocations: DataFrame) -> DataFrame:
    """``position`` and the report ``line`` of each selected pair, per corpus."""
    ranked = order_collocations(collocations)
    return ranked.select("corpus", "position", report_line().alias("line"))
