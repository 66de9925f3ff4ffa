"""Selection requests submitted by users: validation and answering many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordbond.functions.columns import numeric_argument
from wordbond.operators.ranking import global_position
from wordbond.operators.scores import DECADE

KNOWN_CORPORA = ("heb", "eng")
THRESHOLDS = ["corpus", "min_npmi", "min_rel_npmi"]


def run_request_validation(requests: DataFrame, corpora=KNOWN_CORPORA) -> DataFrame:
    """Check each request's corpus and both threshold arguments.

    ``valid`` is true when the corpus is known (ignoring case) and both
    arguments are finite numbers; ``reason`` names the first failing check.
    """
    corpus = F.lower("corpus")
    low = numeric_argument(F.col("min_pmi"))
    rel = numeric_argument(F.col("rel_min_pmi"))
    checked = requests.select(
        "request_id",
        corpus.alias("corpus"),
        low.alias("min_npmi"),
        rel.alias("min_rel_npmi"),
    )
    reason = (
        F.when(~F.col("corpus").isin(list(corpora)) | F.col("corpus").isNull(), F.lit("bad_corpus"))
        .when(F.col("min_npmi").isNull(), F.lit("bad_min_npmi"))
        .when(F.col("min_rel_npmi").isNull(), F.lit("bad_rel_min_npmi"))
    )
    return checked.select(
        "request_id",
        "corpus",
        reason.isNull().alias("valid"),
        "min_npmi",
        "min_rel_npmi",
        reason.alias("reason"),
    )


def pairs_reaching(shares: DataFrame, asked: DataFrame, score: str, threshold: str) -> DataFrame:
    """How many pairs of a decade have a ``score`` of at least each ``threshold`` asked for.

    Scores and distinct thresholds are sorted together, best first. A threshold's position,
    less the thresholds up to it, is the number of pairs that reach it.
    """
    cuts = asked.select(*DECADE, F.col(threshold).alias("value"), F.lit(1).alias("cut")).distinct()
    values = shares.where(F.col(score).isNotNull()).select(*DECADE, F.col(score).alias("value"), F.lit(0).alias("cut"))
    placed = global_position(values.union(cuts), DECADE, [F.desc("value"), F.asc("cut")]).where("cut = 1")
    cuts_so_far = F.row_number().over(Window.partitionBy(*DECADE).orderBy(F.desc("value")))
    return placed.select(*DECADE, F.col("value").alias(threshold), (F.col("position") - cuts_so_far).alias(f"{score}_passes"))


def threshold_sweep(shares: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Selected-pair counts per request and decade, split by which test passes.

    The pairs are sorted once for each of the two tests, however many requests there are.
    Within a decade the relative score rises with NPMI, or falls where the decade's sum is
    negative, so the pairs that pass both tests follow from the two counts. Decades with
    no selected pair still get a row with zeros.
    """
    decades = shares.groupBy(*DECADE).agg(F.count(F.lit(1)).alias("pairs"), F.max("npmi_sum").alias("npmi_sum"))
    # One row per corpus and decade is broadcast.
    asked = valid_requests.select("request_id", *THRESHOLDS).distinct().join(F.broadcast(decades), "corpus")
    counted = asked.join(pairs_reaching(shares, asked, "npmi", "min_npmi"), [*DECADE, "min_npmi"]).join(
        pairs_reaching(shares, asked, "rel_npmi", "min_rel_npmi"), [*DECADE, "min_rel_npmi"]
    )
    absolute, relative = F.col("npmi_passes"), F.col("rel_npmi_passes")
    from_opposite_ends = F.greatest(absolute + relative - F.col("pairs"), F.lit(0))
    both = F.when(F.col("npmi_sum") < 0, from_opposite_ends).otherwise(F.least(absolute, relative))
    return counted.withColumn("both", both.cast("bigint")).select(
        "request_id",
        *DECADE,
        (absolute + relative - F.col("both")).alias("selected"),
        (absolute - F.col("both")).alias("absolute_only"),
        (relative - F.col("both")).alias("relative_only"),
        "both",
    )


def request_selections(shares: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """The pairs that each request selects, as ``request_id`` beside the columns of ``shares``.

    People type the requests, so they are few and go to the pairs, which stay where they are.
    """
    passes = (F.col("npmi") >= F.col("min_npmi")) | F.coalesce(F.col("rel_npmi") >= F.col("min_rel_npmi"), F.lit(False))
    asked = F.broadcast(valid_requests.select("request_id", *THRESHOLDS))
    return shares.join(asked, "corpus").where(passes).select("request_id", *shares.columns)
