"""Judgements beside the scores as they stood when the judgements were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.functions import columns as C
from wordbond.operators.counts import DECADE, PAIR
from wordbond.operators.judgements import WHITESPACE
from wordbond.session import reliable_checkpoint


#: Distinct times, of 8 bytes each, that are sent to all tasks; more are joined by day.
SENT_TIMES = 1_000_000


def _day(at: str) -> Column:
    return F.floor(F.unix_seconds(at) / 86400)


def growth(clean: DataFrame, times: DataFrame) -> DataFrame:
    """What each span of time between two of ``times`` (``at``) added to each pair's kept count.

    ``clean`` has records with ``ingested_at``. A span is a ``day`` and how many of the
    day's times lie ``before``. A pair whose sum is not positive counts 0, so amounts can be
    negative. They add up: a total at some time is the sum of all earlier amounts.
    """
    in_day = times.select(_day("at").alias("day"), "at").distinct().groupBy("day").agg(F.collect_list("at").alias("times"))
    if times.distinct().count() <= SENT_TIMES:
        in_day = F.broadcast(in_day)
    placed = clean.withColumn("day", _day("ingested_at")).join(in_day, "day", "left")
    before = F.size(F.filter(F.coalesce("times", F.array().cast("array<timestamp>")), lambda t: t < F.col("ingested_at")))
    sums = placed.groupBy(*PAIR, "day", before.alias("before")).agg(F.sum("occurrences").alias("sum"))
    # A pair has one row for each span at most.
    after = F.sum("sum").over(Window.partitionBy(*PAIR).orderBy("day", "before"))
    sums = sums.withColumn("after", after)
    kept = lambda total: F.greatest(total, F.lit(0))
    return sums.select(*PAIR, "day", "before", (kept(F.col("after")) - kept(F.col("after") - F.col("sum"))).alias("amount")).where("amount <> 0")


def judgements_as_of(judged_pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Each judgement with its pair's count and NPMI at ``judged_at`` and now.

    ``clean`` has records with ``ingested_at``; a record counts from its arrival on, for all
    totals of its decade. Words are lower-cased and stripped of white space. Returns
    ``judgement_id, corpus, decade, w1, w2, is_collocation, c12_then, npmi_then, c12_now,
    npmi_now``; values are NULL where the pair has no kept count.
    """
    word = lambda w: F.lower(F.btrim(w, F.lit(WHITESPACE))).alias(w)
    judged = judged_pairs.select("judgement_id", F.lower("corpus").alias("corpus"), F.col("decade").cast("int").alias("decade"), word("w1"), word("w2"), "is_collocation", "judged_at")
    # The first of equal times in a day has as many before it as a record that arrives with it.
    rank = F.dense_rank().over(Window.partitionBy("at_day").orderBy("judged_at")) - 1
    asked = reliable_checkpoint(judged.withColumn("at_day", _day("judged_at")).withColumn("at_before", rank))
    grown = reliable_checkpoint(growth(clean, asked.select(F.col("judged_at").alias("at"))))
    result = asked
    for name, keys in (("c12", PAIR), ("c1", [*DECADE, "w1"]), ("c2", [*DECADE, "w2"]), ("n", DECADE)):
        # Sums of the judged keys only; judgements with equal keys and times are looked up once.
        wanted = asked.select(*keys, "at_day", "at_before").distinct()
        amounts = grown.join(wanted.select(*keys).distinct(), keys, "left_semi").groupBy(*keys, "day", "before").agg(F.sum("amount").alias("amount"))
        then = (F.col("day") < F.col("at_day")) | ((F.col("day") == F.col("at_day")) & (F.col("before") <= F.col("at_before")))
        sums = wanted.join(amounts, keys).groupBy(*keys, "at_day", "at_before").agg(F.sum(F.when(then, F.col("amount"))).alias(f"{name}_then"), F.sum("amount").alias(f"{name}_now"))
        result = result.join(sums, [*keys, "at_day", "at_before"], "left")

    def found(when: str) -> list[Column]:
        c12, c1, c2, n = (F.col(f"{c}_{when}") for c in ("c12", "c1", "c2", "n"))
        return [F.when(c12 > 0, c12).alias(f"c12_{when}"), F.when(c12 > 0, C.npmi(C.pmi(c12, c1, c2, n), C.joint_probability(c12, n))).alias(f"npmi_{when}")]

    return result.select("judgement_id", *PAIR, "is_collocation", *found("then"), *found("now"))
