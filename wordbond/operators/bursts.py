"""Spans of decades in which a pair was in fashion.

Every decade of a corpus is normal or raised for a pair. In a normal decade the pair takes
its share of the whole corpus, in a raised one a multiple of it. The cheapest sequence of
states explains the counts best, where each change to raised has a price of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.operators.counts import DECADE

RUN = "struct<first_decade: int, last_decade: int, occurrences: bigint, weight: double>"


def _cheapest_runs(used: Column, ratio: float, absent: Column, price: Column) -> Column:
    """The raised runs of the cheapest sequence of states.

    ``used`` has the pair's decades in order, with what the corpus holds in each (``n``)
    and in all before it (``before``). Decades without the pair only make a run dearer, so
    runs start and end where it occurs, and what lies between costs ``absent`` for each
    occurrence of other pairs.
    """
    none = F.array().cast(f"array<{RUN}>")
    # ``saved`` is the best saving so far with its runs ``done``; ``raised`` is the best with ``run`` still open after the runs ``closed``.
    start = F.struct(
        F.lit(0.0).alias("saved"), none.alias("done"), F.lit(float("-inf")).alias("raised"), F.lit(None).cast(RUN).alias("run"), none.alias("closed"), F.lit(0).cast("bigint").alias("end")
    )

    def open_run(state: Column, at: Column) -> Column:
        gain = at["c12"] * F.log(F.lit(ratio)) + (at["n"] - at["c12"]) * absent
        between = (at["before"] - state["end"]) * absent
        goes_on = state["raised"] + between > state["saved"] - price
        run = state["run"]
        longer = F.struct(run["first_decade"].alias("first_decade"), at["decade"].alias("last_decade"), (run["occurrences"] + at["c12"]).alias("occurrences"), (run["weight"] + between + gain).alias("weight"))
        new = F.struct(at["decade"].alias("first_decade"), at["decade"].alias("last_decade"), at["c12"].alias("occurrences"), gain.alias("weight"))
        return F.struct(
            state["saved"].alias("saved"),
            state["done"].alias("done"),
            (gain + F.greatest(state["raised"] + between, state["saved"] - price)).alias("raised"),
            F.when(goes_on, longer).otherwise(new).alias("run"),
            F.when(goes_on, state["closed"]).otherwise(state["done"]).alias("closed"),
            (at["before"] + at["n"]).alias("end"),
        )

    def settled(state: Column) -> Column:
        better = state["raised"] > state["saved"]
        done = F.when(better, F.concat(state["closed"], F.array(state["run"]))).otherwise(state["done"])
        kept = [state[c].alias(c) for c in ("raised", "run", "closed", "end")]
        return F.struct(F.greatest(state["saved"], state["raised"]).alias("saved"), done.alias("done"), *kept)

    step = lambda state, at: F.get(F.transform(F.array(open_run(state, at)), settled), F.lit(0))
    return F.aggregate(used, start, step, lambda state: state["done"])


def pair_bursts(counts: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Unbroken runs of decades in which a pair's share is nearer to ``ratio`` times its usual share.

    ``counts`` has ``corpus, decade, w1, w2, c12, n``. Returns ``corpus, w1, w2,
    first_decade, last_decade, occurrences, weight``; ``weight`` is what the run saves over
    normal decades, before the price of a change, the log of the corpus's number of decades.
    A group holds the decades of one pair at most.
    """
    decades = counts.groupBy(*DECADE).agg(F.first("n").alias("n"))
    whole = Window.partitionBy("corpus")
    before = F.coalesce(F.sum("n").over(whole.orderBy("decade").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    decades = decades.select(*DECADE, before.alias("before"), F.sum("n").over(whole).alias("total"), F.log(F.count(F.lit(1)).over(whole)).alias("price"))
    pairs = (
        counts.join(F.broadcast(decades), DECADE)  # one row per corpus and decade
        .groupBy("corpus", "w1", "w2")
        .agg(F.sum("c12").alias("c"), F.first("total").alias("total"), F.first("price").alias("price"), F.array_sort(F.collect_list(F.struct("decade", "c12", "n", "before"))).alias("used"))
    )
    share = F.col("c") / F.col("total")
    # No run can save more than the log of the ratio for each occurrence.
    pairs = pairs.where((ratio * share < 1) & (F.col("c") * F.log(F.lit(ratio)) >= F.col("price")))
    pairs = pairs.withColumn("absent", F.log1p(-ratio * share) - F.log1p(-share))
    return pairs.select("corpus", "w1", "w2", F.inline(_cheapest_runs(F.col("used"), ratio, F.col("absent"), F.col("price"))))
