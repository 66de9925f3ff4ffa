"""How sure a score is: the whole corpus counted and scored again on resampled records."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.functions import columns as C
from wordbond.operators.counts import DECADE, PAIR
from wordbond.session import reliable_checkpoint

#: Chance that a record is drawn at most 0, 1, 2, ... times; the last exceeds every 32-bit fraction.
AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))
#: The same as eight hexadecimal digits, without those that every such number is below.
HEX_AT_MOST = [f"{math.ceil(x * 2**32):08x}" for x in AT_MOST if math.ceil(x * 2**32) < 2**32]


def draws(samples: int) -> Column:
    """How often each sample holds a record: Poisson numbers of mean 1 that depend on the record's id alone."""
    record = F.concat_ws(" ", F.lit(""), "src_file", F.col("rec_key").cast("string"))
    digests = F.transform(F.array(*[F.lit(str(r)) for r in range(1, samples + 1)]), lambda r: F.substring(F.md5(F.concat(r, record)), 1, 8))

    def times(digest: Column) -> Column:
        # Hexadecimal digits of equal number sort as the numbers do.
        found = F.when(digest < HEX_AT_MOST[0], F.lit(0))
        for k, chance in enumerate(HEX_AT_MOST[1:], 1):
            found = found.when(digest < chance, F.lit(k))
        return found.otherwise(F.lit(len(HEX_AT_MOST)))

    return F.transform(digests, times)


def npmi_intervals(clean: DataFrame, samples: int = 20) -> DataFrame:
    """The NPMI of every kept pair with its lowest and highest value among resampled corpora.

    ``clean`` has distinct records with ``src_file, rec_key, corpus, decade, w1, w2,
    occurrences``. A sample takes each record a random number of times. All samples are
    counted together, one sum for each, so the corpus is read and shuffled once. Returns
    ``corpus, decade, w1, w2, npmi, samples, npmi_low, npmi_high``; ``samples`` tells in how
    many corpora the pair has a positive count, and without any both ends are NULL.
    """
    # The first number of each row is the corpus itself.
    drawn = clean.select(*PAIR, "occurrences", F.concat(F.array(F.lit(1)), draws(samples)).alias("times"))
    drawn = drawn.select(*PAIR, F.inline(F.array(F.struct("occurrences", "times"))))
    every = range(samples + 1)
    sums = [F.sum(F.col("occurrences") * F.get("times", F.lit(i))).cast("bigint") for i in every]
    pairs = reliable_checkpoint(drawn.groupBy(*PAIR).agg(F.array(*sums).alias("c12")))

    def totals(name: str, *keys: str) -> DataFrame:
        kept = [F.sum(F.greatest(F.get("c12", F.lit(i)), F.lit(0))) for i in every]
        return pairs.groupBy(*keys).agg(F.array(*kept).alias(name))

    # Stored by size, not by word, so that a join can split a hot word.
    left, right = (reliable_checkpoint(totals(name, *DECADE, word).hint("rebalance")) for name, word in (("c1", "w1"), ("c2", "w2")))
    counted = pairs.where(F.get("c12", F.lit(0)) > 0).join(left, [*DECADE, "w1"]).join(right, [*DECADE, "w2"]).join(F.broadcast(totals("n", *DECADE)), DECADE)

    def score(i: Column) -> Column:
        c12, c1, c2, n = (F.get(c, i) for c in ("c12", "c1", "c2", "n"))
        return F.when(c12 > 0, C.npmi(C.pmi(c12, c1, c2, n), C.joint_probability(c12, n)))

    scored = counted.select(*PAIR, F.transform(F.sequence(F.lit(0), F.lit(samples)), score).alias("npmi"))
    scored = scored.select(*PAIR, F.get("npmi", F.lit(0)).alias("npmi"), F.array_compact(F.slice("npmi", 2, samples)).alias("again"))
    return scored.select(*PAIR, "npmi", F.size("again").alias("samples"), F.array_min("again").alias("npmi_low"), F.array_max("again").alias("npmi_high"))
