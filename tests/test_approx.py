"""Approximate statistics stay within their error bounds of the exact ones."""

import bisect
import collections
import random

from pyspark.sql import functions as F

from wordbond.operators.approx import approx_npmi_quantiles, approx_vocabulary_size


def test_quantiles_keep_their_rank_among_ties(spark):
    rng = random.Random(2)
    scores = {
        1800: [0.1] * 49 + [0.7] * 51,
        1810: [0.2] * 10 + [0.9] * 39 + [1.0] * 51,
        1820: [rng.random() for _ in range(3000)],
        1830: [round(rng.random(), 1) for _ in range(3000)],
        1840: [-0.5],
    }
    rows = [("eng", decade, x) for decade, found in scores.items() for x in found]
    got = {r["decade"]: r for r in approx_npmi_quantiles(spark.createDataFrame(rows, "corpus string, decade int, npmi double")).collect()}
    assert set(got) == set(scores)
    for decade, found in scores.items():
        found.sort()
        assert got[decade]["pairs"] == len(found)
        for name, share in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            near = lambda x: abs(bisect.bisect_right(found, x) - share * len(found)) <= 0.01 * len(found)
            assert got[decade][name] in found
            assert near(got[decade][name]) or not any(map(near, set(found)))
    assert got[1800]["q50"] == 0.1 and got[1810]["q90"] == 1.0


def test_vocabulary_sizes_are_within_five_percent(spark):
    words = {1900: 20000, 1910: 300, 1920: 1}
    pairs = spark.createDataFrame(list(words.items()), "decade int, n int").select(
        F.lit("heb").alias("corpus"), "decade", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")
    )
    pairs = pairs.select("corpus", "decade", F.concat(F.lit("w"), "i").alias("w1"), F.concat(F.lit("v"), F.floor(F.col("i") / 2)).alias("w2"))
    exact = collections.defaultdict(lambda: (set(), set()))
    for r in pairs.collect():
        exact[r["decade"]][0].add(r["w1"])
        exact[r["decade"]][1].add(r["w2"])
    got = approx_vocabulary_size(pairs).collect()
    assert len(got) == len(exact)
    for r in got:
        left, right = map(len, exact[r["decade"]])
        assert abs(r["left_words"] - left) <= 0.05 * left and abs(r["right_words"] - right) <= 0.05 * right
