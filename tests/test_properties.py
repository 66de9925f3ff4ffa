"""Laws that hold for any corpus: marginals, score range, shares, invariances."""

import pytest
from made_tables import make_records, make_stopwords
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordbond.operators import counts, scores, selection
from wordbond.plans import pipeline
from wordbond.plans import queries as q


@pytest.fixture(scope="module")
def shares(spark, small_dir):
    return q.relative_npmi(spark, small_dir).cache()


def test_marginals_sum_to_decade_total(shares):
    per_decade = shares.groupBy("corpus", "decade").agg(F.sum("c12").alias("s12"), F.first("n").alias("n"))
    assert per_decade.where("s12 != n").count() == 0
    left = shares.groupBy("corpus", "decade", "w1").agg(F.first("c1").alias("c1"), F.first("n").alias("n"))
    assert left.groupBy("corpus", "decade").agg(F.sum("c1").alias("s"), F.first("n").alias("n")).where("s != n").count() == 0
    right = shares.groupBy("corpus", "decade", "w2").agg(F.first("c2").alias("c2"), F.first("n").alias("n"))
    assert right.groupBy("corpus", "decade").agg(F.sum("c2").alias("s"), F.first("n").alias("n")).where("s != n").count() == 0
    assert shares.where("c12 > c1 or c12 > c2 or c1 > n or c2 > n").count() == 0


def test_scores_in_range_and_shares_sum_to_one(shares):
    assert shares.where("npmi < -1 - 1e-12 or npmi > 1 + 1e-9").count() == 0
    sums = shares.where("npmi_sum != 0").groupBy("corpus", "decade").agg(F.sum("rel_npmi").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0


def test_raising_a_threshold_never_adds_rows(shares):
    sizes = [selection.filter_collocations(shares, t, 4e-5).count() for t in (0.3, 0.5, 0.7, 0.9)]
    assert sizes == sorted(sizes, reverse=True)
    rel = [selection.filter_collocations(shares, 0.9, t).count() for t in (1e-5, 1e-4, 1e-3)]
    assert rel == sorted(rel, reverse=True)


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    before = {tuple(r) for r in q.find_collocations(spark, small_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = {tuple(r) for r in q.find_collocations(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert {(a, b, c, d) for a, b, c, d, _ in before} == {(a, b, c, d) for a, b, c, d, _ in after}
    score = {(a, b, c, d): e for a, b, c, d, e in before}
    assert all(abs(score[(a, b, c, d)] - e) < 1e-12 for a, b, c, d, e in after)


words = st.sampled_from(["a", "b", "c", "The", "the", "x", "Y", "é"])
record = st.tuples(words, words, st.integers(1985, 2015), st.integers(1, 50))


@settings(max_examples=8, deadline=None)
@given(st.lists(record, min_size=1, max_size=12))
def test_splitting_counts_and_adding_stopped_records_change_nothing(spark, recs):
    stops = make_stopwords(spark, ["the"])
    lines = [f"{a} {b}\t{y}\t{c}" for a, b, y, c in recs]
    split = []
    for a, b, y, c in recs:
        split += [f"{a} {b}\t{y}\t{c // 2}", f"{a} {b}\t{y}\t{c - c // 2}"]
    split += ["the x\t1990\t7", "x The\t2001\t3"]

    def result(ls):
        chosen = pipeline.find_collocations(make_records(spark, ls), stops, ["c"], 0.5, 0.2)
        return {(r["decade"], r["w1"], r["w2"]): r["npmi"] for r in chosen.collect()}

    base, other = result(lines), result(split)
    assert set(base) == set(other)
    assert all(abs(base[k] - other[k]) < 1e-12 for k in base)


def test_counts_brute_force(spark):
    # Made-up records with mixed case, zero and negative counts.
    recs = [("A", "b", 1991, 3), ("a", "B", 1995, 2), ("a", "c", 1999, -1), ("c", "a", 1990, 4), ("a", "c", 1992, 1), ("x", "y", 2001, 0)]
    lines = [f"{a} {b}\t{y}\t{c}" for a, b, y, c in recs]
    clean = pipeline.clean_records(make_records(spark, lines), make_stopwords(spark, ["zzz"]), ["c"])
    got = {(r["decade"], r["w1"], r["w2"]): (r["c12"], r["c1"], r["c2"], r["n"]) for r in counts.with_marginals(counts.pair_counts(clean)).collect()}
    sums = {}
    for a, b, y, c in recs:
        key = (y - y % 10, a.lower(), b.lower())
        sums[key] = sums.get(key, 0) + c
    kept = {k: v for k, v in sums.items() if v > 0}
    want = {}
    for (d, a, b), v in kept.items():
        c1 = sum(x for (dd, aa, _), x in kept.items() if dd == d and aa == a)
        c2 = sum(x for (dd, _, bb), x in kept.items() if dd == d and bb == b)
        n = sum(x for (dd, _, _), x in kept.items() if dd == d)
        want[(d, a, b)] = (v, c1, c2, n)
    assert got == want
    assert scores.score_npmi(counts.with_marginals(counts.pair_counts(clean))).count() == len(want)
