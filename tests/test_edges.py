"""Degenerate decades, zero counts, case folding against the stop list, bad arguments."""

import pytest
from made_tables import make_records, make_stopwords

from wordbond.functions.arguments import ArgumentError
from wordbond.operators import counts, scores
from wordbond.plans import pipeline
from wordbond.sources.stopwords import MissingStopList


def _shares(spark, lines, stop=("zzz",)):
    records = make_records(spark, lines)
    clean = pipeline.clean_records(records, make_stopwords(spark, list(stop)), ["c"])
    return scores.relative_npmi(scores.score_npmi(counts.with_marginals(counts.pair_counts(clean))))


def _by_pair(df):
    return {(r["w1"], r["w2"]): r for r in df.collect()}


def test_single_pair_decade_scores_zero(spark):
    got = _by_pair(_shares(spark, ["a b\t1990\t7"]))
    assert got[("a", "b")]["npmi"] == 0.0
    assert got[("a", "b")]["p12"] == 0.99
    assert got[("a", "b")]["rel_npmi"] is None


def test_independence_scores_zero(spark):
    got = _by_pair(_shares(spark, ["a x\t1990\t1", "a y\t1990\t1", "b x\t1990\t1", "b y\t1990\t1"]))
    assert all(abs(r["npmi"]) < 1e-12 for r in got.values())
    assert all(r["rel_npmi"] is None or abs(r["npmi_sum"]) < 1e-12 for r in got.values())


def test_negative_decade_sum_flips_the_share(spark):
    lines = ["a x\t1990\t100", "a y\t1990\t1", "b x\t1990\t1"]
    got = _by_pair(_shares(spark, lines))
    ax = got[("a", "x")]
    assert round(ax["npmi_sum"], 5) == -0.00069
    assert round(ax["npmi"], 5) == -0.00495
    assert round(ax["rel_npmi"], 5) == 7.17372
    chosen = pipeline.find_collocations(make_records(spark, lines), make_stopwords(spark, ["zzz"]), ["c"])
    assert [(r["w1"], r["w2"]) for r in chosen.collect()] == [("a", "x")]


def test_zero_count_pair_is_dropped(spark):
    got = _by_pair(_shares(spark, ["a b\t1990\t0", "c d\t1990\t2", "e f\t1990\t2"]))
    assert set(got) == {("c", "d"), ("e", "f")}
    assert all(round(r["npmi"], 5) == 1.0 and round(r["rel_npmi"], 5) == 0.5 for r in got.values())


def test_capitalized_stop_entry_matches_nothing(spark):
    got = _by_pair(_shares(spark, ["The car\t1990\t5"], stop=["The"]))
    assert set(got) == {("the", "car")}


def test_everything_stopped_gives_empty_result_with_schema(spark):
    chosen = pipeline.find_collocations(make_records(spark, ["the car\t1990\t5"]), make_stopwords(spark, ["the"]), ["c"])
    assert chosen.count() == 0
    assert chosen.columns == ["corpus", "decade", "w1", "w2", "npmi"]


def test_missing_stop_list_is_an_error(spark):
    with pytest.raises(MissingStopList):
        pipeline.find_collocations(make_records(spark, ["a b\t1990\t5"]), make_stopwords(spark, ["x"], corpus="other"), ["c"])


def test_non_numeric_threshold_fails_before_planning(spark):
    with pytest.raises(ArgumentError):
        pipeline.find_collocations(None, None, ["c"], "abc", 0.2)


def test_negative_years_bucket_by_truncation(spark):
    got = _by_pair(_shares(spark, ["a b\t-15\t2", "c d\t5\t2", "e f\t1999\t1"]))
    assert got[("a", "b")]["decade"] == -10
    assert got[("c", "d")]["decade"] == 0
    assert got[("e", "f")]["decade"] == 1990


def test_counts_need_64_bits(spark):
    got = _by_pair(_shares(spark, ["a b\t1990\t3000000000", "a c\t1990\t3000000000", "d b\t1990\t5"]))
    assert got[("a", "b")]["c1"] == 6000000000
    assert got[("a", "b")]["n"] == 6000000005
