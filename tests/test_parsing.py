"""Record parsing, stop-word loading and argument checks."""

import pytest
from made_tables import make_records

from wordbond.functions.arguments import ArgumentError, parse_threshold
from wordbond.operators.records import dedupe_replayed_records, malformed_records, parse_ngrams
from wordbond.operators.requests import run_request_validation
from wordbond.sources.stopwords import load_stopwords

T = "\t"

PARSED = [
    ("a b\t1990\t3", ("a", "b", 1990, 3)),
    ("a b\t1990\t3\t2\t1", ("a", "b", 1990, 3)),
    ("a b c\t1990\t3", ("a", "b", 1990, 3)),
    ("a b\t+1990\t3", ("a", "b", 1990, 3)),
    ("a  b\t1990\t3", ("a", "", 1990, 3)),
    (" a\t1990\t3", ("", "a", 1990, 3)),
    ("* *\t1990\t3", ("*", "*", 1990, 3)),
    ('" a\t1990\t3', ('"', "a", 1990, 3)),
    ("a b\t1990\t3000000000", ("a", "b", 1990, 3000000000)),
    ("a b\t-15\t0", ("a", "b", -15, 0)),
    ("a b\t1990\t3\t2\t1\r", ("a", "b", 1990, 3)),
]

REJECTED = [
    ("a\t1990\t3", "missing_word"),
    ("a \t1990\t3", "missing_word"),
    ("", "missing_word"),
    ("a\tb\t1990\t3", "missing_word"),
    ("a b\t 1990\t3", "bad_year"),
    ("a b\t99999999999\t3", "bad_year"),
    ("a b\t1990\r\t3", "bad_year"),
    ("a b", "bad_year"),
    ("a b\t1990", "bad_count"),
    ("a b\t1990\t3.0", "bad_count"),
    ("a b\t1990\t3\r", "bad_count"),
    ("a b\t1990\t99999999999999999999", "bad_count"),
]


def test_parsed_lines(spark):
    records = make_records(spark, [line for line, _ in PARSED])
    got = {r["rec_key"]: (r["w1"], r["w2"], r["year"], r["occurrences"]) for r in parse_ngrams(records).collect()}
    assert got == {i: want for i, (_, want) in enumerate(PARSED)}


def test_rejected_lines_with_first_reason(spark):
    records = make_records(spark, [line for line, _ in REJECTED])
    got = {r["rec_key"]: r["reason"] for r in malformed_records(records).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTED)}
    assert parse_ngrams(records).count() == 0


def test_parsed_and_rejected_partition_the_records(spark):
    lines = [line for line, _ in PARSED + REJECTED]
    records = make_records(spark, lines)
    replayed = records.unionByName(records.limit(5))
    assert parse_ngrams(replayed).count() + malformed_records(replayed).count() == len(lines)


def test_replayed_deliveries_counted(spark):
    records = make_records(spark, ["a b\t1990\t3", "junk"])
    replayed = records.unionByName(records.where("rec_key = 0")).unionByName(records.where("rec_key = 0"))
    replayed = replayed.withColumn("ingested_at", replayed.rec_key.cast("timestamp"))
    got = {r["rec_key"]: r["deliveries"] for r in dedupe_replayed_records(replayed).collect()}
    assert got == {0: 3, 1: 1}


def test_stopword_lines_keep_spaces_and_case(spark):
    rows = [("c", 1, "the\r"), ("c", 2, " of"), ("c", 3, "The"), ("c", 4, ""), ("c", 5, "the"), ("d", 1, "x")]
    lists = spark.createDataFrame(rows, "corpus string, line_no int, entry string")
    got = sorted((r["corpus"], r["word"]) for r in load_stopwords(lists).collect())
    assert got == [("c", ""), ("c", " of"), ("c", "The"), ("c", "the"), ("d", "x")]


@pytest.mark.parametrize("text,value", [("0.5", 0.5), (".5", 0.5), ("+0.4", 0.4), (" 0.5", 0.5), ("4e-5", 4e-5), ("2", 2.0), ("-0.1", -0.1)])
def test_threshold_arguments_accepted(text, value):
    assert parse_threshold(text, "t") == value


@pytest.mark.parametrize("text", ["abc", "0,5", "NaN", "1e", "--0.2", "", None, "inf", "1e400"])
def test_threshold_arguments_rejected(text):
    with pytest.raises(ArgumentError):
        parse_threshold(text, "t")


def test_request_validation_matches_argument_parser(spark):
    texts = ["0.5", ".5", "+0.4", " 0.5", "4e-5", "abc", "0,5", "NaN", "1e", "--0.2", "", None, "0.5.1", "1e400"]
    rows = [(i, "HEB" if i % 2 else "heb", t, "0.2", "u") for i, t in enumerate(texts)]
    reqs = spark.createDataFrame(rows, "request_id bigint, corpus string, min_pmi string, rel_min_pmi string, requested_by string")
    got = {r["request_id"]: r for r in run_request_validation(reqs).collect()}
    for i, text in enumerate(texts):
        try:
            expected = parse_threshold(text, "t")
        except ArgumentError:
            expected = None
        assert got[i]["min_npmi"] == expected
        assert got[i]["valid"] == (expected is not None)
        assert got[i]["corpus"] == "heb"
        assert got[i]["reason"] == (None if expected is not None else "bad_min_npmi")
