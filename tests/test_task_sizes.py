"""How work is dealt to tasks: by what it needs there, not by what its rows take in a shuffle."""

import hashlib
import math

from pyspark.sql import functions as F

from made_tables import make_records
from wordbond.operators import distances, prepare, records, requests, resampling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_told_apart_in_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_RECORDS", 10, raising=False)
    summary = records.parse_reject_summary(make_records(spark, ["a b\t1990\t1", "a"] * 60))
    assert "rec_key" in _plan(summary) and ", 12), REPARTITION_BY_NUM" in _plan(summary)
    assert [(r["reason"], r["rejected"], r["records"]) for r in summary.collect()] == [("missing_word", 60, 120)]


def test_texts_are_dealt_to_tasks_by_their_length(spark, monkeypatch):
    monkeypatch.setattr(distances, "TASK_CHARACTERS", 100, raising=False)
    volumes = spark.createDataFrame([(i, "c", 1990, "a b c d e " * 10) for i in range(13)], "volume_id bigint, corpus string, pub_year int, body string")
    found = distances.pair_distances(volumes, spark.createDataFrame([("c", "zz")], "corpus string, word string"))
    assert ", 13), REPARTITION_BY_NUM" in _plan(found)
    assert {r["volumes"] for r in found.collect()} == {13}


def test_pairs_of_text_are_not_shuffled_before_they_are_prepared(spark):
    texts = spark.createDataFrame([("c", 1990, "a b a b\nc")], "corpus string, year int, body string")
    pairs = prepare.adjacent_pairs(texts, "body", "year", ["corpus"])
    assert "Exchange" not in _plan(pairs)
    assert sorted(tuple(r) for r in pairs.collect()) == [("c", 1990, "a", "b", 1), ("c", 1990, "a", "b", 1), ("c", 1990, "b", "a", 1)]


def test_pairs_stay_in_place_when_requests_select_them(spark):
    shares = spark.range(10).select(F.lit("c").alias("corpus"), F.lit(1990).alias("decade"), F.col("id").cast("string").alias("w1"), F.lit("x").alias("w2"), (F.col("id") / 10).alias("npmi"), F.lit(0.0).alias("rel_npmi"))
    asked = spark.createDataFrame([(1, "c", 0.5, 1.0), (2, "c", 0.8, 1.0)], "request_id bigint, corpus string, min_npmi double, min_rel_npmi double")
    chosen = requests.request_selections(shares, asked)
    assert "hashpartitioning" not in _plan(chosen) and chosen.count() == 7


def test_draws_follow_the_record_id(spark):
    rows = spark.range(200).select(F.concat(F.lit("shard-"), F.col("id") % 3).alias("src_file"), F.col("id").alias("rec_key"))
    drawn = rows.select("*", resampling.draws(20).alias("times"))
    assert "conv(" not in _plan(drawn)

    def times(text):
        u, k, below = int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32, 0, math.exp(-1)
        while below <= u:
            k += 1
            below += math.exp(-1) / math.factorial(k)
        return k

    assert all(r["times"] == [times(f"{i} {r['src_file']} {r['rec_key']}") for i in range(1, 21)] for r in drawn.collect())
