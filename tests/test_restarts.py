"""Stopped updates, reused run folders, empty selections, other corpora and hot words."""

import pytest
from made_tables import make_records, make_stopwords
from pyspark.sql import functions as F

from wordbond.operators import analysis, counts, judgements, prepare, records
from wordbond.plans import incremental, jobs
from wordbond.sources import generations

LINES = ["a b\t1990\t5", "a c\t1991\t2", "d b\t1992\t1", "e f\t2001\t4", "the x\t1990\t9"]


@pytest.fixture
def tables(spark):
    return make_records(spark, LINES, corpus="third"), make_stopwords(spark, ["the"], corpus="third")


def test_a_merge_stopped_after_its_first_table_is_taken_up_again(spark, tables, tmp_path, monkeypatch):
    rows, stops = tables
    state, write = str(tmp_path / "state"), generations.write_generation

    def stopped(root, touched, by_decade, growing=None):
        write(root, touched, {"pair_sums": by_decade["pair_sums"]})
        newest = max((tmp_path / "state" / "commits").iterdir(), key=lambda p: p.stat().st_mtime)
        newest.rename(tmp_path / "marker-never-written")
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(generations, "write_generation", stopped)
    with pytest.raises(RuntimeError):
        incremental.merge_new_records(rows, stops, state)
    monkeypatch.undo()
    assert generations.committed_generations(spark, state) == []
    incremental.merge_new_records(rows, stops, state)
    got = {(r["w1"], r["w2"]): r["c12"] for r in incremental.current_counts(spark, state).collect()}
    assert got == {("a", "b"): 5, ("a", "c"): 2, ("d", "b"): 1, ("e", "f"): 4}


def test_pair_sums_are_stored_once_and_scores_need_no_shuffle(spark, tables, tmp_path, monkeypatch):
    touched = incremental.merge_new_records(*tables, str(tmp_path / "state"))
    assert not (tmp_path / "state" / "staged").exists()
    hints, frame = [], type(touched)
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *keys: hints.append(name) or hint(self, name, *keys))
    scored = incremental.rescore_touched_decades(spark, str(tmp_path / "state"), str(tmp_path / "scores"), touched)
    assert scored.count() == 4 and hints == []


def test_a_reused_run_folder_follows_its_thresholds(spark, tables, tmp_path):
    rows, stops = tables
    run = lambda low, rel: jobs.chained_extraction(spark, ["x", low, rel], rows, stops, str(tmp_path / "run"), ["third"])
    assert run("2", "2").count() == 0
    assert run("-1", "2").count() == 4
    assert run("2", "2").count() == 0


def test_every_request_gets_a_report_even_if_empty(spark, tables, tmp_path):
    rows, stops = tables
    jobs.count_job(make_records(spark, LINES, corpus="heb"), make_stopwords(spark, ["the"], corpus="heb"), str(tmp_path / "counts"), None)
    jobs.score_job(spark, str(tmp_path / "counts"), str(tmp_path / "scores"))
    requests = spark.createDataFrame([(1, "heb", "-1", "2"), (2, "heb", "2", "2")], "request_id bigint, corpus string, min_pmi string, rel_min_pmi string")
    got = jobs.request_reports(spark, requests, str(tmp_path / "scores"), str(tmp_path / "out"))
    assert dict(got.dtypes)["request_id"] == "bigint" and {r["request_id"] for r in got.collect()} == {1}
    assert {p.name for p in (tmp_path / "out" / "text").iterdir() if p.is_dir()} == {"request_id=1", "request_id=2"}


def test_years_at_the_end_of_their_range_do_not_overflow(spark):
    scored = spark.createDataFrame([("c", 2147483640, "a", "b", 0.9)], "corpus string, decade int, w1 string, w2 string, npmi double")
    assert analysis.emerging_collocations(scored, scored).count() == 0


def test_judged_words_lose_any_surrounding_white_space(spark):
    judged = spark.createDataFrame([("c", 1990, "A\t", "\n b", True)], "corpus string, decade int, w1 string, w2 string, is_collocation boolean")
    assert [(r["w1"], r["w2"]) for r in judgements.consensus_labels(judged).collect()] == [("a", "b")]


def test_decade_stands_before_the_words(spark, tables):
    columns = prepare.bucket_decade(records.parse_ngrams(tables[0])).columns
    assert columns == ["src_file", "rec_key", "corpus", "decade", "w1", "w2", "occurrences"]


def test_the_join_of_a_hot_word_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        word = F.when(F.col("id") % 4 > 0, "hot").otherwise(F.concat(F.lit("w"), F.col("id")))
        pairs = spark.range(60_000, numPartitions=6).select(F.lit("c").alias("corpus"), F.lit(1990).alias("decade"), word.alias("w1"), F.concat(F.lit("v"), F.col("id")).alias("w2"), F.lit(1).cast("bigint").alias("c12"))
        joined = counts.attach_left_count(pairs)
        assert joined.agg(F.max("c1")).first()[0] == 45_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
