"""The three stored steps, runs that chain and resume them, and request reports."""

import pytest
from made_tables import make_records, make_stopwords
from pyspark.sql import functions as F

from wordbond.functions.arguments import ArgumentError
from wordbond.plans import jobs, pipeline
from wordbond.plans import queries as q
from wordbond.sources.corpus import read_records
from wordbond.sources.stopwords import load_stopwords
from wordbond.sources.store import load_scores


def _tables(spark, folder):
    return read_records(spark, f"{folder}/gram_records.parquet"), load_stopwords(spark.read.parquet(f"{folder}/stop_lists.parquet"))


def _keys(df):
    return sorted((r["corpus"], r["decade"], r["w1"], r["w2"], round(r["npmi"], 12)) for r in df.collect())


def test_three_steps_equal_the_single_plan(spark, small_dir, tmp_path):
    records, stops = _tables(spark, small_dir)
    root = str(tmp_path)
    jobs.count_job(records, stops, f"{root}/counts", ["heb", "eng"], f"{root}/rejects")
    jobs.score_job(spark, f"{root}/counts", f"{root}/scores")
    chosen = jobs.select_job(spark, f"{root}/scores", f"{root}/report", "0.5", "0.2")
    single = pipeline.find_collocations(records, stops, ["heb", "eng"], 0.5, 0.2)
    assert _keys(chosen) == _keys(single)
    assert (tmp_path / "report" / "text" / "heb").is_dir()
    with pytest.raises(Exception):
        jobs.count_job(records, stops, f"{root}/counts", ["heb"])


def test_stored_scores_round_trip_bit_for_bit(spark, small_dir, tmp_path):
    scored = q._scores(spark, small_dir)
    jobs.save_scores(scored, str(tmp_path / "s"))
    back = load_scores(spark, str(tmp_path / "s"))
    assert back.exceptAll(scored).count() == 0 and scored.exceptAll(back).count() == 0
    one = load_scores(spark, str(tmp_path / "s"), corpus="heb", decades=(1990, 1990))
    assert {(r["corpus"], r["decade"]) for r in one.select("corpus", "decade").distinct().collect()} <= {("heb", 1990)}


def test_select_rejects_bad_threshold_before_reading(spark, tmp_path):
    with pytest.raises(ArgumentError):
        jobs.select_job(spark, str(tmp_path / "missing"), str(tmp_path / "r"), "0,5", "0.2")


def test_run_arguments_checked_first(spark, tmp_path):
    with pytest.raises(ArgumentError):
        jobs.chained_extraction(spark, ["x", "0.5"], None, None, str(tmp_path / "run"))
    with pytest.raises(ArgumentError):
        jobs.chained_extraction(spark, ["x", "0.5", "abc"], None, None, str(tmp_path / "run"))


def test_resumed_run_reuses_finished_steps_and_ignores_partial_output(spark, small_dir, tmp_path):
    records, stops = _tables(spark, small_dir)
    run = str(tmp_path / "run")
    jobs.run_step(spark, run, "counts", "heb", lambda out: jobs.count_job(records, stops, f"{out}/table", ["heb"]))
    counts_attempt = jobs.run_step_state(spark, run)["counts"]
    # Partial scoring output of a stopped attempt: only some decades, never committed.
    partial = jobs.score_npmi(jobs.load_counts(spark, f"{counts_attempt}/table")).where(F.col("decade") < 1950)
    partial.write.partitionBy("corpus", "decade").parquet(f"{run}/scores/attempt-stopped/table")
    chosen = jobs.resume_extraction(spark, ["x", "0.5", "0.2"], records, stops, run)
    state = jobs.run_step_state(spark, run)
    assert state["counts"] == counts_attempt
    assert state["scores"] != f"{run}/scores/attempt-stopped"
    assert _keys(chosen) == _keys(pipeline.find_collocations(records, stops, ["heb"], 0.5, 0.2))
    again = jobs.chained_extraction(spark, ["x", "0.5", "0.2"], records, stops, run)
    assert jobs.run_step_state(spark, run) == state
    assert again.count() == chosen.count()


def test_request_reports_one_folder_per_valid_request(spark, tmp_path):
    # Made-up requests and records.
    records = make_records(spark, ["a b\t1990\t5", "c d\t1990\t5", "a d\t1990\t1"], corpus="heb")
    stops = make_stopwords(spark, ["zzz"], corpus="heb")
    root = str(tmp_path)
    jobs.count_job(records, stops, f"{root}/counts", ["heb"])
    jobs.score_job(spark, f"{root}/counts", f"{root}/scores")
    reqs = spark.createDataFrame(
        [(1, "heb", "0.5", "0.2", "u"), (2, "HEB", "0.5", "0.2", "u"), (3, "heb", "abc", "0.2", "u"), (4, "xx", "0.5", "0.2", "u")],
        "request_id bigint, corpus string, min_pmi string, rel_min_pmi string, requested_by string",
    )
    out = jobs.request_reports(spark, reqs, f"{root}/scores", f"{root}/requests")
    by_id = {}
    for r in out.collect():
        by_id.setdefault(r["request_id"], set()).add((r["w1"], r["w2"]))
    assert set(by_id) == {1, 2} and by_id[1] == by_id[2]
    assert sorted(p.name for p in (tmp_path / "requests" / "text").glob("request_id=*")) == ["request_id=1", "request_id=2"]
    invalid = spark.read.parquet(f"{root}/requests/invalid").collect()
    assert sorted((r["request_id"], r["reason"]) for r in invalid) == [(3, "bad_min_npmi"), (4, "bad_corpus")]


def test_counting_reads_the_corpus_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = make_records(spark, [f"a{i % 3} b{i % 5}\t1990\t{i}" for i in range(50)])
    records = records.mapInArrow(counted, records.schema)
    jobs.count_job(records, make_stopwords(spark, ["stop"]), str(tmp_path / "counts"), ["c"])
    assert read.value == 50
