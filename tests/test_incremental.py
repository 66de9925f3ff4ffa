"""Landing, merging and rescoring new records, in batch and as a stream."""

import time

import pytest
from pyspark.sql import functions as F

from wordbond.operators import counts, scores
from wordbond.operators.records import malformed_records, parse_ngrams
from wordbond.plans import incremental, pipeline
from wordbond.sources.corpus import read_records
from wordbond.sources.stopwords import load_stopwords
from wordbond.streaming import collocations as streaming

CUT = "2026-03-12 00:00:00"


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    records = read_records(spark, f"{small_dir}/gram_records.parquet")
    stops = load_stopwords(spark.read.parquet(f"{small_dir}/stop_lists.parquet"))
    return records, stops


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _full_counts(records, stops):
    return counts.with_marginals(counts.pair_counts(pipeline.clean_records(records, stops, ["heb", "eng"])))


def test_merge_equals_recount_and_is_idempotent(spark, tables, tmp_path):
    records, stops = tables
    state = str(tmp_path / "state")
    early = records.where(F.col("ingested_at") < F.lit(CUT).cast("timestamp"))
    late = records.where(F.col("ingested_at") >= F.lit(CUT).cast("timestamp"))
    incremental.merge_new_records(early, stops, state)
    touched = incremental.merge_new_records(late, stops, state)
    assert touched.count() > 0
    cols = ["corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n"]
    want = _rows(_full_counts(records, stops), cols)
    assert _rows(incremental.current_counts(spark, state), cols) == want
    assert incremental.merge_new_records(late, stops, state).count() == 0
    assert _rows(incremental.current_counts(spark, state), cols) == want


def test_rescore_replaces_only_touched_decades(spark, tables, tmp_path):
    records, stops = tables
    state, scored = str(tmp_path / "state"), str(tmp_path / "scores")
    early = records.where(F.col("ingested_at") < F.lit(CUT).cast("timestamp"))
    first = incremental.merge_new_records(early, stops, state)
    incremental.rescore_touched_decades(spark, state, scored, first)
    late = records.where(F.col("ingested_at") >= F.lit(CUT).cast("timestamp"))
    touched = incremental.merge_new_records(late, stops, state)
    before = {p.name for p in (tmp_path / "scores" / "scores").iterdir()}
    result = incremental.rescore_touched_decades(spark, state, scored, touched)
    after = {p.name for p in (tmp_path / "scores" / "scores").iterdir()}
    assert before < after
    want = scores.score_npmi(_full_counts(records, stops))
    cols = ["corpus", "decade", "w1", "w2", "c12", "n"]
    assert _rows(result, cols) == _rows(want, cols)


def test_ingest_is_exactly_once(spark, tables, tmp_path):
    records, _ = tables
    root = str(tmp_path / "landing")
    first = incremental.ingest_corpus(records.where("rec_key % 2 = 0"), root).count()
    total = incremental.ingest_corpus(records, root).count()
    again = incremental.ingest_corpus(records, root).count()
    assert first < total == again == parse_ngrams(records).count()
    assert incremental.landed_rejects(spark, root).count() == malformed_records(records).count()


def _landing(records, path, slices=4):
    bounds = records.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    step = (bounds["hi"] - bounds["lo"]) / slices
    for i in range(slices):
        part = records.where(F.col("ingested_at") >= F.lit(bounds["lo"] + step * i))
        if i < slices - 1:
            part = part.where(F.col("ingested_at") < F.lit(bounds["lo"] + step * (i + 1)))
        part.coalesce(1).write.parquet(f"{path}/slice={i}")


def test_stream_survives_restart_and_counts_each_record_once(spark, tables, tmp_path):
    records, stops = tables
    landing = str(tmp_path / "landing")
    # Every record delivered twice across the stream.
    _landing(records.unionByName(records), landing)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    source = streaming.record_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    first = streaming.start_stream(source, stops, state, ckpt, score=True, available_now=False, processing_time="1 second")
    # Stop the stream after its first batches, then restart it on the same checkpoint.
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress.get("batchId", 0) < 1):
        time.sleep(0.5)
    first.stop()
    again = streaming.start_stream(streaming.record_stream(spark, f"{landing}/*", 1), stops, state, ckpt, score=True)
    streaming.run_until_caught_up(again, 300)
    cols = ["corpus", "decade", "w1", "w2", "c12"]
    want = counts.pair_counts(pipeline.clean_records(records, stops, ["heb", "eng"]))
    assert _rows(streaming.streamed_pair_counts(spark, state), cols) == _rows(want, cols)
    chosen = pipeline.find_collocations(records, stops, ["heb", "eng"])
    key = ["corpus", "decade", "w1", "w2"]
    assert _rows(streaming.streamed_collocations(spark, state), key) == _rows(chosen, key)
