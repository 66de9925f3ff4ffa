"""Physical plan checks: built-ins only, pruned scans, no single-task windows."""

from wordbond.operators import counts, scores, selection
from wordbond.plans import pipeline
from wordbond.plans import queries as q
from wordbond.sources.corpus import read_records
from wordbond.sources.stopwords import load_stopwords


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stages(spark, folder):
    records = read_records(spark, f"{folder}/gram_records.parquet")
    stops = load_stopwords(spark.read.parquet(f"{folder}/stop_lists.parquet"))
    pairs = counts.pair_counts(pipeline.clean_records(records, stops, ["heb"]))
    chosen = selection.filter_collocations(scores.relative_npmi(scores.score_npmi(counts.with_marginals(pairs))))
    return pairs, chosen


def test_counting_plan_prunes_and_pushes_down(spark, small_dir):
    pairs, _ = _stages(spark, small_dir)
    pairs.collect()
    text = _plan(pairs)
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,heb)]" in text
    assert "ReadSchema: struct<src_file:string,rec_key:bigint,corpus:string,line:string>" in text
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_whole_query_plan_stays_in_the_jvm_without_global_windows(spark, small_dir):
    _, chosen = _stages(spark, small_dir)
    chosen.collect()
    text = _plan(chosen)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "Window" not in text


def test_flagship_reads_checkpointed_counts(spark, small_dir):
    df = q.find_collocations(spark, small_dir)
    df.collect()
    text = _plan(df)
    assert "FileScan" not in text
    assert "Window" not in text


def test_stored_scores_read_only_requested_decades(spark, small_dir):
    df = q.select_for_decades(spark, small_dir)
    df.collect()
    text = _plan(df)
    assert "PartitionFilters" in text and "1900" in text and "1950" in text
