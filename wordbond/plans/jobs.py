"""The three stored steps (count, score, select) and the runs that chain them.

Each step reads the previous step's stored table, so a threshold change reruns
only selection and a scoring change never rescans the corpus. A run folder holds
one sub-folder per step; a step writes into a fresh attempt folder and, only
after the write succeeded, records a commit marker naming that attempt. A
restarted run reuses committed steps as they are and redoes the others in a new
attempt folder; output of an interrupted attempt is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions.arguments import ArgumentError, parse_threshold
from wordbond.operators.records import malformed_records
from wordbond.operators.requests import request_selections, run_request_validation
from wordbond.operators.scores import decade_npmi_sum, relative_npmi, score_npmi
from wordbond.operators.selection import COLLOCATION_COLUMNS, PUBLISHED_MIN_NPMI, PUBLISHED_MIN_REL_NPMI, filter_collocations, report_line, report_order
from wordbond.plans.pipeline import clean_records, corpora_of, counts_from_clean
from wordbond.sources.corpus import lines_as_records, read_records, scan_sequencefile, scan_text
from wordbond.sources.stopwords import read_stopword_file
from wordbond.sources.store import load_counts, load_scores, save_counts, save_scores, write_report

STEPS = ("counts", "scores", "report")


def read_corpus(spark: SparkSession, path: str, input_format: str = "parquet", corpus: str | None = None) -> DataFrame:
    """Corpus records from ``path``: a Parquet record table, SequenceFiles or text.

    SequenceFile and text shards carry no record ids, so each line gets one.
    """
    if input_format == "parquet":
        return read_records(spark, path)
    if corpus is None:
        raise ArgumentError("corpus is required for sequencefile and text input")
    lines = scan_sequencefile(spark, path) if input_format == "sequencefile" else scan_text(spark, path)
    return lines_as_records(lines, corpus, path)


def _read_selected(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    """Stored selected rows; the declared schema also holds where nothing was selected."""
    schema = f"{more}corpus string, decade int, w1 string, w2 string, npmi double"
    return spark.read.schema(schema).parquet(path).select(*[c.split()[0] for c in schema.split(", ")])


def count_job(
    records: DataFrame,
    stopwords: DataFrame,
    counts_path: str,
    corpora: Sequence[str] | None = ("heb",),
    rejects_path: str | None = None,
) -> None:
    """Count step: records and stop lists to the stored counts table.

    Writes ``corpus, decade, w1, w2, c12, c1, c2, n`` partitioned by corpus and
    decade; malformed records go to ``rejects_path`` when given. Refuses to
    overwrite an existing folder.
    """
    corpora = corpora_of(records) if corpora is None else list(corpora)
    # The pairs are stored, so one reading of the corpus feeds them and all totals. The counts are written right away.
    counts = counts_from_clean(clean_records(records, stopwords, corpora), materialize=False)
    save_counts(counts, counts_path)
    if rejects_path is not None:
        rejects = malformed_records(records.where(F.col("corpus").isin(corpora)))
        rejects.write.mode("errorifexists").partitionBy("corpus").parquet(rejects_path)


def count_files(
    spark: SparkSession,
    corpora: Mapping[str, tuple[str, str]],
    counts_path: str,
    input_format: str = "sequencefile",
) -> None:
    """Count step from paths alone.

    ``corpora`` names each corpus's shards and its stop-word file. ``input_format`` is
    that of the shards, as in :func:`read_corpus`. Every stored line counts. A missing
    path is an error.
    """
    records = [read_corpus(spark, shards, input_format, corpus) for corpus, (shards, _) in corpora.items()]
    lists = [read_stopword_file(spark, stops, corpus) for corpus, (_, stops) in corpora.items()]
    count_job(reduce(DataFrame.union, records), reduce(DataFrame.union, lists), counts_path, list(corpora))


def score_job(spark: SparkSession, counts_path: str, scores_path: str) -> None:
    """Scoring step: stored counts to stored unrounded scores of every pair."""
    save_scores(score_npmi(load_counts(spark, counts_path)), scores_path)


def select_job(
    spark: SparkSession,
    scores_path: str,
    report_path: str,
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
    corpora: Sequence[str] | None = None,
) -> DataFrame:
    """Selection step: stored scores and two thresholds to the report.

    Thresholds are validated before any data is read. Writes the selected rows
    as Parquet under ``report_path/selected`` and one text report per corpus
    under ``report_path/text/<corpus>``; returns the selected rows.
    """
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    scores = load_scores(spark, scores_path)
    sums = decade_npmi_sum(scores)
    if corpora is None:
        # One row per corpus and decade reaches the driver.
        corpora = sorted({r["corpus"] for r in sums.select("corpus").distinct().collect()})
    selected = filter_collocations(relative_npmi(scores, sums), low, rel)
    selected_path = f"{report_path}/selected"
    selected.write.mode("errorifexists").partitionBy("corpus").parquet(selected_path)
    stored = _read_selected(spark, selected_path)
    for corpus in corpora:
        write_report(stored.where(F.col("corpus") == corpus), f"{report_path}/text/{corpus}")
    return stored


def select_for_decades(
    spark: SparkSession,
    scores_path: str,
    from_decade: int,
    to_decade: int,
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
) -> DataFrame:
    """Selection from stored scores for decades ``from_decade..to_decade`` only.

    The decade filter prunes partitions, so only those decades are read; each
    decade's relative score still uses that decade's full sum.
    """
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    scores = load_scores(spark, scores_path, decades=(from_decade, to_decade))
    return filter_collocations(relative_npmi(scores), low, rel)


# ----------------------------------------------------------------------------
# Runs: the three steps chained through a run folder, restartable.


def _committed_attempt(spark: SparkSession, step_dir: str, made_from: str | None = None) -> str | None:
    """A committed attempt of a step, made from these inputs if they are given."""
    try:
        rows = spark.read.schema("attempt string, made_from string").json(f"{step_dir}/commit-*").collect()
    except AnalysisException:
        return None
    attempts = sorted(r["attempt"] for r in rows if r["attempt"] and made_from in (None, r["made_from"]))
    return attempts[0] if attempts else None


def _commit(spark: SparkSession, step_dir: str, attempt: str, made_from: str) -> None:
    marker = spark.createDataFrame([(attempt, made_from)], "attempt string, made_from string").coalesce(1)
    marker.write.mode("errorifexists").json(f"{step_dir}/commit-{uuid.uuid4().hex}")


def run_step(spark: SparkSession, run_dir: str, step: str, made_from: str, work) -> str:
    """The step's committed attempt for these inputs, or a new one that ``work`` fills."""
    step_dir = f"{run_dir}/{step}"
    done = _committed_attempt(spark, step_dir, made_from)
    if done is not None:
        return done
    attempt = f"{step_dir}/attempt-{uuid.uuid4().hex}"
    work(attempt)
    _commit(spark, step_dir, attempt, made_from)
    return attempt


def parse_run_arguments(args: Sequence[object]) -> tuple[float, float]:
    """Validate ``[ignored, min_npmi, min_rel_npmi]`` before any data is read."""
    if len(args) != 3:
        raise ArgumentError(f"expected 3 arguments (ignored, min_npmi, min_rel_npmi), got {len(args)}")
    return parse_threshold(args[1], "min_npmi"), parse_threshold(args[2], "min_rel_npmi")


def chained_extraction(
    spark: SparkSession,
    args: Sequence[object],
    records: DataFrame,
    stopwords: DataFrame,
    run_dir: str,
    corpora: Sequence[str] = ("heb",),
) -> DataFrame:
    """Run counting, scoring and selection in order under ``run_dir``.

    ``args`` are the command-line arguments: an ignored first one, then
    ``min_npmi`` and ``min_rel_npmi`` as text. Steps already committed in
    ``run_dir`` from the same corpora and thresholds are reused, so calling this
    again on a stopped run resumes it.
    A failing step raises and later steps do not run. Returns the selection.
    """
    low, rel = parse_run_arguments(args)
    counts = run_step(
        spark,
        run_dir,
        "counts",
        ",".join(corpora),
        lambda out: count_job(records, stopwords, f"{out}/table", corpora, rejects_path=f"{out}/rejects"),
    )
    scores = run_step(spark, run_dir, "scores", counts, lambda out: score_job(spark, f"{counts}/table", f"{out}/table"))
    report = run_step(
        spark,
        run_dir,
        "report",
        f"{scores} {low!r} {rel!r}",
        lambda out: select_job(spark, f"{scores}/table", out, low, rel, list(corpora)),
    )
    return _read_selected(spark, f"{report}/selected")


def resume_extraction(
    spark: SparkSession,
    args: Sequence[object],
    records: DataFrame,
    stopwords: DataFrame,
    run_dir: str,
    corpora: Sequence[str] = ("heb",),
) -> DataFrame:
    """Finish a stopped run in ``run_dir``: committed steps are reused, the rest redone."""
    return chained_extraction(spark, args, records, stopwords, run_dir, corpora)


def run_step_state(spark: SparkSession, run_dir: str) -> dict[str, str | None]:
    """The committed attempt folder of each step of a run (``None`` if unfinished)."""
    return {step: _committed_attempt(spark, f"{run_dir}/{step}") for step in STEPS}


def request_reports(spark: SparkSession, requests: DataFrame, scores_path: str, out_dir: str) -> DataFrame:
    """Answer every valid run request from the same stored scores, in one pass.

    Invalid requests are written with their reason to ``out_dir/invalid`` and
    produce nothing else. The selected rows of all valid requests are computed
    from pairs sorted once, and written partitioned by request, as Parquet under ``out_dir/selected``
    and as one text report per request under ``out_dir/text/request_id=<id>``.
    Returns ``request_id, corpus, decade, w1, w2, npmi``.
    """
    checked = run_request_validation(requests)
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out_dir}/invalid")
    valid = checked.where(F.col("valid")).select("request_id", "corpus", "min_npmi", "min_rel_npmi")
    # The pairs are dealt in report order once, before they are multiplied by the requests.
    shares = relative_npmi(load_scores(spark, scores_path)).repartitionByRange(*report_order())
    selected = request_selections(shares, valid).select("request_id", *COLLOCATION_COLUMNS)
    selected.write.mode("errorifexists").partitionBy("request_id").parquet(f"{out_dir}/selected")
    stored = _read_selected(spark, f"{out_dir}/selected", "request_id bigint, ")
    (
        selected.sortWithinPartitions("request_id", *report_order())
        .select("request_id", report_line().alias("value"))
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .text(f"{out_dir}/text")
    )
    # People type the requests, so those that select nothing are few; each gets an empty report.
    for row in valid.join(stored.select("request_id").distinct(), "request_id", "left_anti").select("request_id").distinct().collect():
        spark.createDataFrame([], "value string").write.mode("errorifexists").text(f"{out_dir}/text/request_id={row['request_id']}")
    return stored
