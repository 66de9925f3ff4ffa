"""Raw corpus records: de-duplication and parsing into typed 2-gram rows.

A corpus record is one line ``w1 w2<TAB>year<TAB>match_count[<TAB>...]``. Records
are identified by ``(src_file, rec_key)``; a record delivered twice appears as two
identical rows and must count once.

Parsing follows the rules of the original line format:

* the line is split at tabs; empty fields at the end carry no meaning;
* trailing spaces are removed from the first field, which is then split at single
  spaces; the first two pieces are the words (either may be empty) and further
  pieces are ignored;
* the year must be a plain decimal integer that fits 32 bits, the count one that
  fits 64 bits; fields after the count are ignored.

A record that fails gets the first reason that applies: ``missing_word``,
``bad_year`` or ``bad_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.columns import rstrip_spaces, strict_int, strict_long

RECORD_ID = ["src_file", "rec_key"]
NGRAM_COLUMNS = ["src_file", "rec_key", "corpus", "w1", "w2", "year", "occurrences"]


def _with_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_words``, ``_year``, ``_count`` and ``_reason``.

    Each field is computed once per record. The line is split in one
    projection and the pieces are parsed in the next; the generator at the end
    keeps the optimizer from substituting the parse expressions into later
    filters, which would repeat the string work once per condition.
    """
    split = records.select(*keep, F.split(F.col("line"), "\t").alias("_fields"))
    fields = F.col("_fields")
    parsed = split.select(
        *keep,
        F.split(rstrip_spaces(F.coalesce(F.get(fields, 0), F.lit(""))), " ").alias("_words"),
        F.get(fields, 1).alias("_year_text"),
        F.get(fields, 2).alias("_count_text"),
    ).select(
        *keep,
        "_words",
        strict_int(F.col("_year_text")).alias("_year"),
        strict_long(F.col("_count_text")).alias("_count"),
    )
    row = F.struct("_words", "_year", "_count", _reason().alias("_reason"))
    return parsed.select(*keep, F.inline(F.array(row)))


def _reason() -> F.Column:
    return (
        F.when(F.size("_words") < 2, F.lit("missing_word"))
        .when(F.col("_year").isNull(), F.lit("bad_year"))
        .when(F.col("_count").isNull(), F.lit("bad_count"))
    )


#: Records that one task tells apart at most, about, where their number is known.
TASK_RECORDS = 500_000


def distinct_records(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per record id; replayed deliveries are identical rows.

    Replays are rare, so combining them before the shuffle would cost a hash
    table per task and save almost nothing. Rows are instead hash-partitioned
    on the record id (even however skewed the words are) and identical rows
    are dropped after the shuffle, where the work is spread over all tasks and
    the following pair aggregation runs in the same stage. Short rows shrink a lot
    in a shuffle, so their size there says little of the memory they need; ``tasks``
    sets how many tasks share the work.
    """
    return (records.repartition(tasks, *RECORD_ID) if tasks else records.repartition(*RECORD_ID)).distinct()


def parse_ngrams(records: DataFrame, deduplicate: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed 2-gram rows of every record that parses.

    Output: ``src_file, rec_key, corpus, w1, w2, year INT, occurrences BIGINT`` and the columns named in ``keep``.
    Words keep their case and every character; zero and negative counts are kept.
    Parsing is a narrow per-row projection, so it runs before the de-duplication
    shuffle and only the typed columns are shuffled.
    """
    parsed = (
        _with_fields(records, ["src_file", "rec_key", "corpus", *keep])
        .where(F.col("_reason").isNull())
        .select(
            "src_file",
            "rec_key",
            "corpus",
            F.get("_words", 0).alias("w1"),
            F.get("_words", 1).alias("w2"),
            F.col("_year").alias("year"),
            F.col("_count").alias("occurrences"),
            *keep,
        )
    )
    return distinct_records(parsed) if deduplicate else parsed


def malformed_records(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Records that do not parse, with their raw line and the first failing reason.

    Output: ``src_file, rec_key, corpus, line, reason``. Together with
    :func:`parse_ngrams` it holds every distinct record exactly once.
    """
    rejected = (
        _with_fields(records, ["src_file", "rec_key", "corpus", "line"])
        .where(F.col("_reason").isNotNull())
        .select("src_file", "rec_key", "corpus", "line", F.col("_reason").alias("reason"))
    )
    return distinct_records(rejected) if deduplicate else rejected


def dedupe_replayed_records(records: DataFrame) -> DataFrame:
    """One row per record id with ``deliveries`` = how many rows carried it.

    Nothing is parsed; damaged lines are kept. Copies of a record are identical
    rows, so grouping by every column groups by the record id; the count is a
    partial-then-final hash aggregate, so heavily replayed records are combined
    before the shuffle.
    """
    return records.groupBy(*RECORD_ID, "corpus", "line", "ingested_at").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def parse_reject_summary(records: DataFrame) -> DataFrame:
    """Rejected-record counts per shard file and reason, with the file's record count.

    Only files with at least one reject appear. ``records`` counts distinct
    records of the file, parsed or not.
    """
    tagged = _with_fields(records, ["src_file", "rec_key", "corpus"]).select(
        "src_file", "rec_key", "corpus", F.col("_reason").alias("reason")
    )
    distinct = distinct_records(tagged, max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // TASK_RECORDS)))
    per_file = distinct.groupBy("corpus", "src_file").agg(F.count(F.lit(1)).alias("records"))
    rejects = (
        distinct.where(F.col("reason").isNotNull())
        .groupBy("corpus", "src_file", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    return rejects.join(per_file, ["corpus", "src_file"]).select(
        "corpus", "src_file", "reason", "rejected", "records"
    )
