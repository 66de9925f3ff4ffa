"""Stop-word lists.

A list is a text file with one entry per line. Matching is exact: only a single
trailing carriage return (part of a CRLF line ending) is removed, with no other
trimming and no case folding. Corpus words are lower-cased before the test, so
an entry with capitals or stray spaces can never match; a blank line gives the
empty word, which does match empty corpus words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many entries a list is joined without a broadcast.
BROADCAST_LIMIT = 1_000_000


class MissingStopList(FileNotFoundError):
    """A corpus has no stop-word list; filtering without one would be silently wrong."""


def strip_line_ending(entry: F.Column) -> F.Column:
    return F.regexp_replace(entry, r"\r\z", "")


def load_stopwords(stop_lists: DataFrame) -> DataFrame:
    """``corpus, word`` rows from stop-list lines (``corpus, line_no, entry``)."""
    return stop_lists.select("corpus", strip_line_ending(F.col("entry")).alias("word")).distinct()


def read_stopword_file(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """Load one corpus's list from a UTF-8 text file; a missing file is an error."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.lit(corpus).alias("corpus"), strip_line_ending(F.col("value")).alias("word")).distinct()


def checked_stopwords(stopwords: DataFrame, corpora: list[str]) -> tuple[DataFrame, bool]:
    """Check that every corpus in ``corpora`` has a list, and size the lists.

    Returns the lists restricted to ``corpora`` and whether they are small enough
    to broadcast. Raises :class:`MissingStopList` for a corpus without entries.
    Only a per-corpus count (one row per corpus) reaches the driver.
    """
    wanted = stopwords.where(F.col("corpus").isin(list(corpora)))
    sizes = {row["corpus"]: row["entries"] for row in wanted.groupBy("corpus").agg(F.count(F.lit(1)).alias("entries")).collect()}
    missing = [c for c in corpora if not sizes.get(c)]
    if missing:
        raise MissingStopList(f"no stop-word list for corpus {', '.join(missing)}")
    return wanted, sum(sizes.values()) <= BROADCAST_LIMIT
