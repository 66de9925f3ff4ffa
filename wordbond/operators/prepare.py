"""Per-record preparation: case folding, decades, sampling, stop words, text tokenizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.columns import TOKEN_PATTERN, decade_of, sample_keep


def fold_case(ngrams: DataFrame) -> DataFrame:
    """Lower-case both words (Unicode default mapping); nothing else changes."""
    return ngrams.withColumns({"w1": F.lower("w1"), "w2": F.lower("w2")})


def bucket_decade(ngrams: DataFrame) -> DataFrame:
    """Replace ``year`` by ``decade`` (truncating remainder: -15 -> -10)."""
    names = [c for c in ngrams.columns if c != "year"]
    names.insert(names.index("w1"), "decade")
    return ngrams.withColumn("decade", decade_of(F.col("year"))).select(*names)


def sample_corpus(ngrams: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Keep a repeatable ``fraction`` of records, whole; counts are not rescaled.

    The decision is a hash of the seed, the words as parsed and the year, so
    records with equal words and year stay or go together, and a larger fraction
    keeps a superset.
    """
    return ngrams.where(sample_keep(seed, fraction, F.col("w1"), F.col("w2"), F.col("year")))


def remove_stopwords(ngrams: DataFrame, stopwords: DataFrame, broadcast: bool = True) -> DataFrame:
    """Drop rows where either word is a stop word of the row's corpus.

    ``stopwords`` has columns ``corpus, word``. Words must already be lower-cased;
    matching is exact, by code point. The list is joined twice as an equi anti
    join (an OR condition would force a nested-loop join). ``broadcast`` should
    only be set for a list whose size was checked, see
    :func:`wordbond.sources.stopwords.checked_stopwords`.
    """
    words = stopwords.select("corpus", "word").distinct()
    if broadcast:
        words = F.broadcast(words)
    left = words.withColumnRenamed("word", "w1")
    right = words.withColumnRenamed("word", "w2")
    return ngrams.join(left, ["corpus", "w1"], "left_anti").join(right, ["corpus", "w2"], "left_anti").select(
        *ngrams.columns
    )


def adjacent_pairs(texts: DataFrame, text_col: str, year_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Every adjacent token pair in raw text, with its year.

    Each text is split at line feeds; within a line tokens are maximal runs of
    characters other than space, tab and carriage return, and each pair of
    consecutive tokens is one occurrence. Pairs never cross a line break. Rows
    with a NULL text or year give nothing.

    Output: ``*group_cols, year, w1, w2, occurrences``, one row for each occurrence.
    """
    group_cols = list(group_cols or [])
    lines = texts.where(F.col(text_col).isNotNull() & F.col(year_col).isNotNull()).select(
        *group_cols,
        F.col(year_col).cast("int").alias("year"),
        F.explode(F.split(F.col(text_col), "\n")).alias("_line"),
    )
    tokens = lines.select(*group_cols, "year", F.regexp_extract_all("_line", F.lit(TOKEN_PATTERN), 0).alias("_t"))
    return tokens.where(F.size("_t") >= 2).select(
        *group_cols,
        "year",
        F.inline(
            F.arrays_zip(
                F.slice("_t", 1, F.size("_t") - 1).alias("w1"),
                F.slice("_t", 2, F.size("_t") - 1).alias("w2"),
            )
        ),
        F.lit(1).cast("bigint").alias("occurrences"),
    )


def tokenize_bigrams(texts: DataFrame, text_col: str, year_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Count the :func:`adjacent_pairs` of raw text per year.

    Output: ``*group_cols, year, w1, w2, occurrences``. The count is a partial
    aggregate per task before the shuffle, so frequent pairs are combined early.
    """
    pairs = adjacent_pairs(texts, text_col, year_col, group_cols)
    return pairs.groupBy(*(group_cols or []), "year", "w1", "w2").agg(F.count(F.lit(1)).alias("occurrences"))
