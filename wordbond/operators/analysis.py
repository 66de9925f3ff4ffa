"""Reports over counts, scores and selections: summaries, top-k, trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordbond.functions.columns import order_score, share
from wordbond.operators.prepare import remove_stopwords

DECADE = ["corpus", "decade"]


def decade_summary(clean: DataFrame, shares: DataFrame, selected: DataFrame) -> DataFrame:
    """One row per decade: records, pairs, ``n``, score sum, best score and selected count.

    All inputs are aggregated per decade (partial then final) and joined on the
    small per-decade results.
    """
    records = clean.groupBy(*DECADE).agg(F.count(F.lit(1)).alias("records"))
    sums = shares.groupBy(*DECADE).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.first("n").alias("n"),
        F.first("npmi_sum").alias("npmi_sum"),
        F.max("npmi").alias("max_npmi"),
    )
    chosen = selected.groupBy(*DECADE).agg(F.count(F.lit(1)).alias("selected"))
    return (
        sums.join(records, DECADE, "left")
        .join(chosen, DECADE, "left")
        .select(
            *DECADE,
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.col("pairs").cast("bigint"),
            F.col("n").cast("bigint"),
            "npmi_sum",
            "max_npmi",
            F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"),
        )
    )


def top_collocations_per_decade(scores: DataFrame, k: int = 20, min_count: int = 10) -> DataFrame:
    """The ``k`` best-scored pairs of each decade among pairs seen ``min_count`` times.

    Order: score rounded to 9 decimals descending, then ``c12`` descending, then
    the words. A rank filter over a window lets Spark insert a partial per-task
    group limit before the shuffle, so each task sends at most ``k`` rows per
    decade however large or skewed the decade is.
    """
    ranked = scores.where(F.col("c12") >= F.lit(int(min_count))).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*DECADE).orderBy(
                order_score(F.col("npmi")).desc(), F.col("c12").desc(), F.col("w1"), F.col("w2")
            )
        ),
    )
    return ranked.where(F.col("rank") <= F.lit(int(k))).select(
        *DECADE, F.col("rank").cast("int"), "w1", "w2", "c12", "npmi"
    )


def collocation_trajectories(selected: DataFrame, min_decades: int = 3) -> DataFrame:
    """Pairs selected in at least ``min_decades`` decades, with span and peak score."""
    per_pair = selected.groupBy("corpus", "w1", "w2").agg(
        F.countDistinct("decade").cast("int").alias("decades_selected"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.max("npmi").alias("max_npmi"),
    )
    return per_pair.where(F.col("decades_selected") >= F.lit(int(min_decades)))


def emerging_collocations(selected: DataFrame, scores: DataFrame) -> DataFrame:
    """Pairs selected in decade ``d`` but not in ``d - 10``, where ``d - 10`` has data.

    ``prev_npmi`` is the pair's score in the previous decade, NULL if it had no
    kept count there. All steps are equi-joins on the pair key with the decade
    shifted by ten.
    """
    has_data = scores.select("corpus", (F.col("decade").cast("bigint") + 10).alias("decade")).distinct()
    prev_selected = selected.select("corpus", (F.col("decade").cast("bigint") + 10).alias("decade"), "w1", "w2")
    prev_scores = scores.select(
        "corpus", (F.col("decade").cast("bigint") + 10).alias("decade"), "w1", "w2", F.col("npmi").alias("prev_npmi")
    )
    return (
        selected.join(has_data, DECADE, "left_semi")
        .join(prev_selected, ["corpus", "decade", "w1", "w2"], "left_anti")
        .join(prev_scores, ["corpus", "decade", "w1", "w2"], "left")
        .select("corpus", "decade", "w1", "w2", "npmi", "prev_npmi")
    )


def most_frequent_first_word(left: DataFrame, corpus: str) -> DataFrame:
    """One-row frame (``word``): the first word with the largest ``c1`` over all decades.

    Ties go to the smallest word by code point. Only aggregates are used: the
    per-word totals, their maximum, then the smallest word at that maximum.
    """
    totals = left.where(F.col("corpus") == F.lit(corpus)).groupBy("w1").agg(F.sum("c1").alias("_t"))
    best = totals.agg(F.max("_t").alias("_t"))
    return totals.join(best, "_t").agg(F.min("w1").alias("word"))


def word_collocates(scores: DataFrame, corpus: str, word: DataFrame | str) -> DataFrame:
    """Every partner of ``word`` in ``corpus``: role ``left`` (word first) or ``right``.

    ``word`` is a string or a one-row frame with column ``word``; it is
    lower-cased before matching. A pair of the word with itself gives both rows.
    The word is matched with equi-joins against the one-row frame.
    """
    if isinstance(word, str):
        word = scores.sparkSession.createDataFrame([(word,)], "word string")
    target = F.broadcast(word.select(F.lower("word").alias("_word")))
    scoped = scores.where(F.col("corpus") == F.lit(corpus))
    left = scoped.join(target, scoped["w1"] == target["_word"]).select(
        "corpus", "decade", F.lit("left").alias("role"), F.col("w2").alias("partner"), "c12", "npmi"
    )
    right = scoped.join(target, scoped["w2"] == target["_word"]).select(
        "corpus", "decade", F.lit("right").alias("role"), F.col("w1").alias("partner"), "c12", "npmi"
    )
    return left.unionByName(right)


def stopword_impact(prepared: DataFrame, stopwords: DataFrame, broadcast: bool) -> DataFrame:
    """Share of each decade's records and occurrences that the stop lists remove.

    ``prepared`` are distinct records, lower-cased and bucketed (before the stop
    test). Stopped rows are the complement of the anti join, computed by
    aggregating the whole set and the kept set separately.
    """
    kept = remove_stopwords(prepared, stopwords, broadcast)
    everything = prepared.groupBy(*DECADE).agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("all_occurrences")
    )
    kept_totals = kept.groupBy(*DECADE).agg(
        F.count(F.lit(1)).alias("kept_records"), F.sum("occurrences").alias("kept_occurrences")
    )
    joined = everything.join(kept_totals, DECADE, "left").fillna(0, ["kept_records", "kept_occurrences"])
    stopped_records = F.col("records") - F.col("kept_records")
    stopped_occurrences = F.col("all_occurrences") - F.col("kept_occurrences")
    return joined.select(
        *DECADE,
        F.col("records").cast("bigint"),
        stopped_records.cast("bigint").alias("stopped_records"),
        F.col("all_occurrences").cast("bigint"),
        stopped_occurrences.cast("bigint").alias("stopped_occurrences"),
        share(stopped_occurrences.cast("double"), F.col("all_occurrences").cast("double")).alias("stopped_share"),
    )


def stoplist_audit(stop_lists: DataFrame) -> DataFrame:
    """Stop-list lines that cannot work as intended, with the first issue found.

    Issues: ``blank``, ``whitespace`` (leading or trailing space or tab),
    ``not_lower`` and ``duplicate`` (same text on an earlier line of the corpus).
    The earliest line of each text is found with a per-(corpus, text) aggregate.
    """
    entries = stop_lists.withColumn("_text", F.regexp_replace("entry", r"\r\z", ""))
    first_line = entries.groupBy("corpus", "_text").agg(F.min("line_no").alias("_first"))
    issue = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(F.col("_text").rlike(r"\A[ \t]|[ \t]\z"), F.lit("whitespace"))
        .when(F.col("_text") != F.lower("_text"), F.lit("not_lower"))
        .when(F.col("line_no") > F.col("_first"), F.lit("duplicate"))
    )
    return (
        entries.join(first_line, ["corpus", "_text"])
        .select("corpus", F.col("line_no").cast("int"), "entry", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def corpus_decade_profile(parsed: DataFrame) -> DataFrame:
    """Per corpus and decade: records, occurrences, distinct folded pairs, years, shards.

    ``parsed`` are distinct parsed records with ``decade``. Distinct counts are
    exact: pairs and shards are first reduced per decade, then counted.
    """
    base = parsed.groupBy(*DECADE).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    pairs = (
        parsed.select(*DECADE, F.lower("w1").alias("w1"), F.lower("w2").alias("w2"))
        .distinct()
        .groupBy(*DECADE)
        .agg(F.count(F.lit(1)).alias("distinct_pairs"))
    )
    shards = parsed.select(*DECADE, "src_file").distinct().groupBy(*DECADE).agg(F.count(F.lit(1)).alias("shards"))
    return base.join(pairs, DECADE).join(shards, DECADE).select(
        *DECADE,
        F.col("records").cast("bigint"),
        "occurrences",
        F.col("distinct_pairs").cast("bigint"),
        F.col("min_year").cast("int"),
        F.col("max_year").cast("int"),
        F.col("shards").cast("bigint"),
    )
