"""What collocations tell beyond single pairs: longer phrases, and how a word's company changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordbond.functions.columns import TOKEN_PATTERN, decade_of

#: Pairs scored no higher than this keep no company; perfect independence gives 0 up to rounding.
LEAST_WEIGHT = 1e-9


def word_usage_change(scores: DataFrame) -> DataFrame:
    """How alike each word's partners are to those it had ten years before.

    A word's profile holds its right and left partners with a positive score, weighted by
    it. ``similarity`` is the cosine of the profiles of a decade and the one before. Pairs
    are matched between decades by both words, so a frequent word is never a join key of its own.
    """
    pairs = scores.where(F.col("npmi") > LEAST_WEIGHT).select("corpus", F.col("decade").cast("bigint").alias("decade"), "w1", "w2", "npmi")
    # A pair speaks for both of its words.
    both_words = lambda rows: rows.withColumn("word", F.explode(F.array("w1", "w2")))
    word = ["corpus", "decade", "word"]
    profiles = both_words(pairs).groupBy(*word).agg(F.count(F.lit(1)).alias("partners"), F.sqrt(F.sum(F.col("npmi") * F.col("npmi"))).alias("length"))
    earlier = lambda rows, **names: rows.withColumn("decade", F.col("decade") + 10).withColumnsRenamed(names)
    kept = pairs.join(earlier(pairs, npmi="prev_npmi"), ["corpus", "decade", "w1", "w2"])
    shared = both_words(kept).groupBy(*word).agg(F.count(F.lit(1)).alias("shared_partners"), F.sum(F.col("npmi") * F.col("prev_npmi")).alias("product"))
    return (
        profiles.join(earlier(profiles, partners="prev_partners", length="prev_length"), word)
        .join(shared, word, "left")
        .select(
            "corpus",
            F.col("decade").cast("int").alias("decade"),
            "word",
            "partners",
            "prev_partners",
            F.coalesce("shared_partners", F.lit(0)).cast("bigint").alias("shared_partners"),
            F.coalesce(F.col("product") / (F.col("length") * F.col("prev_length")), F.lit(0.0)).alias("similarity"),
        )
    )


def multiword_phrases(volumes: DataFrame, selected: DataFrame) -> DataFrame:
    """Runs of tokens in which every neighbouring pair is a collocation of its corpus and decade.

    ``volumes`` has ``volume_id, corpus, pub_year, body``, each volume once; ``selected``
    has the collocations. Runs are as long as possible and stay within a line. Lines are
    the largest groups that one task has to hold.
    """
    lines = volumes.where("body is not null and pub_year is not null").select(
        "volume_id", "corpus", decade_of(F.col("pub_year").cast("int")).alias("decade"), F.posexplode(F.split("body", "\n", -1)).alias("line", "text")
    )
    tokens = lines.withColumn("t", F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)).drop("text").where(F.size("t") >= 2)
    neighbours = tokens.select(
        "volume_id", "corpus", "decade", "line", F.posexplode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("w1"), F.slice("t", 2, F.size("t") - 1).alias("w2"))).alias("at", "pair")
    ).select("volume_id", "corpus", "decade", "line", "at", "pair.*")
    linked = neighbours.join(selected.select("corpus", "decade", "w1", "w2"), ["corpus", "decade", "w1", "w2"], "left_semi")
    # Positions that follow each other keep their distance to the row number.
    line = ["volume_id", "corpus", "decade", "line"]
    runs = linked.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(*line).orderBy("at")))
    ordered = F.array_sort(F.collect_list(F.struct("at", "w1", "w2")))
    phrases = runs.groupBy(*line, "run").agg(ordered.alias("links")).select(
        "volume_id",
        "corpus",
        "decade",
        F.concat_ws(" ", F.get("links", F.lit(0))["w1"], F.col("links.w2")).alias("phrase"),
        (F.size("links") + 1).alias("words"),
    )
    per_volume = phrases.groupBy("corpus", "decade", "phrase", "words", "volume_id").agg(F.count(F.lit(1)).alias("n"))
    return per_volume.groupBy("corpus", "decade", "phrase", "words").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("volumes"))
