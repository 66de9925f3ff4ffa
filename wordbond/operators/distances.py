"""Word pairs that belong together in running text though other words stand between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.columns import TOKEN_PATTERN, decade_of
from wordbond.operators.counts import PAIR
from wordbond.operators.prepare import remove_stopwords


#: Characters of text whose pairs one task counts at most, about; longer volumes stay whole.
TASK_CHARACTERS = 1_000_000


def pair_distances(volumes: DataFrame, stopwords: DataFrame, reach: int = 5, broadcast: bool = True) -> DataFrame:
    """How often, in how many volumes and at which distances two words stand in one line.

    ``volumes`` has ``volume_id, corpus, pub_year, body``, each volume once; those without a
    year or body give nothing. Distance 1 means neighbours, ``reach`` is the largest. Stop
    words form no pairs but keep their place. ``broadcast`` is as in
    :func:`wordbond.operators.prepare.remove_stopwords`. Returns ``corpus, decade, w1, w2,
    occurrences, apart`` (at distance 2 or more), ``volumes, mean_distance, distance_sd,
    peak_distance`` (the most frequent, the smallest of several).
    """
    dated = volumes.where("body is not null and pub_year is not null")
    # A text has many more pairs than characters in a shuffle, so tasks are dealt by its length.
    tasks = -(-(dated.agg(F.sum(F.length("body"))).first()[0] or 0) // TASK_CHARACTERS)
    lines = dated.repartition(max(tasks, volumes.sparkSession.sparkContext.defaultParallelism), "volume_id").select(
        "volume_id", "corpus", decade_of(F.col("pub_year").cast("int")).alias("decade"), F.explode(F.split("body", "\n", -1)).alias("line")
    )
    tokens = lines.select("volume_id", "corpus", "decade", F.regexp_extract_all(F.lower("line"), F.lit(TOKEN_PATTERN), 0).alias("t")).where(F.size("t") >= 2)
    # Each token with what follows it, and then each of those at its distance.
    following = F.transform("t", lambda w, i: F.struct(w.alias("w1"), F.slice("t", i + 2, F.lit(reach)).alias("next")))
    pairs = tokens.select("volume_id", "corpus", "decade", F.inline(following)).select("volume_id", "corpus", "decade", "w1", F.posexplode("next").alias("between", "w2"))
    pairs = remove_stopwords(pairs, stopwords, broadcast)
    at = [F.count_if(F.col("between") == d - 1).alias(f"at_{d}") for d in range(1, reach + 1)]
    by_volume = pairs.groupBy(*PAIR, "volume_id").agg(*at)
    sums = by_volume.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("volumes"), F.array(*[F.sum(f"at_{d}") for d in range(1, reach + 1)]).alias("at"))
    weighted = lambda value: sum((F.get("at", F.lit(d - 1)) * value(d) for d in range(1, reach + 1)), F.lit(0))
    sums = sums.withColumn("occurrences", weighted(lambda d: 1).cast("bigint")).withColumn("mean_distance", weighted(lambda d: d) / F.col("occurrences"))
    spread = weighted(lambda d: (F.lit(d) - F.col("mean_distance")) * (F.lit(d) - F.col("mean_distance")))
    return sums.select(
        *PAIR,
        "occurrences",
        (F.col("occurrences") - F.get("at", F.lit(0))).alias("apart"),
        "volumes",
        "mean_distance",
        F.sqrt(spread / F.col("occurrences")).alias("distance_sd"),
        F.array_position("at", F.array_max("at")).cast("int").alias("peak_distance"),
    )
