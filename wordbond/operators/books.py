"""What the collocation tables tell about dated books: where pairs occur, and when a book was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.columns import TOKEN_PATTERN, decade_of
from wordbond.operators.counts import PAIR, decade_totals, left_counts
from wordbond.operators.prepare import remove_stopwords
from wordbond.session import reliable_checkpoint


def concordance(volumes: DataFrame, collocations: DataFrame, stopwords: DataFrame, reach: int = 5, broadcast: bool = True) -> DataFrame:
    """Every place where a collocation of the volume's corpus and decade occurs, with the words around it.

    ``volumes`` has ``volume_id, corpus, pub_year, body``, each volume once; those without a
    year or body give nothing. ``collocations`` has ``corpus, decade, w1, w2``. Stop words
    form no collocations, so their places are dropped before the join, but they stay in the
    ``context``: up to ``reach`` tokens on both sides, as written. ``broadcast`` is as in
    :func:`wordbond.operators.prepare.remove_stopwords`. Returns ``corpus, decade, w1, w2,
    volume_id, line_no, position, context``; lines and tokens count from 1.
    """
    lines = volumes.where("body is not null and pub_year is not null").select(
        "volume_id", "corpus", decade_of(F.col("pub_year").cast("int")).alias("decade"), F.posexplode(F.split("body", "\n")).alias("line", "text")
    )
    tokens = lines.withColumn("t", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)).where(F.size("t") >= 2)
    first = lambda i: F.greatest(i + 1 - reach, F.lit(1))
    place = lambda w, i: F.struct(
        F.lower(w).alias("w1"),
        F.lower(F.get("t", i + 1)).alias("w2"),
        (i + 1).alias("position"),
        F.array_join(F.slice("t", first(i), i + 3 + reach - first(i)), " ").alias("context"),
    )
    places = tokens.select("volume_id", "corpus", "decade", (F.col("line") + 1).alias("line_no"), F.inline(F.transform(F.slice("t", 1, F.size("t") - 1), place)))
    places = remove_stopwords(places, stopwords, broadcast)
    return places.join(collocations.select(*PAIR), PAIR).select(*PAIR, "volume_id", "line_no", "position", "context")


def date_volumes(volumes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The decade whose language each volume is most likely written in.

    ``volumes`` has ``volume_id, corpus, pub_year, body``, each volume once; ``pairs`` are
    stored pair counts. A decade's score is the log-likelihood of the volume's tokens under
    that decade's first-word counts with one added to each; tokens that are no first word in
    any decade are left out. Returns one row for each volume: ``volume_id, corpus,
    stated_decade, estimated_decade`` (the earliest of equals), ``margin`` (lead over the
    next decade) and ``tokens`` (how many counted). Volumes without such tokens get no
    estimate.
    """
    gain = F.struct("decade", F.log(F.col("c1") + F.lit(1.0)).alias("gain"))
    # The entry without a decade counts the word itself.
    one = F.array(F.struct(F.lit(None).cast("int").alias("decade"), F.lit(1.0).alias("gain")))
    words = left_counts(pairs).groupBy("corpus", F.col("w1").alias("word")).agg(F.concat(one, F.collect_list(gain)).alias("gains"))
    words = reliable_checkpoint(words.hint("rebalance"))
    sizes = words.groupBy("corpus").agg(F.count(F.lit(1)).alias("v"))
    cost = F.struct("decade", F.log((F.col("n") + F.col("v")).cast("double")).alias("cost"))
    candidates = decade_totals(pairs).join(F.broadcast(sizes), "corpus").groupBy("corpus").agg(F.collect_list(cost).alias("candidates"))

    tokens = volumes.select("volume_id", "corpus", F.explode(F.split(F.lower("body"), r"[ \t\r\n]+")).alias("word")).where("word <> ''")
    used = tokens.groupBy("volume_id", "corpus", "word").agg(F.count(F.lit(1)).alias("times")).join(words, ["corpus", "word"])
    # One row a word moves to its volume; the decades are unpacked there.
    sums = used.select("volume_id", "times", "gains").repartition("volume_id").select("volume_id", "times", F.inline("gains"))
    sums = sums.groupBy("volume_id", "decade").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
    evidence = sums.groupBy("volume_id").agg(
        F.max(F.when(F.col("decade").isNull(), F.col("gain"))).cast("bigint").alias("tokens"),
        F.map_from_entries(F.collect_list(F.when(F.col("decade").isNotNull(), F.struct("decade", "gain")))).alias("gains"),
    )
    score = lambda c: F.coalesce(F.try_element_at("gains", c["decade"]), F.lit(0.0)) - F.col("tokens") * c["cost"]
    # Scores that differ by less than sums of doubles can tell are equal.
    place = lambda c: F.struct(F.round(score(c), 7).alias("rounded"), (-c["decade"]).alias("back"), score(c).alias("score"))
    ranked = F.sort_array(F.transform("candidates", place), asc=False)
    known = volumes.select("volume_id", "corpus", decade_of(F.col("pub_year").cast("int")).alias("stated_decade"))
    scored = known.join(evidence, "volume_id", "left").join(F.broadcast(candidates), "corpus", "left").withColumn("ranked", F.when(F.col("tokens") > 0, ranked))
    best, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    return scored.select(
        "volume_id",
        "corpus",
        "stated_decade",
        (-best["back"]).alias("estimated_decade"),
        (best["score"] - second["score"]).alias("margin"),
        F.coalesce("tokens", F.lit(0).cast("bigint")).alias("tokens"),
    )
