"""Quality rules: repetition limits and a likelihood ratio between trusted and raw text.

The words and word pairs of a text are hashed to a fixed number of slots. Two multinomials
over the slots, one of trusted documents and one of the whole corpus, give each slot a log
ratio. A document's score is the mean over its n-grams. It is kept from a fixed limit on, so
the same document always gets the same verdict.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import SPACES, number_array, table
from wordbond.llm.key_sums import stored

SLOTS = 1 << 14
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
#: Standard deviations below the trusted documents' mean score at which a document is rejected.
SPREAD = 4.0


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(hashes: Column, size: int) -> Column:
    """Words inside windows of ``size`` words that occur twice or more; ``hashes`` are those of all windows in order."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    like = lambda a, i, x: F.coalesce(F.get(a, i)["h"] == x["h"], F.lit(False))
    # The outer transform holds the sorted array, so it is made once.
    places = F.transform(F.array(ordered), lambda a: F.sort_array(F.transform(F.filter(F.transform(a, lambda x, i: F.struct(x["i"].alias("i"), (like(a, i - 1, x) | like(a, i + 1, x)).alias("again"))), lambda x: x["again"]), lambda x: x["i"])))
    covered = F.transform(places, lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))), F.lit(0), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(F.get(covered, 0))


def measures(docs: DataFrame) -> DataFrame:
    """The given columns of ``docs`` with word hashes and the counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])
    return (
        docs.withColumn("words", words(F.col("text")))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))), window))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
        .withColumn("n_repeat_words", repeated_words(F.col("windows"), WINDOW).cast("bigint"))
    )


def ngram_slots(hashes: Column) -> Column:
    """Slots of all words and adjacent word pairs."""
    slot = lambda h: F.pmod(h, F.lit(SLOTS)).cast("int")
    return F.flatten(F.transform(hashes, lambda h, i: F.array(slot(h), slot(F.xxhash64(h, F.get(hashes, i + 1))))))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """All documents labelled good, as one bit each: ``bits`` of 64 neighbouring ids.

    Packed and stored, the ids stay small enough for Spark to send them to the texts for
    very large corpora. Otherwise it would have to move the texts.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    return stored(good.groupBy(F.shiftright("id", 6).alias("ids")).agg(F.bit_or(bit).alias("bits")), "trusted-documents")


def with_trust(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text`` of all ``docs`` and whether each is ``trusted``."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(trusted, F.shiftright("id", 6) == F.col("ids"), "left")
    return rows.select("text", F.coalesce(F.getbit("bits", (F.col("id").bitwiseAND(63)).cast("int")) == 1, F.lit(False)).alias("trusted"))


def slot_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log ratio of each slot between trusted documents and the whole corpus, with one added to every count."""
    rows = with_trust(docs, trusted).select("trusted", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    slots = rows.select("trusted", F.explode(ngram_slots(F.col("hashes"))).alias("slot"))
    found = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("corpus"), F.count_if("trusted").alias("trusted"))
    counts = {r["slot"]: (r["trusted"], r["corpus"]) for r in found.collect()}  # SLOTS rows at most
    total = [sum(c[k] for c in counts.values()) + SLOTS for k in (0, 1)]
    return number_array(math.log((t + 1) / total[0] * total[1] / (c + 1)) for t, c in (counts.get(i, (0, 0)) for i in range(SLOTS)))


def mean_ratio(hashes: Column, ratios: Column) -> Column:
    """Mean log ratio over a text's n-grams; 0 for a text without words."""
    total = F.aggregate(ngram_slots(hashes), F.lit(0.0), lambda t, slot: t + F.get(ratios, slot))
    return F.when(F.size(hashes) == 0, F.lit(0.0)).otherwise(total / (2 * F.size(hashes)))


def lowest_kept_score(docs: DataFrame, trusted: DataFrame, ratios: Column) -> float:
    """``SPREAD`` standard deviations below the mean score of the trusted documents."""
    hashed = with_trust(docs, trusted).where("trusted").select(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    row = hashed.where(F.size("hashes") >= MIN_WORDS).select(mean_ratio(F.col("hashes"), ratios).alias("score")).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).head()
    return round(row["mean"] - SPREAD * row["spread"], 6) if row["mean"] is not None else -math.inf


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``given``, the whole input row, with the counts, ``base_failed``, ``score`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``; ids are integers. A document fails the base rules with fewer
    than ten words, or with over a fifth of its words in repeated five-word windows. Null and
    empty texts have no words and fail. Every row is judged by itself, repeated rows alike.
    Without trusted documents the base rules decide alone.
    """
    trusted = trusted_documents(labels)
    ratios = slot_ratios(docs, trusted)
    limit = lowest_kept_score(docs, trusted, ratios)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("given"), docs["text"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measures(rows).withColumn("base_failed", failed).withColumn("score", mean_ratio(F.col("hashes"), ratios))
    return judged.select("given", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", (~F.col("base_failed") & (F.col("score") >= limit)).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with good labelled documents as the trusted text."""
    found = judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("given.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
