"""Finds benchmark items inside documents, exact or slightly changed.

A document can only hold an item if it shares a five-word shingle with one, which a bit
table of fixed size tells without a join. Every window of an item's size is searched that
begins in a shared shingle and holds as many of them as the similarity demands: moving a
window on to its first shared shingle never loses one, so no better window is left out.
Windows and items get 64-bit SimHash fingerprints. Fingerprints are cut into
eight blocks; within the radius at least one block differs in two bits or fewer, so an
equality join with each item's close block values finds every pair in the radius. The
pairs are then verified by their exact weighted shingle similarity.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import ascii_lower, table
from wordbond.llm.quality_rules import words
from wordbond.session import reliable_checkpoint

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, CLOSE = 8, 8, 2
#: Three or more differing bits in every block make at least 24.
RADIUS = BLOCKS * (CLOSE + 1) - 1
#: 64-bit words of the table of item shingles.
TABLE = 1 << 15


def shingles(text: Column) -> Column:
    """Hashes of all five-word shingles in order, A-Z lower-cased; none for shorter texts."""
    hashed = F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))
    whole = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE)]))
    return F.get(F.transform(F.array(hashed), whole), 0)  # the array makes the hashes once


def simhash(hashes: Column) -> Column:
    """Bit b is set if it is set in over half of the hashes, repeats included."""
    ones = lambda b: F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
    power = lambda b: F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, b: bits.bitwiseOR(F.when(2 * ones(b) > F.size(hashes), power(b)).otherwise(F.lit(0).cast("bigint"))))


def weighted(hashes: Column) -> Column:
    """The hashes with their repeats told apart, so that sets of them compare as weighted sets."""
    # In sorted order, a repeat's number is the largest distance to an equal hash before it, found bit by bit.
    steps = F.array(*[F.lit(1 << b) for b in range(30, -1, -1)])
    back = lambda s, x, i: F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(s, F.greatest(i - n - step, F.lit(-1))) == x, n + step).otherwise(n))
    number = lambda s, x, i: F.when(F.get(s, i - 1) == x, back(s, x, i)).otherwise(F.lit(0))
    return F.get(F.transform(F.array(F.sort_array(hashes)), lambda s: F.transform(s, lambda x, i: F.xxhash64(x, number(s, x, i)))), 0)


def blocks(bits: Column) -> Column:
    """The fingerprint's blocks, as structs of ``number`` and ``value``."""
    value = lambda n: F.shiftrightunsigned(bits, n * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
    return F.array(*[F.struct(F.lit(n).alias("number"), value(n).alias("value")) for n in range(BLOCKS)])


def shingle_table(items: DataFrame) -> Column:
    """Bits set at two places for every item shingle, as a constant array."""
    places = items.select(F.explode("shingles").alias("h")).select(F.explode(F.array(*_places(F.col("h")))).alias("place"))
    power = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    rows = places.groupBy(F.floor(F.col("place") / 64).cast("int").alias("at")).agg(F.bit_or(power).alias("bits")).collect()  # TABLE rows at most
    table = [0] * TABLE
    for row in rows:
        table[row["at"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def _places(h: Column) -> tuple[Column, Column]:
    return F.pmod(h, F.lit(64 * TABLE)), F.pmod(F.shiftrightunsigned(h, 30), F.lit(64 * TABLE))


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each item's best window in each document.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``text_hash``, the
    document's ``xxhash64(text)``.

    A window of as many words as the item counts when their weighted five-word shingles
    overlap by ``similarity`` (above 0) or more: common weight over total weight. A document
    shorter than the item is one window. Of equally similar windows the first that begins in
    a shingle shared with an item of that length is reported. Items and documents of fewer
    than five words, null texts included, hold no shingle and match nothing; an empty
    benchmark matches nothing. Repeated rows give one result, other columns are ignored.
    Documents without a leak have no row.
    """
    items = reliable_checkpoint(benchmark.select("item_id", shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0).withColumn("length", F.size("shingles")).withColumn("bits", simhash(F.col("shingles"))))
    known = shingle_table(items)
    set_at = lambda place: F.getbit(F.get(known, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
    suspected = lambda h: set_at(_places(h)[0]) & set_at(_places(h)[1])
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), shingles(F.col("text")).alias("shingles"))
    suspects = reliable_checkpoint(rows.where(F.exists("shingles", suspected)))

    # Copies of a document are searched once.
    texts = reliable_checkpoint(suspects.select("content", "shingles").dropDuplicates(["content"]))
    hits = texts.select("content", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "h")).where(suspected(F.col("h")))
    spots = items.select("length", F.explode("shingles").alias("h")).distinct()
    shared = hits.join(spots, "h").groupBy("content", "size", "length").agg(F.sort_array(F.collect_list("at")).alias("at"))  # at most a document's shingles
    # Similarity s of sets of a and b shingles takes s * (a + b) / (1 + s) common ones.
    needed = F.ceil(F.lit(similarity / (1 + similarity)) * (F.least("size", "length") + F.col("length")) - F.lit(1e-6)).cast("int")
    full = F.filter("at", lambda p, i: F.get("at", i + F.col("needed") - 1) < p + F.col("length"))
    last = F.greatest(F.col("size") - F.col("length"), F.lit(0))
    starts = shared.withColumn("needed", needed).where(F.size("at") >= F.col("needed"))
    starts = starts.select("content", "length", F.explode(F.array_distinct(F.transform(full, lambda p: F.least(p, last)))).alias("start"))
    windows = starts.join(texts, "content").select("content", "length", "start", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("window")).withColumn("window_id", F.xxhash64("window"))
    windows = reliable_checkpoint(windows)
    distinct = windows.groupBy("window_id", "length").agg(F.first("window").alias("window")).withColumn("bits", simhash(F.col("window")))

    flips = [sum(1 << b for b in chosen) for k in range(CLOSE + 1) for chosen in combinations(range(BLOCK_BITS), k)]
    flip = F.split(F.lit(",".join(map(str, flips))), ",").cast("array<int>")
    item_blocks = items.select("item_id", "length", F.col("bits").alias("item_bits"), F.inline(blocks(F.col("bits")))).withColumn("flip", F.explode(flip))
    item_blocks = item_blocks.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    pairs = distinct.select("window_id", "length", "bits", F.inline(blocks(F.col("bits")))).join(item_blocks, ["length", "number", "value"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS).select("window_id", "length", "item_id").distinct()

    compared = pairs.join(distinct.select("window_id", "length", weighted(F.col("window")).alias("found")), ["window_id", "length"]).join(items.select("item_id", weighted(F.col("shingles")).alias("wanted")), "item_id")
    share = F.size(F.array_intersect("found", "wanted")) / F.size(F.array_union("found", "wanted"))
    verified = compared.select("window_id", "length", "item_id", share.alias("similarity")).where(F.col("similarity") >= similarity)
    best = windows.join(verified, ["window_id", "length"]).groupBy("content", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    found = suspects.select("doc_id", "content").distinct().join(best, "content")
    return found.select("doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("first_word"), F.col("content").alias("text_hash"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
