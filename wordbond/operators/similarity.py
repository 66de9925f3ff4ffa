"""Words that keep the same company: near-synonyms, and spellings of one word.

A word's profile has a weight for each partner and side: the sum of the pair's positive
scores over all decades. Two words are as similar as the cosine of their profiles.

A few partners are shared by most words, so the products of all shared weights are far more
numerous than the profiles. They are never rows of a table: words are dealt into blocks, each
two blocks meet in one task, and the task adds up their products in memory. Only the couples
that are similar enough leave it, and these are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.operators.company import LEAST_WEIGHT
from wordbond.session import reliable_checkpoint

WORD = ["corpus", "word"]
PARTNER = ["corpus", "side", "partner"]
#: What rounding may take from a similarity of profiles with 32-bit weights.
SLACK = 1e-6
#: Words are dealt into at least so many blocks, and more where a block would hold more partners than this.
LEAST_BLOCKS, BLOCK_PARTNERS = 8, 4_000_000
#: Products and sums that a task holds at a time.
CELLS = 2_000_000


def profiles(scores: DataFrame) -> DataFrame:
    """``corpus, word, side, partner, weight`` from the positive scores of pairs; ``side`` is where the partner stands."""
    pairs = scores.where(F.col("npmi") > LEAST_WEIGHT).groupBy("corpus", "w1", "w2").agg(F.sum("npmi").alias("weight"))
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.lit("right").alias("side"), F.col("w2").alias("partner")),
        F.struct(F.col("w2").alias("word"), F.lit("left").alias("side"), F.col("w1").alias("partner")),
    )
    return pairs.select("corpus", "weight", F.inline(sides)).select(*WORD, "side", "partner", "weight")


def profile_sizes(profile: DataFrame) -> DataFrame:
    """``partners`` and Euclidean ``length`` of each word's profile."""
    return profile.groupBy(*WORD).agg(F.count(F.lit(1)).alias("partners"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))


def compared(couples: DataFrame, profile: DataFrame, sizes: DataFrame) -> DataFrame:
    """``couples`` (``corpus, a, b``, each once) with ``shared_partners`` and ``similarity``; those that share none are left out.

    The word with fewer partners asks for each of them in the other's profile, so a
    frequent word's profile is never expanded, and no join has a word alone as its key twice.
    """
    size_of = lambda word: sizes.select("corpus", F.col("word").alias(word), F.col("partners").alias(f"{word}_partners"), F.col("length").alias(f"{word}_length"))
    sized = couples.join(size_of("a"), ["corpus", "a"]).join(size_of("b"), ["corpus", "b"])
    a_asks = F.col("a_partners") <= F.col("b_partners")
    sized = sized.select("corpus", "a", "b", (F.col("a_length") * F.col("b_length")).alias("lengths"), F.when(a_asks, F.col("a")).otherwise(F.col("b")).alias("word"), F.when(a_asks, F.col("b")).otherwise(F.col("a")).alias("asked"))
    asking = sized.join(profile, WORD).select("corpus", "a", "b", "lengths", "side", "partner", F.col("weight").alias("own"), F.col("asked").alias("word"))
    shared = asking.join(profile, [*WORD, "side", "partner"])
    products = shared.groupBy("corpus", "a", "b").agg(F.count(F.lit(1)).alias("shared_partners"), F.sum(F.col("own") * F.col("weight")).alias("product"), F.first("lengths").alias("lengths"))
    return products.select("corpus", "a", "b", "shared_partners", (F.col("product") / F.col("lengths")).alias("similarity"))


def block_products(a: pa.Table, b: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Similarities of all words in ``a`` (rows) with all in ``b`` (columns), some rows at a time, each with its first row's number."""
    flat = lambda t, name: pc.list_flatten(t[name]).to_numpy()
    word_of = lambda t: np.repeat(np.arange(len(t)), pc.list_value_length(t["partners"]).to_numpy())
    a_word, a_partner, a_unit, width = word_of(a), flat(a, "partners"), flat(a, "units"), len(b)
    order = np.argsort(flat(b, "partners"), kind="stable")
    b_word, b_partner, b_unit = word_of(b)[order], flat(b, "partners")[order], flat(b, "units")[order]
    start = np.searchsorted(b_partner, a_partner)
    holders = np.searchsorted(b_partner, a_partner, "right") - start
    # Partners of many words are multiplied as a dense matrix.
    common = np.unique(a_partner[holders > width // 8])
    place, b_place = np.searchsorted(common, a_partner), np.searchsorted(common, b_partner)
    dense, b_dense = (np.isin(x, common) for x in (a_partner, b_partner))
    columns = np.zeros((len(common), width))
    np.add.at(columns, (b_place[b_dense], b_word[b_dense]), b_unit[b_dense])
    holders[dense] = 0
    work = np.cumsum(np.bincount(a_word, holders, len(a)) + width)
    cuts = np.unique([0, *np.searchsorted(work, np.arange(CELLS, work[-1], CELLS)), len(a)])
    for low, high in zip(cuts[:-1], cuts[1:]):
        own = slice(*np.searchsorted(a_word, [low, high]))
        n, row = holders[own], a_word[own] - low
        met = np.arange(n.sum()) + np.repeat(start[own] - np.cumsum(n) + n, n)
        sums = np.bincount(np.repeat(row * width, n) + b_word[met], np.repeat(a_unit[own], n) * b_unit[met], (high - low) * width)
        rows = np.zeros((high - low, len(common)))
        np.add.at(rows, (row[dense[own]], place[own][dense[own]]), a_unit[own][dense[own]])
        yield low, sums.reshape(high - low, width) + rows @ columns


def couples_in_reach(profile: DataFrame, sizes: DataFrame, min_similarity: float) -> DataFrame:
    """``corpus, a, b`` for all words that can be similar enough, each couple once with ``a`` before ``b``.

    Partners are told apart by a 32-bit hash. Weights are positive, so partners taken for
    each other can only add a couple, never hide one.
    """
    partners = sizes.agg(F.sum("partners")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-partners // BLOCK_PARTNERS))
    unit = profile.join(sizes, WORD).select(*WORD, F.struct(F.hash("side", "partner").alias("partner"), (F.col("weight") / F.col("length")).cast("float").alias("unit")).alias("entry"))
    words = unit.groupBy(*WORD).agg(F.collect_list("entry").alias("entries"))
    words = words.select(*WORD, F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("block"), F.col("entries.partner").alias("partners"), F.col("entries.unit").alias("units"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = words.select("*", other).select(*words.columns, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def near(rows: pa.Table) -> pa.Table:
        i, j = rows["i"][0], rows["j"][0]
        a, b = (rows.filter(pc.equal(rows["block"], x)) for x in (i, j))
        found = [(np.empty(0, int), np.empty(0, int))]
        for low, sums in block_products(a, b) if len(a) and len(b) else ():
            x, y = np.nonzero(sums >= min_similarity - SLACK)
            once = x + low < y if i == j else slice(None)
            found.append((x[once] + low, y[once]))
        x, y = (np.concatenate(z) for z in zip(*found))
        return pa.table({"corpus": a["corpus"].take(x), "a": a["word"].take(x), "b": b["word"].take(y)})

    couples = dealt.groupBy("corpus", "i", "j").applyInArrow(near, "corpus string, a string, b string")
    return couples.select("corpus", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def similar_words(scores: DataFrame, min_similarity: float = 0.3, min_partners: int = 5) -> DataFrame:
    """All couples of words of a corpus with profiles at least so similar, none missing.

    Returns ``corpus, word, similar_word, shared_partners, similarity``, with ``word`` first by code point.
    """
    profile = profiles(scores)
    sizes = reliable_checkpoint(profile_sizes(profile).where(F.col("partners") >= min_partners))
    profile = reliable_checkpoint(profile.join(sizes.select(*WORD), WORD, "left_semi"))
    couples = reliable_checkpoint(couples_in_reach(profile, sizes, min_similarity))
    found = compared(couples, profile, sizes).where(F.col("similarity") >= min_similarity)
    return found.select("corpus", F.col("a").alias("word"), F.col("b").alias("similar_word"), "shared_partners", "similarity")


def one_letter_apart(words: DataFrame) -> DataFrame:
    """``corpus, a, b`` for all words (``corpus, word``, each once) that one inserted, deleted or replaced code point parts.

    Such words become equal when one letter at the same place is left out of both, or out
    of the longer one. Words are matched by hashes of what is left, then compared.
    """
    length = F.length("word")
    left_out = lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i), F.substring("word", i + 2, length)))
    # Leaving out nothing stands beside leaving out each letter in turn.
    cut = F.transform(F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>")), left_out)
    keys = words.select("corpus", "word", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("word")), cut))).alias("key"))
    a, b = (keys.withColumnRenamed("word", x) for x in "ab")
    close = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1)
    return a.join(b, ["corpus", "key"]).where(close & (F.levenshtein("a", "b", 1) == 1)).select("corpus", "a", "b").distinct()


def spelling_variants(scores: DataFrame, min_similarity: float = 0.2) -> DataFrame:
    """Words one letter apart that keep like company, the more frequent one as ``word``.

    Returns ``corpus, word, variant, occurrences, variant_occurrences, shared_partners,
    similarity``. Every code point counts as a letter; nothing is trimmed or normalized.
    """
    counted = scores.select("corpus", "c12", F.explode(F.array_distinct(F.array("w1", "w2"))).alias("word"))
    counted = reliable_checkpoint(counted.groupBy(*WORD).agg(F.sum("c12").alias("occurrences")))
    profile = reliable_checkpoint(profiles(scores))
    couples = reliable_checkpoint(one_letter_apart(counted.select(*WORD)))
    found = compared(couples, profile, profile_sizes(profile)).where(F.col("similarity") >= min_similarity)
    of = lambda word, n: counted.select("corpus", F.col("word").alias(word), F.col("occurrences").alias(n))
    found = found.join(of("a", "a_n"), ["corpus", "a"]).join(of("b", "b_n"), ["corpus", "b"])
    a_first = F.col("a_n") >= F.col("b_n")
    pick = lambda x, y: F.when(a_first, F.col(x)).otherwise(F.col(y))
    return found.select("corpus", pick("a", "b").alias("word"), pick("b", "a").alias("variant"), pick("a_n", "b_n").alias("occurrences"), pick("b_n", "a_n").alias("variant_occurrences"), "shared_partners", "similarity")
