"""Groups spelling variants: words one letter apart, each led back to a far more frequent form.

A word's letters are a multiset, or a binary vector with one place for each repeat of each
letter. One inserted or deleted letter changes one place, one replaced letter two. The
alphabet is dealt into five parts. Two vectors that differ in two places at most agree on
some three parts, so a word signs with every choice of three parts and its letters in them:
equal signatures find every pair. One edit also leaves the first or the last few letters of
a word as they were. These join the signature, which keeps its groups small, and an exact
comparison of the two words follows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.llm.columns import ascii_lower
from wordbond.session import reliable_checkpoint

#: A run of letters, Latin-1 accents included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Parts of the alphabet, and how many of them two letters can touch.
PARTS, TOUCHED = 5, 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of letters, A-Z lower-cased; a null text has none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of rows ``n``, for words that are long and frequent enough."""
    long_enough = words.where(F.length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column, end: int) -> Column:
    """Hashes of which two words that differ by one letter, each of ``2 * end`` letters or more, share at least one."""
    in_part = lambda letters, p: F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == p), "")
    parts = F.transform(F.array(F.array_sort(F.split(word, ""))), lambda letters: F.array(*[in_part(letters, p) for p in range(PARTS)]))
    ends = F.array(F.concat(F.lit("<"), F.substring(word, 1, end)), F.concat(F.lit(">"), F.right(word, F.lit(end))))
    kept = [F.array(*[F.lit(p) for p in chosen]) for chosen in combinations(range(PARTS), PARTS - TOUCHED)]
    sign = lambda of, chosen: F.transform(ends, lambda e: F.xxhash64(e, chosen, F.transform(chosen, lambda p: F.get(of, p))))
    return F.flatten(F.flatten(F.transform(parts, lambda of: F.transform(F.array(*kept), lambda chosen: sign(of, chosen)))))


def near_words(counted: DataFrame, min_letters: int = 6) -> DataFrame:
    """``word`` and ``other`` with their counts ``n`` and ``other_n`` for all that differ by one letter, both ways round."""
    signed = counted.select("word", "n", F.explode(F.array_distinct(signatures(F.col("word"), min_letters // 2))).alias("signature"))
    others = signed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "signature")
    close = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1)
    found = signed.join(others, "signature").where(close & (F.levenshtein("word", "other", 1) == 1)).drop("signature").distinct()
    ways = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(ways))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each ``word`` with a ``form``.

    Each round doubles the steps taken, and counts grow along a chain, so rounds are few.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = reliable_checkpoint(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_groups(words: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Every frequent word with the form it is likely a misspelling of.

    ``words`` has a row for each occurrence of a ``word``; null and short words are left
    out, other columns are ignored. A word's ``form`` is its most frequent near word (of
    several, the first by code point) if that occurs ``factor`` times as often, else null;
    ``root`` is where forms lead in the end, the word itself if it has none. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counted = reliable_checkpoint(frequent_words(words, min_letters, min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(counted, min_letters).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.n") >= factor * F.col("n")
    near = reliable_checkpoint(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")))
    roots = last_forms(near.where("form is not null"))
    return (
        counted.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
    )
