"""URL filter: host and path rules first, then a character language model for what they leave open.

Two smoothed variable-order Markov models learn the URLs that rules allow and those that
rules block. An undecided URL is judged by the difference of its log-likelihoods, divided
by its length. The limit is the one that parts the ruled URLs best. Every gram has its own
counts, in a table that grows with the URLs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.llm.columns import ascii_lower, table
from wordbond.llm.key_sums import stored

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ORDERS = 5  # characters of the longest gram
BACKOFF = 2.0  # weight of the next shorter context, in counts
STEP = 0.01  # of the scores among which the limit is sought
UNIT = 1e-9  # of log ratios; sums of whole numbers do not depend on the order of rows
VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z lower-cased, and the path; both empty without it."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(parts(1)), parts(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule for this host, or a domain above it, whose path the URL's path starts with; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _characters(urls: DataFrame) -> DataFrame:
    """One row for every character of host and path and for the end, as the longest gram that ends there."""
    padded = F.concat(F.lit("^" * (ORDERS - 1)), "host", "path", F.lit("$"))
    places = urls.select("row", "verdict", padded.alias("padded")).select("*", F.explode(F.sequence(F.lit(1), F.length("padded") - (ORDERS - 1))).alias("at"))
    return places.select("row", "verdict", F.substring("padded", F.col("at"), F.lit(ORDERS)).alias("gram"))


def gram_ratios(characters: DataFrame) -> DataFrame:
    """For each longest ``gram``, the log ratio of its last character between allowed and blocked URLs, in units of ``UNIT``.

    A character's probability after a context is mixed with that after the next shorter
    one. Shorter grams are the ends of longer ones, so their counts are sums of those.
    """
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS]
    longest = stored(characters.groupBy("gram").agg(*counts), "url-grams")
    total = longest.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in VERDICTS]).head()
    sums = [F.sum(v).alias(v) for v in VERDICTS]
    mixed = lambda v: (F.col(v) + BACKOFF * F.col(f"{v}_p")) / (F.col(f"{v}_context") + BACKOFF)
    for size in range(1, ORDERS + 1):
        grams = longest.groupBy(F.substring("gram", ORDERS + 1 - size, size).alias("gram")).agg(*sums)
        if size == 1:
            grams = grams.select("*", *[F.lit(total[v]).alias(f"{v}_context") for v in VERDICTS], *[F.lit(1 / 256).alias(f"{v}_p") for v in VERDICTS])
        else:
            same = Window.partitionBy(F.substring("gram", 1, size - 1))  # at most one gram for each character there is
            grams = grams.select("*", *[F.sum(v).over(same).alias(f"{v}_context") for v in VERDICTS], F.substring("gram", 2, size - 1).alias("end")).join(known, "end")
        known = grams.select(F.col("gram").alias("end"), *[mixed(v).alias(f"{v}_p") for v in VERDICTS])
    ratio = F.round((F.ln("allow_p") - F.ln("block_p")) / UNIT).cast("bigint")
    return stored(known.select(F.col("end").alias("gram"), ratio.alias("ratio")), "url-ratios")


def with_scores(urls: DataFrame) -> DataFrame:
    """``urls`` with ``score``, the mean log ratio of the characters; ``row`` tells the rows apart."""
    characters = _characters(urls)
    scores = characters.join(gram_ratios(characters), "gram").groupBy("row").agg((F.sum("ratio") * UNIT / F.count(F.lit(1))).alias("score"))
    return urls.join(scores, "row")


def best_limit(scored: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the least sum of both error rates."""
    bins = scored.groupBy(F.round(F.col("score") / STEP).cast("int").alias("bin")).agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    rows = sorted(bins.collect())  # scores lie between -ln and ln of a fixed least probability
    total = {k: max(1, sum(r[k] for r in rows)) for k in ("allow", "block")}
    best, limit, below = math.inf, 0.0, {"allow": 0, "block": 0}
    for this, following in zip(rows, rows[1:]):
        below = {k: below[k] + this[k] for k in below}
        wrong = below["allow"] / total["allow"] + 1 - below["block"] / total["block"]
        if wrong < best:
            best, limit = wrong, STEP * (this["bin"] + following["bin"]) / 2
    return limit


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and ``score`` for every row.

    ``rules`` is a short list of pairs: host and path start, then allow or block. URLs
    without ``://``, null ones included, have an empty host and path and are judged by the
    model like the rest. Where the rules decide no URL, or all alike, the limit is 0.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules:
        ruling = F.when(F.col("rule") == rule, verdict).otherwise(ruling)
    marked = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", ruling)
    scored = stored(with_scores(stored(marked.withColumn("row", F.monotonically_increasing_id()), "urls")), "url-scores")
    limit = best_limit(scored.where(F.col("verdict").isNotNull()))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"))
