"""Clusters of words that keep company, by label propagation over the graph of collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import reliable_checkpoint

WORD = ["corpus", "word"]


def word_links(selected: DataFrame) -> DataFrame:
    """``corpus, word, other, weight`` for each linked pair of different words, both ways round.

    ``weight`` is the number of decades in which ``selected`` has the pair in either order.
    """
    pairs = selected.where("w1 <> w2").select("corpus", "decade", F.least("w1", "w2").alias("a"), F.greatest("w1", "w2").alias("b"))
    links = pairs.distinct().groupBy("corpus", "a", "b").agg(F.count(F.lit(1)).alias("weight"))
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")), F.struct(F.col("b").alias("word"), F.col("a").alias("other")))
    return links.select("corpus", "weight", F.inline(ways)).select(*WORD, "other", "weight")


def propagated_labels(links: DataFrame, rounds: int) -> DataFrame:
    """``corpus, word, label`` after so many rounds in which all words choose at once.

    A word takes the label with the most votes among its links, its own label voting with
    the weight of its strongest link; of equal ones the first by code point. Votes for a
    label are added up before they reach a word, and Spark splits the links of a hub in the
    join, so no task holds all of a hub's links. A round that changes nothing is the last.
    """
    own = links.groupBy(*WORD).agg(F.max("weight").alias("weight")).select(*WORD, F.col("word").alias("other"), "weight")
    # Dealt by size, not by word, so that each join shuffles the links anew and can split a hub.
    votes = reliable_checkpoint(links.union(own).hint("rebalance"))
    labels = own.select("corpus", "word", F.col("word").alias("label"))
    for _ in range(rounds):
        sent = votes.join(labels.withColumnRenamed("word", "other"), ["corpus", "other"])
        counted = sent.groupBy(*WORD, "label").agg(F.sum("weight").alias("votes"), F.bool_or(F.col("word") == F.col("other")).alias("own"))
        best = F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
        # The label a word had is the one its own vote went to.
        chosen = reliable_checkpoint(counted.groupBy(*WORD).agg(best, F.max(F.when(F.col("own"), F.col("label"))).alias("had")))
        labels = chosen.drop("had")
        if chosen.where("label <> had").isEmpty():
            break
    return labels


def word_clusters(selected: DataFrame, rounds: int = 20) -> DataFrame:
    """``corpus, word, cluster, cluster_size`` for every word that ``selected`` links to another."""
    labels = propagated_labels(word_links(selected), rounds)
    sizes = labels.groupBy("corpus", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["corpus", "label"]).select("corpus", "word", F.col("label").alias("cluster"), "cluster_size")
