"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import reliable_checkpoint


def _towards_least(sides: DataFrame, keep_centre: bool) -> DataFrame:
    """Links every neighbour of a node to the least one around it."""
    least = sides.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("least", "node"))
    moved = sides.join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"), F.col("node").alias("centre"))
    if keep_centre:
        return moved.select("node", "parent").union(least.select("node", F.col("least").alias("parent")))
    return moved.where("node > centre").select("node", "parent")


def flat_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every linked node but the roots.

    ``links`` has the columns ``node`` and ``parent``, in either direction, repeats and
    loops allowed. Each round is written to the shared checkpoint folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = links.where("node <> parent")
    while True:
        both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        large = _towards_least(both, keep_centre=False)
        down = large.select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")).where("node <> parent").distinct()
        links = reliable_checkpoint(_towards_least(down, keep_centre=True).where("node <> parent").distinct())
        parents = links.select(F.col("parent").alias("node")).distinct()
        several = links.groupBy("node").count().where("count > 1")
        if several.union(links.join(parents, "node", "left_semi").groupBy("node").count()).isEmpty():
            return links.select("node", F.col("parent").alias("root"))
