"""Distributed ranking helpers.

A global row number over a whole table would normally be a window without
``PARTITION BY``, which runs in one task. Here the table is range-partitioned and
sorted instead; each row gets its partition index and its index within the
partition, a small table of per-partition counts gives each partition its offset,
and the offsets are joined back. Only the per-partition counts (one row per sort
partition and group) are ever gathered, so the work stays spread however large
the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: each row's rank within its group in ``order``.

    Rows are sorted by ``group_cols`` then ``order``; ``order`` must be total
    (end with unique columns) for the rank to be unique. The sorted rows with
    their partition-local ids are checkpointed to the session's checkpoint folder
    so the ids cannot change between the two passes that use them.
    """
    sort_cols = [F.col(g).asc() for g in group_cols] + list(order)
    ided = df.orderBy(*sort_cols).withColumn("_rid", F.monotonically_increasing_id())
    ided = reliable_checkpoint(ided)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    stats = ided.groupBy(*group_cols, part.alias("_part")).agg(
        F.min(local).alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group_cols, "_part", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before")
    )
    # One row per sort partition and group: bounded by the partition count.
    joined = ided.withColumn("_part", part).join(F.broadcast(offsets), [*group_cols, "_part"])
    position = (F.col("_before") + local - F.col("_first") + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, position.alias(name))
