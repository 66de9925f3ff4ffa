"""Tables that change by decade: each update adds a generation, nothing is rewritten.

Layout under a state root, for any number of tables updated together::

    <table>/attempt=<a>/gen=<g>/corpus=<c>/decade=<d>/part-*.parquet   rows of the touched decades
    touched/attempt=<a>/gen=<g>/part-*.parquet                         (corpus, decade) replaced by g
    commits/<a>/part-*.json                                            written last: attempt a is generation g

A reader takes, for every decade, the rows of the newest committed generation
that touched it. An update therefore replaces exactly the decades it touches (a
touched decade may become empty) and leaves every other decade's files as they
are. Every update writes into folders of its own attempt, which only its commit marker
makes part of the table. What a stopped update left behind is never read and never in the
way of the next one. Tables that only grow
(such as a ledger of applied records) are read as the union of all committed
generations instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECADE = ["corpus", "decade"]


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """The committed attempt of each generation under ``root``, in order (empty if none)."""
    try:
        rows = spark.read.schema("gen int, attempt string").json(f"{root}/commits/*").collect()
    except AnalysisException:
        return {}
    return dict(sorted((r["gen"], r["attempt"]) for r in rows if r["gen"] is not None))


def committed_generations(spark: SparkSession, root: str) -> list[int]:
    """Committed generation numbers under ``root`` (empty if none)."""
    return list(committed_attempts(spark, root))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that it drops joins and unions with it."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_generation(
    root: str,
    touched: DataFrame,
    by_decade: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
    growing: dict[str, DataFrame] | None = None,
    in_place: bool = False,
) -> int:
    """Add one generation: ``by_decade`` tables replace the ``touched`` decades.

    ``touched`` lists the ``(corpus, decade)`` the generation replaces,
    including ones left empty. A table may be a function of the tables written before
    it, which it gets as stored. ``growing`` tables are appended as they are.
    ``in_place`` is for rows derived one by one from a table stored by decade: each task
    has few decades already, so they are written without a shuffle.
    Everything becomes visible at once when the commit marker is written.
    Returns the new generation number.
    """
    spark = touched.sparkSession
    done = committed_generations(spark, root)
    gen = (max(done) + 1) if done else 0
    attempt = uuid.uuid4().hex
    written: dict[str, DataFrame] = {}
    for name, rows in by_decade.items():
        rows = rows(written) if callable(rows) else rows
        path = f"{root}/{name}/attempt={attempt}/gen={gen}"
        # Few files per decade; adaptive execution splits a decade that is large.
        dealt = rows if in_place else rows.hint("rebalance", *DECADE)
        dealt.write.mode("errorifexists").partitionBy(*DECADE).parquet(path)
        written[name] = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    for name, rows in (growing or {}).items():
        writer = rows.write.mode("errorifexists")
        if "corpus" in rows.columns:
            writer = writer.partitionBy("corpus")
        writer.parquet(f"{root}/{name}/attempt={attempt}/gen={gen}")
    touched.select(*DECADE).distinct().write.mode("errorifexists").parquet(f"{root}/touched/attempt={attempt}/gen={gen}")
    marker = spark.createDataFrame([(gen, attempt)], "gen int, attempt string").coalesce(1)
    marker.write.mode("errorifexists").json(f"{root}/commits/{attempt}")
    return gen


def _with_gen(spark: SparkSession, root: str, name: str, schema: T.StructType, gens: list[int]) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("gen", T.IntegerType())])
    attempts = committed_attempts(spark, root)
    return spark.read.schema(full).option("basePath", f"{root}/{name}").parquet(*[f"{root}/{name}/attempt={attempts[g]}/gen={g}" for g in gens])


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Current rows of a by-decade table: per decade, the newest committed generation."""
    gens = committed_generations(spark, root)
    if not gens:
        return no_rows(spark, schema)
    decade_schema = T.StructType([T.StructField("corpus", T.StringType()), T.StructField("decade", T.IntegerType())])
    touched = _with_gen(spark, root, "touched", decade_schema, gens)
    latest = touched.groupBy(*DECADE).agg(F.max("gen").alias("gen"))
    data = _with_gen(spark, root, name, schema, gens)
    # One row per decade: bounded by the number of decades, joined by broadcast.
    return data.join(F.broadcast(latest), [*DECADE, "gen"], "left_semi").select(*schema.fieldNames())


def read_all(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a growing table over every committed generation."""
    gens = committed_generations(spark, root)
    if not gens:
        return no_rows(spark, schema)
    return _with_gen(spark, root, name, schema, gens).select(*schema.fieldNames())


def touched_since(spark: SparkSession, root: str, after: int) -> DataFrame:
    """Decades touched by committed generations newer than ``after``."""
    gens = [g for g in committed_generations(spark, root) if g > after]
    schema = T.StructType([T.StructField("corpus", T.StringType()), T.StructField("decade", T.IntegerType())])
    if not gens:
        return no_rows(spark, schema)
    return _with_gen(spark, root, "touched", schema, gens).select(*DECADE).distinct()
