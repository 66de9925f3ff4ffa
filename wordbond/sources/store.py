"""Typed storage of the intermediate tables and the text report sink.

Counts and scores are Parquet tables partitioned by ``corpus`` and ``decade``, so
a later step can read one decade without touching the others (partition
pruning), and doubles are stored bit for bit. Writers refuse to overwrite an
existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordbond.operators.selection import report_line, report_order

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("corpus", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("c12", T.LongType()),
        T.StructField("c1", T.LongType()),
        T.StructField("c2", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    COUNTS_SCHEMA.fields
    + [
        T.StructField("pmi", T.DoubleType()),
        T.StructField("p12", T.DoubleType()),
        T.StructField("npmi", T.DoubleType()),
    ]
)

PARTITIONS = ["corpus", "decade"]


def _save(df: DataFrame, schema: T.StructType, path: str, mode: str) -> None:
    # Rebalancing on the partition columns lets adaptive execution write each
    # decade from few tasks (few files per folder) while splitting a decade that
    # holds a large share of the rows, without a sampling pass over the data.
    (
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        .hint("rebalance", *PARTITIONS)
        .write.mode(mode)
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def _load(spark: SparkSession, schema: T.StructType, path: str, corpus=None, decades=None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if corpus is not None:
        df = df.where(F.col("corpus") == F.lit(corpus))
    if decades is not None:
        lo, hi = decades
        df = df.where(F.col("decade").between(int(lo), int(hi)))
    return df


def save_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the counts table partitioned by corpus and decade."""
    _save(counts, COUNTS_SCHEMA, path, mode)


def load_counts(spark: SparkSession, path: str, corpus: str | None = None, decades: tuple | None = None) -> DataFrame:
    """Read stored counts with their declared schema; filters prune partitions."""
    return _load(spark, COUNTS_SCHEMA, path, corpus, decades)


def save_scores(scores: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write unrounded scores partitioned by corpus and decade."""
    _save(scores, SCORES_SCHEMA, path, mode)


def load_scores(spark: SparkSession, path: str, corpus: str | None = None, decades: tuple | None = None) -> DataFrame:
    """Read stored scores with their declared schema; filters prune partitions."""
    return _load(spark, SCORES_SCHEMA, path, corpus, decades)


def write_report(collocations: DataFrame, path: str) -> None:
    """Write the report as UTF-8 text lines in report order, no header.

    Lines are ``decade<TAB>w1 w2<TAB>npmi`` with 5 decimals. The sort is a range
    partitioned sort, so part files are written in parallel and concatenated in
    name order they give the report in order. Refuses an existing folder.
    """
    ordered = collocations.orderBy(*report_order())
    ordered.select(report_line().alias("value")).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines back (one row per line)."""
    return spark.read.text(path, lineSep="\n")
