"""Corpus sources: SequenceFile shards, plain text files and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Corpus records (``src_file, rec_key, corpus, line, ingested_at``) from Parquet."""
    return read_table(spark, path, RECORD_SCHEMA)


def scan_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Text values of Hadoop SequenceFile shards under ``path`` (keys are dropped).

    Spark has no DataFrame reader for SequenceFiles, so the records pass once
    through the RDD API. For a corpus that is read often, convert it to Parquet
    once with this function and read the Parquet copy afterwards.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    return rdd.map(lambda kv: (kv[1],)).toDF(T.StructType([T.StructField("value", T.StringType())]))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, terminator removed.

    Not the CSV reader: quote characters are ordinary text here.
    """
    # Only a line feed ends a line; a carriage return inside a record is text.
    # A carriage return just before the line feed belongs to the terminator.
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def lines_as_records(lines: DataFrame, corpus: str, source: str) -> DataFrame:
    """Turn bare lines (``value``) into records with a synthetic identity.

    Used when a corpus arrives as plain files without record ids: each line gets
    ``src_file = source`` and a unique ``rec_key``, so it is counted once.
    """
    return lines.select(
        F.lit(source).alias("src_file"),
        F.monotonically_increasing_id().alias("rec_key"),
        F.lit(corpus).alias("corpus"),
        F.col("value").alias("line"),
    )
