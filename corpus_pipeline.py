"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns; the last returns token ids. ``run`` writes every stage as Parquet under the
shared checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm import bpe, decontaminate, line_dedup, quality_rules, simhash
from wordbond.llm.columns import table
from wordbond.llm.key_sums import stored
from wordbond.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    judged = quality_rules.judge(docs, table(spark, sf_dir, "labels"))
    # A filter would be pushed below the measures and compute them anew for each use; an empty array drops the row as well.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("given"))).alias("given")).select("given.*")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines found in ten or more documents; ``n_chars`` follows the text, a null text stays null."""
    cut = line_dedup.with_shared_lines_cut(docs)
    text = F.when(F.col("given.text").isNotNull(), F.col("kept"))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*[new.get(c, F.col(f"given.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Id and text together tell rows apart, so unrelated texts under one id both stay.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), words_per_shingle=4, radius=4)
    placed = groups.select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.groupBy(row.alias("row"), "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    placed = stored(placed.join(ids, "row"), "placed-documents")
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
    first = placed.groupBy("component_id").agg(least.alias("first")).select(F.col("first.row").alias("row"))
    # Few rows go, and few are repeated. Spark knows how many once they are stored, and moves no texts while they are few.
    gone = stored(placed.select("row").join(first, "row", "left_anti"), "dropped-documents").withColumnRenamed("row", "gone")
    repeated = stored(placed.where("copies > 1").select("row").join(first, "row", "left_semi"), "repeated-documents").withColumnRenamed("row", "again")
    kept = docs.join(gone, row == gone["gone"], "left_anti")
    once = kept.join(repeated, row == repeated["again"], "left_anti")
    return once.union(kept.join(repeated, row == repeated["again"], "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exact or nearly so."""
    found = decontaminate.leaks(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leaked"), "text_hash").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaked"]) & (F.xxhash64(docs["text"]) == found["text_hash"]), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", cut_shared_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; returns the token ids of what is kept."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
