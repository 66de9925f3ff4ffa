"""Drops lines that many documents share, by probing an index of line counts.

A line's key is the line stripped of ASCII white space at both ends, with A-Z
lower-cased. Keys are hashed to 64 bits and dealt into shards. Each shard indexes its distinct keys
by a minimal perfect hash into two flat arrays: a 32-bit fingerprint and the number of
documents. Documents send the hashes of their lines to the shards in packed rows and get
back the numbers of the lines to drop. A shard that gets very many lines, because it holds
a very common one, is copied so that several tasks share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm import perfect_hash
from wordbond.llm.columns import ASCII_LOWER, shuffle_partitions, table, utf8
from wordbond.session import reliable_checkpoint

#: Lines that one task looks up, at most about this many.
LINES_PER_TASK = 2_000_000
#: Of the row that a packed line belongs to: the document's id, a hash of its text, the line's number.
ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("line", "<i4")])


def _row_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("row")]


def line_entries(docs: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """Packed lines by shard, with the distinct keys of each batch and the number of its documents that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lines, sizes = [], [], []
            for text in utf8(batch.column("text")):
                size = len(keys)
                for number, line in enumerate(text.split(b"\n")):
                    key = line.translate(ASCII_LOWER).strip()
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                        keys.append(xxhash.xxh3_64_intdigest(key))
                        lines.append(number)
                sizes.append(len(keys) - size)
            entries = np.zeros(len(keys), ENTRY)
            entries["key"], entries["line"] = np.array(keys, np.uint64), lines
            entries["doc"], entries["row"] = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc", "row"))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((owner, entries["key"]))
            key, owner = entries["key"][order], owner[order]
            first = np.ones(len(key), bool)
            first[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            distinct, n_docs = np.unique(key[first], return_counts=True)
            shard, shard_of_distinct = (x >> np.uint64(33) for x in (entries["key"], distinct))
            out = []
            for s in np.unique(shard % np.uint64(shards)).tolist():
                own, own_distinct = entries[shard % np.uint64(shards) == s], shard_of_distinct % np.uint64(shards) == s
                out.append({"shard": s, "n": len(own), "entries": own.tobytes(), "distinct": distinct[own_distinct].tobytes(), "n_docs": n_docs[own_distinct].astype("<u4").tobytes()})
            yield from pa.Table.from_pylist(out, schema).to_batches()

    schema = pa.schema([("shard", pa.int32()), ("n", pa.int64()), ("entries", pa.binary()), ("distinct", pa.binary()), ("n_docs", pa.binary())])
    return docs.select(*_row_key(), "text").mapInArrow(run, "shard int, n bigint, entries binary, distinct binary, n_docs binary")


def build_index(entries: DataFrame) -> DataFrame:
    """A row for each shard: the perfect hash of its distinct keys, their fingerprints and document counts."""

    def run(parts: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, "<u8") for x in parts.column("distinct").to_pylist()])
        counts = np.concatenate([np.frombuffer(x, "<u4") for x in parts.column("n_docs").to_pylist()])
        keys, where = np.unique(keys, return_inverse=True)
        totals = np.bincount(where, counts, len(keys)).astype("<u4")
        levels = perfect_hash.build(keys)
        slot = perfect_hash.index(levels, keys)
        marks, filed = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4")
        marks[slot], filed[slot] = keys.astype("<u4"), totals
        return pa.table({"shard": parts.column("shard")[:1], "levels": pa.array([levels], pa.list_(pa.binary())), "marks": [marks.tobytes()], "n_docs": [filed.tobytes()]})

    return entries.select("shard", "distinct", "n_docs").groupBy("shard").applyInArrow(run, "shard int, levels array<binary>, marks binary, n_docs binary")


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``doc``, ``row`` and ``drop``, the sorted numbers of its lines found in at least ``min_docs`` documents."""
    entries = reliable_checkpoint(line_entries(docs, shuffle_partitions(docs.sparkSession), min_chars))
    copies = entries.groupBy("shard").agg(F.ceil(F.sum("n") / LINES_PER_TASK).cast("int").alias("copies"))
    index = build_index(entries).join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    probes = entries.join(copies, "shard").select("shard", "entries", F.pmod(F.xxhash64("entries"), F.col("copies")).cast("int").alias("copy"))

    def probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if lines.num_rows and shard.num_rows:
            levels = shard.column("levels")[0].as_py()
            marks, n_docs = (np.frombuffer(shard.column(c)[0].as_py(), "<u4") for c in ("marks", "n_docs"))
            for packed in lines.column("entries").to_pylist():
                entry = np.frombuffer(packed, ENTRY)
                slot = perfect_hash.index(levels, entry["key"])
                found.append(entry[(slot >= 0) & (marks[slot] == entry["key"].astype("<u4")) & (n_docs[slot] >= min_docs)])
        hits = np.concatenate([np.zeros(0, ENTRY), *found])
        return pa.table({k: np.ascontiguousarray(hits[k]) for k in ("doc", "row", "line")})

    hits = probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(probe, "doc bigint, row bigint, line int")
    return hits.groupBy("doc", "row").agg(F.sort_array(F.collect_set("line")).alias("drop"))


def with_shared_lines_cut(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``given``, the whole input row, with ``kept`` (the other lines joined by newlines), ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters found in at least ``min_docs`` rows loses
    all its lines everywhere. A null or empty text is one empty line, which has no key
    and stays. Repeated rows count as documents of their own.
    """
    drop = shared_lines(docs, min_docs, min_chars)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("given"), *_row_key())
    lines = F.split(F.coalesce("given.text", F.lit("")), "\n", -1)
    joined = rows.join(drop.hint("shuffle_hash"), ["doc", "row"], "left").withColumn("lines", lines)
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    return joined.select(
        "given",
        F.when(F.col("drop").isNull(), F.coalesce("given.text", F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")).alias("kept"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def line_report(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Lines, dropped lines and the digest of what stays, for every document."""
    cut = with_shared_lines_cut(docs, min_docs, min_chars)
    return cut.select("given.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line report of all documents: lines found in ten or more of them are dropped."""
    return line_report(table(spark, folder, "documents"))
