"""Ranked lexical search: the best documents for each query, by exact integer scores.

The index is a table. Each row covers a block of documents and holds a K2-treap over the
grid of its terms and documents, with a term's impact in a document as the value. A search
sums up in how many documents each query term occurs, and takes the queries to every block.
There the terms' rows descend together, best document ranges first. The best of all blocks
are ranked per query.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.llm.columns import ascii_lower, table, utf8
from wordbond.llm.key_sums import stored
from wordbond.llm.treap import Treap, packed_tree

#: Terms are runs of ASCII letters and digits and of everything outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms, with repeats, after which a block of documents is closed.
BLOCK_TERMS = 2_000_000
#: Queries that are searched together.
BATCH = 1_000
#: How much of the length correction depends on a document's length, in percent.
LENGTH_SHARE = 50
#: Stands for a missing document id, so that it sorts first.
NO_ID = -(2**63)


def impact(tf: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term found ``tf`` times in a text of ``length`` terms adds for each unit of weight."""
    m = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // terms
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class _Block:
    """Collects documents as numbers of their terms."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids, self.terms, self.size = [], [], 0

    def add(self, doc_id: int, text: bytes) -> None:
        found = text.translate(_FOLDED).split()
        self.ids.append(doc_id)
        self.terms.append(np.fromiter(map(self.number.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def row(self, documents: int, terms: int) -> dict[str, object]:
        order = np.argsort(np.array(self.ids), kind="stable")
        lengths = np.array([len(self.terms[i]) for i in order])
        cells, tf = np.unique(np.concatenate([self.terms[i] for i in order]) * len(order) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
        term, column = np.divmod(cells, len(order))
        found_in = np.bincount(term, minlength=len(self.number))
        # Frequent terms first: their cells lie together.
        by_use = np.argsort(-found_in, kind="stable")
        rank = np.empty_like(by_use)
        rank[by_use] = np.arange(len(by_use))
        names = list(self.number)
        height = int(max(len(order), len(names)) - 1).bit_length()
        tree = packed_tree(rank[term], column, impact(tf, lengths[column], documents, terms), height)
        return {"doc_ids": np.array(self.ids)[order], "terms": [names[i].decode() for i in by_use], "found_in": found_in[by_use], "tree": tree}


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all texts, and how many of them have a term.

    Index rows hold ``doc_ids``, ``terms``, ``found_in`` (documents of the block with each
    term) and ``tree``. Null, empty and blank texts have no terms and are found by no query.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    length = F.regexp_count("text", F.lit(TERM)).cast("bigint")
    sums = rows.select(length.alias("length")).agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("terms")).head()
    documents, terms = sums["documents"], sums["terms"] or 1
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())), ("found_in", pa.list_(pa.int64())), ("tree", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                block.add(doc_id, text)
                if block.size >= BLOCK_TERMS:
                    yield pa.RecordBatch.from_pylist([block.row(documents, terms)], schema)
                    block = _Block()
        if block.size:
            yield pa.RecordBatch.from_pylist([block.row(documents, terms)], schema)

    return stored(rows.mapInArrow(run, "doc_ids array<bigint>, terms array<string>, found_in array<bigint>, tree binary"), "search-index"), documents


def search(index: DataFrame, documents: int, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``, for scores above 0. Equal scores
    are ranked by ``doc_id``. Each document row counts, repeated ones too. Equal queries are
    answered once; a query without a known term has no row.
    """
    asked = queries.select("item_id", F.array_sort(F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), F.lit(0)))).alias("terms")).distinct()
    asked = asked.select("item_id", F.xxhash64("item_id", "terms").alias("query"), F.explode("terms").alias("term"))
    found_in = index.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.found_in").alias("found_in"))
    found_in = found_in.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("found_in").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * documents + 2) / (2 * F.col("df") + 1))).cast("bigint")
    weighted = asked.join(found_in.select("term", weight.alias("weight")).where("weight > 0"), "term")
    known = stored(weighted.groupBy("item_id", "query").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")), "queries")
    batches = -(-known.count() // BATCH)
    if not batches:
        return weighted.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.col("weight").alias("score")).where("false")
    packed = known.groupBy(F.pmod("query", F.lit(batches)).alias("batch")).agg(F.collect_list(F.struct("query", "terms", "weights")).alias("queries"))
    # Spark sends the batches to the index rows while they are small, and shuffles both by batch otherwise.
    every_batch = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(batches - 1).cast("bigint"))).alias("batch")
    meetings = index.select("doc_ids", "terms", "tree", every_batch).join(stored(packed, "query-batches"), "batch")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                tree = Treap(part.column("tree")[i].as_py())
                doc_ids, names, queries = (part.column(c)[i].values for c in ("doc_ids", "terms", "queries"))
                terms, weights = (pc.struct_field(queries, c) for c in ("terms", "weights"))
                ends = np.cumsum(pc.list_value_length(terms).to_numpy())[:-1]
                rows = pc.fill_null(pc.index_in(terms.flatten(), value_set=names), -1).to_numpy().astype(np.int64)
                asked = zip(pc.struct_field(queries, "query").to_pylist(), np.split(rows, ends), np.split(weights.flatten().to_numpy(), ends))
                for query, row, weight in asked:
                    columns, sums = tree.best(row[row >= 0], weight[row >= 0], limit)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), query)), doc_ids.take(pa.array(columns)), pa.array(sums)], ["query", "doc_id", "score"])

    found = meetings.select("doc_ids", "terms", "tree", "queries").mapInArrow(run, "query bigint, doc_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= limit)
    return ranked.join(known.select("query", "item_id"), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item in their terms."""
    index, documents = build_index(table(spark, folder, "documents"))
    return search(index, documents, table(spark, folder, "benchmark"))
