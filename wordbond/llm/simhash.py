"""SimHash near-duplicates: fingerprints, exact tiled comparison, components.

Distinct fingerprints are dealt into tiles by their number of set bits. Two
fingerprints within the radius differ by at most the radius in that number, and in the
numbers of each 16-bit part taken together, so only tile pairs (and, inside them, blocks)
whose counts are that close are compared, all pairs at once with exclusive-or and bit
counts. A tile pair returns a spanning forest of its links, never the links themselves,
so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import ASCII_LOWER, table, utf8
from wordbond.llm.components import flat_components
from wordbond.session import reliable_checkpoint

BITS = 64
SEED = 42
#: Fingerprints in a tile, at most about this many, and in a block of it.
TILE, BLOCK = 32_768, 512


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles; 0 where it has no word."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 16_384):
        bits = np.unpackbits(hashes[i : i + 16_384].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, words_per_shingle) for x in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, bits bigint")


def _blocks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts like bit counts of the four 16-bit parts together, and each block's least and most."""
    parts = np.bitwise_count(bits.view(np.uint16).reshape(-1, 4))
    order = np.lexsort(parts.T)
    cuts = np.arange(0, len(bits), BLOCK)
    parts = parts[order].astype(np.int16)
    return order, np.minimum.reduceat(parts, cuts), np.maximum.reduceat(parts, cuts)


def _root(up: np.ndarray, i: int) -> int:
    while up[i] != i:
        up[i] = up[up[i]]
        i = up[i]
    return int(i)


def tile_forest(a: np.ndarray, b: np.ndarray | None, radius: int) -> np.ndarray:
    """Parents, over the concatenation of both tiles, in a forest that spans every link of the pair.

    ``b`` is None for a tile against itself. A parent never has a larger position.
    """
    own = b is None
    b = a if own else b
    base = 0 if own else len(a)
    up = np.arange(base + len(b))
    (order_a, low_a, high_a), (order_b, low_b, high_b) = _blocks(a), _blocks(b)
    apart = np.maximum(low_a[:, None] - high_b[None], low_b[None] - high_a[:, None]).clip(0).sum(axis=2)
    for i, j in np.argwhere(apart <= radius).tolist():
        if own and j < i:
            continue
        rows, cols = order_a[i * BLOCK : (i + 1) * BLOCK], order_b[j * BLOCK : (j + 1) * BLOCK]
        near = np.bitwise_count(a[rows][:, None] ^ b[cols][None]) <= radius
        x, y = np.nonzero(near)
        x, y = rows[x], cols[y] + base
        while len(x):
            apart_still = up[x] != up[y]
            x, y = x[apart_still], y[apart_still]
            for u, v in zip(x[:256].tolist(), y[:256].tolist()):
                u, v = _root(up, u), _root(up, v)
                up[max(u, v)] = min(u, v)
            x, y = x[256:], y[256:]
            while not np.array_equal(jumped := up[up], up):
                up = jumped
    return up


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(node, parent)`` that connect the same ``node`` values as all pairs within the radius.

    ``distinct`` holds each fingerprint ``bits`` once with its ``node`` number.
    """
    tiled = distinct.withColumn("ones", F.bit_count("bits"))
    counts = {r["ones"]: r["count"] for r in tiled.groupBy("ones").count().collect()}  # 65 rows at most
    parts = [-(-counts.get(k, 0) // TILE) for k in range(BITS + 1)]
    first = [sum(parts[:k]) for k in range(BITS + 2)]
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("ones") + 1)
    tiles = (
        tiled.withColumn("tile", pick(first[:-1]) + F.pmod(F.xxhash64("bits"), F.greatest(pick(parts), F.lit(1))).cast("int"))
        .groupBy("tile", "ones")
        .agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes"))
        .withColumn("low", pick([first[max(0, k - radius)] for k in range(BITS + 1)]))
        .withColumn("high", pick([first[min(BITS, k + radius) + 1] - 1 for k in range(BITS + 1)]))
        .select("tile", "bits", "nodes", F.explode(F.sequence("low", "high")).alias("other"))
        .select("tile", "bits", "nodes", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
    )

    def compare(pair: pa.Table) -> pa.Table:
        sides = [(np.array(x, np.int64).view(np.uint64), np.array(n, np.int64)) for x, n in zip((c.values.to_numpy() for c in pair.column("bits")), (c.values.to_numpy() for c in pair.column("nodes")))]
        (a, nodes), b = sides[0], None
        if len(sides) > 1:
            b, more = sides[1]
            nodes = np.concatenate([nodes, more])
        up = tile_forest(a, b, radius)
        child = np.flatnonzero(up != np.arange(len(up)))
        return pa.table({"node": nodes[child], "parent": nodes[up[child]]})

    return tiles.groupBy("one", "two").applyInArrow(compare, "node bigint, parent bigint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` reachable. Every row of ``docs`` gives one row. Null, empty and
    wordless texts have fingerprint 0 and are linked like any other; a null ``doc_id`` is
    never a component's name unless the component has no other.
    """
    marked = reliable_checkpoint(fingerprints(docs, words_per_shingle))
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    named = classes.select("bits", "first_id", F.col("bits").alias("node"))
    links = reliable_checkpoint(near_links(named, radius).distinct())
    roots = flat_components(links)
    # The component's name is its smallest doc_id, over all of its fingerprints.
    placed = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(names, "root").select("bits", "component_id")
    return marked.join(placed, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(table(spark, folder, "documents"))
