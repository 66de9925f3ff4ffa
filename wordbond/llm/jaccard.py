"""Exact Jaccard join of documents as sets of word n-grams, through a token-group matrix.

Documents with equal sets become one set. Similar sets are put into groups, by one of their
rare n-grams at first and by what is connected later, and a group's union of n-grams bounds
the similarity that a set can have with any member: only groups that hold enough of the
set's n-grams are opened and compared member by member.

Two sets that are similar enough share several of their first n-grams in any fixed order.
The order puts rare n-grams first, by counts in a table of fixed size. So the matrix is read
for these n-grams alone. Where a set shares enough of them with a group, both are compared
by how many n-grams fall into each of a few ranges of hashes, which bounds what they can
share. Whole sets are only fetched for what is left. The first pass takes every set to one
group for each n-gram, which already connects large groups of near copies. The second pass
reads all groups, but only for n-grams whose holders are not yet connected: links inside a
component change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import ASCII_LOWER, table, utf8
from wordbond.llm.components import flat_components
from wordbond.llm.key_sums import stored
from wordbond.llm.wordhash import WordHasher, join_pair, mix
from wordbond.session import reliable_checkpoint

#: Counters of the table that tells frequent n-grams from rare ones.
SLOTS = 1 << 18
#: Sets in a group, and sets that are compared with a group at once, at most about this many.
GROUP = 256
#: Rare n-grams that a set must share with a group to be compared with it; one is enough for small sets.
SHARED = 4
#: Ranges of hashes in which n-grams are counted, and the count that stands for all larger ones.
RANGES, MANY = 128, 255


def shingle_sets(hasher: WordHasher, texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; all words together where they are fewer."""
    for words, counts in hasher.chunks([x.translate(ASCII_LOWER) for x in texts]):
        grams = words
        for k in range(1, size):
            grams = join_pair(grams[:-1], words[k:])
        end = 0
        for n in counts.tolist():
            start, end = end, end + n
            if n >= size:
                yield np.unique(grams[start : end - size + 1])
            elif n:
                yield np.array([xxhash.xxh64_intdigest(words[start:end].tobytes())], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(SLOTS)).astype(np.int64)


def frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For every slot, how many times over its n-grams are as frequent as an average slot's, as a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for grams in shingle_sets(hasher, utf8(batch.column("text")), size):
                np.add.at(counts, _slot(grams), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    sums = docs.select("text").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # SLOTS rows at most
    counts = np.zeros(SLOTS)
    counts[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return np.log2(np.maximum(counts / max(counts.mean(), 1), 1)).astype(np.uint8)


def described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_id`` (alike for equal sets), ``n_shingles``, ``rare`` and ``spread``.

    ``rare`` holds the first n-grams, of which similar sets share ``SHARED``. ``spread`` has a
    byte for each range of hashes, the number of n-grams in it.
    """
    classes = frequency_classes(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, lengths, rare, spread = [], [], [], []
            for grams in shingle_sets(hasher, utf8(batch.column("text")), size):
                needed = -(-len(grams) * percent // 100)
                order = np.lexsort((mix(grams), classes[_slot(grams)]))
                ids.append(xxhash.xxh64_intdigest(grams.tobytes()))
                lengths.append(len(grams))
                rare.append(grams[order[: len(grams) - needed + SHARED]].view(np.int64))
                in_range = np.bincount((grams // np.uint64(2**64 // RANGES)).astype(np.int64), minlength=RANGES)
                spread.append(np.minimum(in_range, MANY).astype(np.uint8).tobytes())
            columns = [batch.column("doc_id"), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(lengths, pa.int64())]
            columns += [pa.array(rare, pa.list_(pa.int64())), pa.array(spread, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles", "rare", "spread"])

    columns = "doc_id bigint, set_id bigint, n_shingles bigint, rare array<bigint>, spread binary"
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, columns), "described-sets")


def grouped(sets: DataFrame, key: Column) -> DataFrame:
    """``sets`` with a ``group`` for those that have the same ``key``, in parts of bounded size."""
    sets = sets.withColumn("key", key)
    large = sets.groupBy("key").count().where(F.col("count") > GROUP)
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.coalesce("count", F.lit(1)) / GROUP))
    return reliable_checkpoint(sets.join(large, "key", "left").withColumn("group", F.xxhash64("key", part)).drop("key", "count"))


def set_tokens(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``set_id`` and all n-grams, as bytes, of each of ``sets``, read from one document with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [grams.tobytes() for grams in shingle_sets(hasher, utf8(batch.column("text")), size)]
            ids = np.array([xxhash.xxh64_intdigest(x) for x in found], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found, pa.binary())], ["set_id", "tokens"])

    sets = stored(sets, "wanted-sets")  # Spark knows the size of a stored table, and moves no texts while it is small.
    chosen = sets.select(F.col("first_id").alias("chosen"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    packed = texts.mapInArrow(run, "set_id bigint, tokens binary")
    return stored(packed.join(sets.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "set-tokens")


def in_reach(rows: pa.Table, percent: int) -> pa.Table:
    """The asking sets of ``rows`` and the members of their group that may be similar to each other, by their ``spread``."""
    ids, asks, n = (rows.column(c).to_numpy() for c in ("set_id", "asks", "n"))
    counts = np.frombuffer(b"".join(rows.column("spread").to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int64)
    counts = np.where(counts == MANY, n[:, None], counts)
    members, keep = np.flatnonzero(~asks), np.zeros(len(asks), bool)
    most = counts[members].max(0, initial=0)
    for q in np.flatnonzero(asks):
        if 100 * np.minimum(counts[q], most).sum() >= percent * n[q]:
            shared = np.minimum(counts[q], counts[members]).sum(1)
            near = members[((100 + percent) * shared >= percent * (n[q] + n[members])) & (ids[members] != ids[q])]
            keep[near] = True
            keep[q] = len(near) > 0
    return rows.select(["group", "part", "set_id", "asks"]).filter(pa.array(keep))


def compare(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect the asking sets of ``rows`` with all members of the group they are similar to.

    A member linked to by several sets is linked once for each, but members that are
    already connected are not linked again.
    """
    ids, asks = rows.column("set_id").to_numpy(), rows.column("asks").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("tokens").to_pylist()]
    members = np.flatnonzero(~asks)
    sizes = np.array([len(sets[m]) for m in members])
    tokens = np.concatenate([sets[m] for m in members]) if len(members) else np.zeros(0, np.uint64)
    order = np.argsort(tokens, kind="stable")
    holder = np.repeat(np.arange(len(members)), sizes)[order]
    union, begin = np.unique(tokens[order], return_index=True)
    held = np.diff(begin, append=len(tokens))
    connected, links = np.arange(len(members)), []
    for q in np.flatnonzero(asks):
        own = sets[q]
        at = np.minimum(np.searchsorted(union, own), len(union) - 1) if len(union) else np.zeros(0, np.int64)
        at = at[union[at] == own] if len(at) else at
        if 100 * len(at) < percent * len(own):
            continue
        many = held[at]
        places = np.arange(many.sum()) + np.repeat(begin[at] - (np.cumsum(many) - many), many)
        shared = np.bincount(holder[places], minlength=len(members))
        near = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (ids[members] != ids[q]))
        parts = np.unique(connected[near])
        links += [(ids[q], ids[members[p]]) for p in parts]
        if len(parts) > 1:
            connected[np.isin(connected, parts)] = parts[0]
    node, parent = zip(*links) if links else ((), ())
    return pa.table({"node": pa.array(node, pa.int64()), "parent": pa.array(parent, pa.int64())})


def open_groups(docs: DataFrame, pairs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between each set of ``pairs`` (``set_id``, ``group``) and the members of its group."""
    pairs = reliable_checkpoint(pairs)
    parts = pairs.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    dealt = pairs.join(parts, "group").select("group", F.pmod(F.xxhash64("set_id"), "parts").alias("part"), "set_id", F.lit(True).alias("asks"))
    asked = members.select("group", "set_id").join(parts, "group")
    # A large number of asking sets is split; each part meets the whole group.
    asked = asked.select("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "set_id", F.lit(False).alias("asks"))
    rows = dealt.union(asked).join(members.select("set_id", "n", "spread"), "set_id")
    near = rows.groupBy("group", "part").applyInArrow(lambda rows: in_reach(rows, percent), "group bigint, part bigint, set_id bigint, asks boolean")
    rows = reliable_checkpoint(near)
    wanted = members.select("set_id", "first_id").join(rows.select("set_id").distinct(), "set_id", "left_semi")
    rows = rows.join(set_tokens(docs, wanted, size), "set_id")
    return rows.groupBy("group", "part").applyInArrow(lambda rows: compare(rows, percent), "node bigint, parent bigint")


def similar_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Connects documents whose sets of word n-grams overlap by ``percent`` or more of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable, for every row. A-Z count as lower case. Null, empty and blank texts have no
    n-gram and are linked with nothing; their component is their own ``doc_id``. Equal texts
    are always linked. Rows without ``doc_id`` take part but name a component only if it has no other.
    """
    rows = described(docs, words_per_shingle, percent)
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("rare").alias("rare"), F.first("spread").alias("spread"))
    # Changed words make n-grams that nothing else has, so similar sets rather agree in the last of their rare ones.
    last = F.element_at("rare", -1)
    members = grouped(sets, last)
    holders = members.select("set_id", "n", "group", F.explode("rare").alias("token"))
    least = holders.groupBy("token").agg(F.min("group").alias("least"), F.min("set_id").alias("one"), F.max("set_id").alias("two")).where("one <> two")
    holders = reliable_checkpoint(holders.join(least.select("token", "least"), "token"))
    # Sets of so many n-grams, and all that are similar to them, have more than SHARED in common.
    enough = (F.count(F.lit(1)) >= SHARED) | (F.first("n") * percent**2 < SHARED * 100**2)
    candidates = lambda shared: shared.groupBy("set_id", "group").agg(enough.alias("enough")).where("enough").select("set_id", "group")

    first = candidates(holders.select("set_id", F.col("least").alias("group"), "n"))
    links = reliable_checkpoint(open_groups(docs, first, members, words_per_shingle, percent))
    connected = reliable_checkpoint(flat_components(links))

    members = grouped(members.drop("group").join(connected.withColumnRenamed("node", "set_id"), "set_id", "left"), F.coalesce("root", last))
    placed = holders.select("token", "set_id", "n").join(members.select("set_id", "group", F.coalesce("root", "set_id").alias("root")), "set_id")
    apart = placed.groupBy("token").agg(F.min("root").alias("one"), F.max("root").alias("two")).where("one <> two").select("token")
    placed = reliable_checkpoint(placed.join(apart, "token", "left_semi"))
    matrix = placed.groupBy("token", "group").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.min("root").alias("one"), F.max("root").alias("two"))
    asking = placed.select("token", "set_id", "n", "root", F.col("group").alias("own"))
    fits = (100 * F.col("most_n") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least_n"))
    open_ = fits & (F.col("group") <= F.col("own")) & ((F.col("one") != F.col("root")) | (F.col("two") != F.col("root")))
    second = candidates(asking.join(matrix, "token").where(open_))
    links = reliable_checkpoint(links.union(open_groups(docs, second, members, words_per_shingle, percent)))

    named = sets.select("set_id", "first_id").join(flat_components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Dealt by size, not by set, so that the join can split the rows of a set with very many copies.
    placed = reliable_checkpoint(named.join(names, "root").select("set_id", "component_id").hint("rebalance"))
    return rows.join(placed, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return similar_groups(table(spark, folder, "documents"), words_per_shingle=3, percent=90)
