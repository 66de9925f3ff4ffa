"""Sums by 64-bit key over a whole corpus, returned to the blocks of text that asked.

A block is a row that stands for many documents. It asks with the distinct keys found in
its text and one or more values for each. Keys are dealt into shards by range, so a
very frequent key costs one entry a block and never gathers rows. Each shard adds up the
values of equal keys and answers every block in the block's own order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.llm.columns import shuffle_partitions
from wordbond.session import scratch_path

#: One row of a block, by column name.
Row = dict[str, object]


def new_block() -> int:
    return uuid.uuid4().int >> 65


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage and fixes its rows."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(values: np.ndarray) -> bytes:
    """Compressed 8-byte numbers: all first bytes first and so on, since most high bytes are alike."""
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes, kind: type = np.float64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys by the gaps between them, which are smaller."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def sums_by_key(blocks: DataFrame, ask: Callable[[Row], tuple[np.ndarray, list[np.ndarray]]], answer: str) -> DataFrame:
    """For every ``block``, the corpus-wide sums for the keys it asks about, as column ``answer``.

    ``ask`` gives a block's sorted distinct keys and its values for them, as arrays of
    doubles. ``read_answer`` turns the column into arrays in the order of the keys.
    """
    shards = shuffle_partitions(blocks.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, values = ask(row)
            cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
            spans = [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
            for s, a, b in spans:
                columns = [[s], [row["block"]], [pack_sorted(keys[a:b])], [[pack(v[a:b].astype(np.float64)) for v in values]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())))], ["shard", "block", "keys", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in parts.column("keys").to_pylist()]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        distinct, first, where = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        given = parts.column("sums").to_pylist()
        out = [np.zeros(len(where))]
        out[0][first] = 1
        for k in range(len(given[0])):
            out.append(np.bincount(where, np.concatenate([unpack(x[k]) for x in given]), len(distinct))[where])
        replies = [[pack(piece) for piece in pieces] for pieces in zip(*(np.split(x, ends) for x in out))]
        return pa.table({"block": parts.column("block"), "shard": parts.column("shard"), "sums": pa.array(replies, pa.list_(pa.binary()))})

    asked = blocks.mapInArrow(send, "shard int, block bigint, keys binary, sums array<binary>")
    replies = asked.groupBy("shard").applyInArrow(add, "block bigint, shard int, sums array<binary>")
    gathered = replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "sums"))).alias("parts"))
    return gathered.select("block", F.col("parts.sums").alias(answer))


def read_answer(column: object, values: int) -> list[np.ndarray]:
    """First an array that is 1 at keys this block is the first to hold, then the sums of each value."""
    parts = column or []
    return [np.concatenate([np.zeros(0), *(unpack(p[k]) for p in parts)]) for k in range(values + 1)]
