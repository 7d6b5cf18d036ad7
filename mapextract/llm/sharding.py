"""Split documents into shards of near-equal bytes, keeping equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Rows that one task numbers, about.
ROWS_PER_RUN = 50_000


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part of each item, by Karmarkar-Karp differencing.

    Every item starts as a partition of its own with one filled part. The two
    partitions whose parts differ most are merged again and again, the fullest part
    of one with the emptiest of the other, until one partition is left.
    """
    heap = [(-size, i, [(0, None)] * (parts - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted(
            ((x + y, q if p is None else p if q is None else (p, q)) for (x, p), (y, q) in zip(a, reversed(b))),
            key=lambda part: part[0],
        )
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], order, merged))
    out = [0] * len(sizes)
    for part, (_, tree) in enumerate(heap[0][2] if heap else []):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                out[node] = part
    return out


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, bundles: int = 8192, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row a shard and a gapless slot in it; rows of equal text share a shard.

    Groups of equal text are the indivisible items. Those above a ``bundles``-th of all
    bytes are items of their own; the others are bundled by hash. So the differencing
    sees at most ``2 * bundles`` items whatever the corpus holds, and the bundles are
    small enough to even out what the large groups leave uneven.

    A row counts its UTF-8 bytes plus 1. A null text has no bytes; null texts form one
    group. A null or repeated id is a row like any other. Other columns are ignored.

    Returns id, size, text_crc32, shard, slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store_and_reread(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(F.col(text_col)).alias("text_key"),
        )
    )
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    total = groups.agg(F.sum("size").alias("size"), F.sum("n").alias("n")).first()
    bundle = F.pmod(F.hash("text_key"), F.lit(bundles))
    large = F.col("size") * bundles > F.lit(total["size"] or 0)
    items = (
        groups.groupBy(F.when(large, F.col("text_key")).alias("text_key"), F.when(~large, bundle).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "text_key", "bundle")
        .collect()
    )
    parts = difference([i["size"] for i in items], shards)
    placed = spark.createDataFrame(
        [(i["text_key"], i["bundle"], s) for i, s in zip(items, parts)], "text_key long, bundle int, shard int"
    )
    # Both maps hold at most `bundles` rows.
    alone = placed.where("bundle IS NULL").select("text_key", F.col("shard").alias("own_shard"))
    bundled = placed.where("text_key IS NULL").select("bundle", "shard")
    runs = 1 + (total["n"] or 0) // (shards * ROWS_PER_RUN)
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(alone), "text_key", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "shard"))
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sharded.groupBy("shard", "run")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    in_run = Window.partitionBy("shard", "run").orderBy("doc_id", "text_key")
    return (
        sharded.withColumn("nth", F.row_number().over(in_run) - 1)
        .join(starts, ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    )
