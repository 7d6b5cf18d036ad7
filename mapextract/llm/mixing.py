"""Mixing sources to target weights: every source is served in proportion to its weight until the budget is used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: A run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the queue of each source is cut into, so that no task orders a whole source.
PARTS = 4096


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``nth``, counted from 0 in a global order; no task sees more than its range of them."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store_and_reread(sorted_rows.withColumn("row", F.monotonically_increasing_id()))
    part, in_part = F.shiftright("row", 33), F.col("row").bitwiseAND(2**33 - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    # One row for each partition.
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "nth", F.col("start") + in_part
    ).drop("part", "start", "row")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the distinct sources by code point, null last."""
    ordered = in_order(sources.select("source").distinct(), F.asc_nulls_last("source"))
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    return ordered.select("source", dealt.alias("weight"))


def time_of_budget(sources: DataFrame, budget: float) -> float:
    """The virtual time at which the sources (most, weight) have together been served ``budget`` words.

    A source is served ``weight`` words in a unit of time until it has been served ``most``. Each step
    assumes that no more sources end; it never goes too far, and stops once none did.
    """
    time = 0.0
    while True:
        ended = F.col("most") <= F.col("weight") * time
        served, weight = sources.agg(F.sum(F.when(ended, F.col("most"))), F.sum(F.when(~ended, F.col("weight")))).first()
        if weight is None:
            return float("inf")
        later = (budget - (served or 0)) / weight
        if later <= time:
            return time
        time = later


def queue_by_weight(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Weighted fair queueing of all documents, sorted by virtual finish time.

    Each source queues its documents in a shuffled order, ``most_copies`` times over. A copy's finish
    time is the number of words up to its end in that queue over the weight of its source. In this order
    the mix is cut at ``share`` times the words of all documents. As the sources' totals tell at what
    time that budget is used, no running total over all documents is needed. The copy that a source is
    being served at that time is cut there, so a long document doesn't push a source off its target.
    A source whose copies are used up leaves its share to the others, by weight.

    Returns a row for each copy: doc_id, size, source_size, target, finish, words (what the mix takes of it, 0
    behind the cut), and copy and document, which tell copies and documents apart. A null text has no words. Documents without
    a source form one. Null and repeated ids, and repeated rows, are documents of their own. Equal input gives an equal mix.
    """
    text = F.col(text_col)
    key = F.xxhash64(F.lit(seed), F.col(id_col), text)
    sized = store_and_reread(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), key.alias("key"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(key, F.lit(PARTS)).cast("int").alias("part"),
        )
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    totals = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    dealt = cycled_weights(totals, weights)
    sources = store_and_reread(
        totals.join(dealt, totals["source"].eqNullSafe(dealt["source"])).select(
            totals["source"], "source_size", "weight", (F.col("source_size") * most_copies).alias("most")
        )
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(F.col("most").cast("double"), F.col("weight") * time_of_budget(sources, budget))
    sources = sources.withColumn("target", target)

    # What comes before a document: whole parts of its source's queue, then its own part up to it.
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).alias("p").join(
        sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
    ).select("p.source", "p.part", "start", "source_size", "weight", "target")
    in_part = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
    queued = sized.select(
        "*", F.row_number().over(in_part).alias("nth"),
        F.coalesce(F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"),
    )
    copies = queued.alias("q").join(
        starts.alias("p"), F.col("q.source").eqNullSafe(F.col("p.source")) & (F.col("q.part") == F.col("p.part"))
    ).select(
        "doc_id", "size", "source_size", "target", "weight", F.struct("q.source", "q.part", "nth").alias("document"),
        (F.col("start") + F.col("ahead")).alias("ahead"), F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))).alias("copy"),
    ).withColumn("ahead", F.col("ahead") + F.col("copy") * F.col("source_size"))
    room = F.round("target").cast("long") - F.col("ahead")
    return copies.select(
        "doc_id", "size", "source_size", "target", ((F.col("ahead") + F.col("size")) / F.col("weight")).alias("finish"),
        F.greatest(F.lit(0), F.least("size", room)).cast("long").alias("words"), "copy", "document",
    ).orderBy("finish", "document", "copy")


def words_taken(queue: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): what the mix takes of each document, over all its copies."""
    same = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    return queue.groupBy("document").agg(*same, F.sum("words").alias("taken")).drop("document")
