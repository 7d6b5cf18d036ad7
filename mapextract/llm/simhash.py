"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.operators.components import connected_components
from mapextract.sources.storage import store_and_reread

#: Shingles hashed at once, which bounds the memory that a very long text takes.
STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: a bit is set if more than half of the hashes have it.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and white space alone. Fewer
    words than a shingle has make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), STEP):
        pairs = zip(starts[at : at + STEP], ends[at : at + STEP])
        hashes = np.array([digest(joined[i:j], seed) for i, j in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, print long")


def linked(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart, directly or by others.

    Each fingerprint is sent to all values within half the distance of it. Two that are close
    enough meet at some value between them. All that meet at a value are linked to the
    smallest there, which keeps the links linear in the fingerprints, and checked.
    """
    if max_bits % 2:
        raise ValueError("an even distance is needed: what meets halfway is then close enough to link")
    near = [sum(1 << i for i in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in near])
    sent = prints.select("print").distinct().select("print", F.explode(masks).alias("mask"))
    sent = sent.select(F.col("print").bitwiseXOR(F.col("mask")).alias("variant"), "print")
    # At most len(near) different fingerprints lie within half the distance of a value.
    met = sent.groupBy("variant").agg(F.min("print").alias("b"), F.collect_list("print").alias("prints"))
    pairs = met.where(F.size("prints") > 1).select(F.explode("prints").alias("a"), "b").where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to, the document's own included.
    Null, empty and blank texts have fingerprint zero, which links like any other. Rows
    with a null doc_id are kept; component_id is null only if all ids of a component are.
    Other columns are ignored.
    """
    prints = store_and_reread(fingerprints(docs, shingle))
    first = store_and_reread(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    roots = connected_components(linked(first, max_bits)).withColumnRenamed("node", "print")
    rooted = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(least, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with all its columns.

    Of rows that share that id, one stays. Rows without a doc_id can't be told apart by it, so they stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))
