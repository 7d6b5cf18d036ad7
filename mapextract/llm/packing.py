"""Packing documents into token sequences of one length, by concatenating and cutting."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapextract.llm.encoding import encoder
from mapextract.sources.storage import scratch_path

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Lay all documents end to end and cut the stream every ``length`` ids.

    The first pass encodes each partition and stores its ids with running totals. A prefix
    sum over the partitions' totals then gives every document its place in the whole stream,
    so the second pass cuts each document by itself: a document that crosses the end of
    a sequence leaves one record on either side. Only the last sequence needs padding.

    A null or empty text has the end id alone. Ids may be null or repeated; each row is a
    document. Other columns are ignored.

    Returns a row for each piece: doc_id, start (ids of the document before the piece),
    length, ids_crc32, doc_tokens, sequence_id, offset in the sequence, and the ids
    (unsigned 32-bit, little-endian).
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        codes, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):  # bounds the ids held at once
                rows = batch.slice(at, 1024)
                texts = [codes.encode(t.as_py() or "") + end for t in rows.column(1)]
                sizes = np.array([len(t) // 4 for t in texts], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(len(texts), part), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "part", "before", "n", "ids"],
                )

    schema = "doc_id long, part int, before long, n long, ids binary"
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(encode, schema)
        .write.option("compression", "zstd")
        .parquet(path)
    )
    tokens = spark.read.schema(schema).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = tokens.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                out = []
                for row in batch.slice(at, 1024).to_pylist():
                    place, done = row["place"], 0
                    while done < row["n"]:
                        offset = (place + done) % length
                        size = min(length - offset, row["n"] - done)
                        ids = row["ids"][4 * done : 4 * (done + size)]
                        out.append(
                            (row["doc_id"], done, size, zlib.crc32(ids), row["n"], (place + done) // length, offset, ids)
                        )
                        done += size
                columns = zip(pa_schema, zip(*out)) if out else []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for f, c in columns], schema=pa_schema)

    pa_schema = pa.schema(
        [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECES.split(", ")]
    )
    return (
        tokens.join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("part_start") + F.col("before")).alias("place"), "n", "ids")
        .mapInArrow(cut, PIECES)
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Join pieces to whole sequences: sequence_id, n_tokens and the ids as one binary value."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids"),
    )
