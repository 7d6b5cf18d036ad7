"""Files of token ids in ascending document order, packed with Simple-8b."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapextract.llm.encoding import encoder

#: Ids in a block. Each block starts with a new word, whose index is stored.
BLOCK = 1024
#: Ids in a word and bits of each, by selector (the word's highest 4 bits).
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
#: The narrowest selector of each number below 2**16.
_SMALL = sum((np.arange(1 << 16) >> bits > 0).astype(np.uint8) for bits in WIDTHS)
#: This selector says that the next word is one id of more than 60 bits.
ESCAPE = 15
#: Ids that a file's row holds, about; a document is never split between rows.
ROW_IDS = 1 << 20

FILE_SCHEMA = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, offsets binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids into 64-bit words; returns the words and each block's first word."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    wide = BLOCK + COUNTS[0]
    padded = np.zeros((blocks, wide), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[: len(ids)] = ids
    padded[:, :BLOCK] = full.reshape(blocks, BLOCK)
    # The narrowest selector width of each id, and from it the most ids that fit into a word at each place.
    width = np.zeros(padded.shape, np.uint8)
    if ids.max() < len(_SMALL):
        width = _SMALL[padded]
    else:
        for bits in WIDTHS:
            width += padded >= np.uint64(1 << bits)
    selector = np.full(padded.shape, len(WIDTHS) - 1, np.uint8)
    runs = {1: width}
    span = 1
    while span * 2 <= COUNTS[0]:
        last = runs[span]
        runs[span * 2] = np.maximum(last, np.pad(last[:, span:], ((0, 0), (0, span))))
        span *= 2
    for s in range(len(COUNTS) - 2, -1, -1):
        count = COUNTS[s]
        span = 1 << (count.bit_length() - 1)
        shift = count - span
        most = runs[span] if not shift else np.maximum(runs[span], np.pad(runs[span][:, shift:], ((0, 0), (0, shift))))
        selector[most <= s] = s
    selector[width == len(WIDTHS)] = ESCAPE
    # Walk all blocks at once, a word at a time.
    steps = np.ones(16, np.int64)
    steps[: len(COUNTS)] = COUNTS
    at = np.zeros(blocks, np.int64)
    rows = np.arange(blocks)
    starts = []
    while len(rows):
        starts.append(rows * wide + at[rows])
        at[rows] += steps[selector[rows, at[rows]]]
        rows = rows[at[rows] < BLOCK]
    start = np.sort(np.concatenate(starts))
    chosen = selector.reshape(-1)[start]
    values = padded.reshape(-1)
    place = np.arange(len(start)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(start) + int((chosen == ESCAPE).sum()), np.uint64)
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(chosen == s)
        first = start[own]
        for k in range(count if len(own) else 0):
            packed[own] |= values[first + k] << np.uint64(k * bits)
    words[place] = packed
    escaped = chosen == ESCAPE
    words[place[escaped] + 1] = values[start[escaped]]
    return words, place[np.searchsorted(start, np.arange(blocks) * wide)].astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words; all words of a selector are decoded at once."""
    out = np.zeros(len(offsets) * BLOCK + COUNTS[0], np.uint64)
    if not len(words):
        return out[:n]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    # An escaped id may look like any selector: find the true ones from left to right where there are any.
    raw = np.zeros(len(words), bool)
    last = -1
    for i in np.flatnonzero(chosen == ESCAPE).tolist():
        if i != last:
            last = i + 1
            raw[last] = True
    counts = np.ones(16, np.int64)
    counts[: len(COUNTS)] = COUNTS
    length = np.where(raw, 0, counts[chosen])
    before = np.cumsum(length) - length
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    start = before - before[offsets][block] + block * BLOCK
    for s, (count, bits) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero((chosen == s) & ~raw)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            at = start[own] + k
            inside = at < (block[own] + 1) * BLOCK
            out[at[inside]] = ((words[own] >> np.uint64(k * bits)) & mask)[inside]
    escaped = np.flatnonzero(raw)
    out[start[escaped - 1]] = words[escaped]
    return out[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` in ascending document order.

    Each file is a Parquet file whose rows hold whole documents: their ids and lengths,
    the packed words, and the first word of each block of 1,024 token ids. ``part``
    numbers the files in document order, and ``before`` counts the file's earlier ids. A null text is empty, so it has the end id
    alone. Null document ids come first; equal ones are ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        codes, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def row(before: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
            words, offsets = pack(np.frombuffer(b"".join(texts), "<u4"))
            lengths = [len(t) // 4 for t in texts]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.array([sum(lengths)], pa.int64()),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    pa.array([offsets.astype("<u4").tobytes()], pa.binary()),
                ],
                ["part", "before", "n_ids", "doc_ids", "lengths", "words", "offsets"],
            )

        ids, texts, held, before = [], [], 0, 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                texts.append(codes.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= ROW_IDS:
                    yield row(before, ids, texts)
                    ids, texts, held, before = [], [], 0, before + held
        if ids:
            yield row(before, ids, texts)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "uncompressed")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 and its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4"), int(ends[-1]))
                raw = ids.astype("<u4").tobytes()
                texts = [raw[4 * (e - n) : 4 * e] for n, e in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    return (
        rows.join(F.broadcast(starts), "part")
        .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "words", "offsets")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    )
