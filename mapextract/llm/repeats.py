"""Removing long byte strings that occur more than once in a corpus.

The suffixes of all texts are compared as in induced sorting, but only as far as the length
asked for. A sample of positions is chosen by content, so equal strings hold equal samples
at equal places. Spark's disk-backed shuffles bring the sampled suffixes' names together;
whether any other suffix has a twin follows from the sample after it. Only the few places
where that leaves doubt are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Bytes hashed at once; a longer text is cut into overlapping chunks of this size.
CHUNK = 1 << 20
_LETTERS = np.random.default_rng(2027).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    out, have = np.ones(n, np.uint64), 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, _WORD))
        have += more
    return out


_UP = _powers(_BASE, 2 * CHUNK)
_DOWN = _powers(pow(_BASE, -1, _WORD), 2 * CHUNK)


class Chunk:
    """Hashes of all substrings of some bytes, modulo 2**64, from one running sum."""

    def __init__(self, data: bytes):
        letters = np.frombuffer(data, np.uint8)
        self.n = len(letters)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_LETTERS[letters] * _UP[: self.n], out=self.sums[1:])

    def strings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _DOWN[start])

    def runs(self, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
        """First and last start, and sample, of each run of ``length``-byte strings with the same sample.

        The sample of a string is the smallest of its ``gram``-byte strings by hash, the first if
        tied, so it depends on the string alone. ``ends`` are the ends of the texts; no string
        crosses one.
        """
        span, starts = length - gram + 1, self.n - length + 1
        if starts <= 0:
            return (np.zeros(0, np.int64),) * 3
        hashes = mixed((self.sums[gram:] - self.sums[:-gram]) * _DOWN[: self.n - gram + 1])
        place = np.uint64((1 << 22) - 1)
        ranked = np.full(-(-len(hashes) // span) * span + span, np.uint64(_WORD - 1))
        ranked[: len(hashes)] = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        # The least of any `span` neighbours: of the end of one row and the start of the next.
        rows = ranked.reshape(-1, span)
        ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)[:starts]
        behind = np.minimum.accumulate(rows, axis=1).reshape(-1)[span - 1 : span - 1 + starts]
        sample = (np.minimum(ahead, behind) & place).astype(np.int64)
        for begin, end in zip(np.maximum(ends - length + 1, np.concatenate([[0], ends[:-1]])).tolist(), ends.tolist()):
            sample[begin:end] = -1
        cut = np.flatnonzero(np.diff(sample)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [starts]]) - 1
        real = sample[first] >= 0
        return first[real], last[real], sample[first[real]]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _longs(*names: str) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in names])


def _sampled(length: int, gram: int):
    schema = _longs("doc_id", "text_key", "first", "width", "sample", "name")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            ends = np.cumsum([len(part[3]) for part in held])
            chunk = Chunk(b"".join(part[3] for part in held))
            first, last, sample = chunk.runs(ends, length, gram)
            own = np.searchsorted(ends, first, side="right")
            shift = np.array([part[2] for part in held]) - np.concatenate([[0], ends[:-1]])
            # The name stands for the run's bytes and for where the sample lies in them.
            name = chunk.strings(first, last + length) + mixed((sample - first + 1).astype(np.uint64))
            return _batch(
                schema,
                [
                    pa.array([part[0] for part in held], pa.int64()).take(pa.array(own)),
                    np.array([part[1] for part in held])[own],
                    first + shift[own],
                    last - first + 1,
                    chunk.strings(sample, sample + gram).view(np.int64),
                    name.view(np.int64),
                ],
            )

        for batch in batches:
            for doc, key, text in zip(*(batch.column(i) for i in range(3))):
                data = text.as_buffer().to_pybytes()
                for at in range(0, len(data) - length + 1, CHUNK - length + 1):
                    part = data[at : at + CHUNK]
                    if held and size + len(part) > CHUNK:
                        yield flush()
                        held, size = [], 0
                    held.append((doc.as_py(), key.as_py(), at, part))
                    size += len(part)
        if held:
            yield flush()

    return runs


def _one_by_one(length: int):
    schema = _longs("doc_id", "text_key", "start", "n", "sample", "string")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, doubts in zip(*(batch.column(i) for i in range(4))):
                doc, key, data = doc.as_py(), key.as_py(), text.as_buffer().to_pybytes()
                chunks: dict[int, Chunk] = {}
                for doubt in sorted(doubts.as_py(), key=lambda d: d["first"]):
                    at = doubt["first"] // CHUNK
                    if at not in chunks:
                        chunks = {at: Chunk(data[at * CHUNK : (at + 2) * CHUNK])}
                    start = np.arange(doubt["first"], doubt["first"] + doubt["width"])
                    local = start - at * CHUNK
                    same = np.ones(len(start), np.int64)
                    yield _batch(
                        schema,
                        [
                            pa.array([doc] * len(start), pa.int64()), same * key, start, same * doubt["n"],
                            same * (doubt["sample"] & 0xFFFFFFFF), chunks[at].strings(local, local + length).view(np.int64),
                        ],
                    )

    return strings


def repeated_spans(texts: DataFrame, length: int = 400, gram: int = 256) -> DataFrame:
    """Every start of a ``length``-byte string that also starts elsewhere, as runs of starts.

    ``texts`` has doc_id, text_key and text; rows equal in all of them are copies of each
    other, so their strings do repeat. Returns doc_id, text_key, first, width.
    """
    names = [f"{c} long" for c in ("doc_id", "text_key", "first", "width", "sample", "name")]
    runs = store_and_reread(
        texts.where(F.octet_length("text") >= length).mapInArrow(_sampled(length, gram), ", ".join(names))
    )
    named = runs.groupBy("sample", "name").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("doc_id", "text_key", "first", "width")]
    )
    shared = named.groupBy("sample").agg(F.sum("n").alias("uses"), F.min("n").alias("least")).where("uses > 1")
    named = store_and_reread(named.join(shared, "sample"))
    certain = store_and_reread(
        runs.join(named.where("n > 1").select("sample", "name"), ["sample", "name"]).select("doc_id", "text_key", "first", "width")
    )
    # One run of each name stands for all; the strings in it are compared with those of the other names.
    doubts = (
        named.where("least = 1")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("first", "width", "n", "sample")).alias("doubts"))
    )
    doubtful = texts.join(doubts, _same(texts, doubts)).select(
        texts["doc_id"], texts["text_key"], texts["text"], doubts["doubts"]
    )
    fields = [f"{c} long" for c in ("doc_id", "text_key", "start", "n", "sample", "string")]
    strings = store_and_reread(doubtful.mapInArrow(_one_by_one(length), ", ".join(fields)))
    twice = strings.groupBy("sample", "string").agg(F.sum("n").alias("uses")).where("uses > 1")
    found = strings.where("n = 1").join(twice, ["sample", "string"])
    return certain.union(store_and_reread(found.select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("width"))))


def _same(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 256) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string starting at two places or more.

    Strings count as the input has them, may overlap, and never cross documents. All
    their copies are cut, the first too. A null text is empty. Ids may be null or repeated:
    each row gives one row. Other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs cut), spans (start and end of
    each), kept (the rest, joined, as bytes).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Tells texts apart that share an id; short, as it goes with every sample.
    text_key = F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key"), text.alias("text"))
    spans = repeated_spans(texts, length, gram).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "width")).alias("found")
    )
    rows = texts.join(spans, _same(texts, spans), "left").select(texts["doc_id"], texts["text"], spans["found"])
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(i) for i in range(3))):
                data, kept, spans, done = text.as_buffer().to_pybytes(), [], [], 0
                for first, width in sorted((f["first"], f["width"]) for f in found.as_py() or ()):
                    end = first + width - 1 + length
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([first, end])
                for first, end in spans:
                    kept.append(data[done:first])
                    done = end
                kept.append(data[done:])
                removed = sum(end - first for first, end in spans)
                out.append((doc.as_py(), len(data), removed, len(spans), spans, b"".join(kept)))
            if out:
                yield _batch(schema, list(zip(*out)))

    return rows.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary"
    )
