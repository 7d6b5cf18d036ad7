"""Finding benchmark items in a corpus, also reworded, by latent semantic search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Words are known by 16-bit hashes. The term space of the latent model folds these once more.
TERMS = 1 << 15
#: Dimensions of the latent space.
RANK = 32
#: Words in a step; a passage is two steps, so each word is in two passages.
STEP = 16
#: Benchmark passages compared at once.
BLOCK = 20_000
#: Bytes of text hashed at once.
CHUNK = 1 << 20

_random = np.random.default_rng(11)
_inside = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: A number for each byte at each place in a word; letters' cases are alike, and bytes between words are 0.
_letters = _random.integers(1, 1 << 32, (64, 256), dtype=np.uint32) * _inside.astype(np.uint32)
_letters[:, 65:91] = _letters[:, 97:123]
_letters = _letters.reshape(-1)


def _hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 16-bit hash of each word, and where it starts."""
    letters = np.frombuffer(data, np.uint8)
    inside = _inside[letters]
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    starts = np.concatenate([[0], starts]) if len(inside) and inside[0] else starts
    if not len(starts):
        return np.zeros(0, np.uint16), starts
    first = int(starts[0])
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(first, len(letters), dtype=np.uint32) - np.repeat(starts.astype(np.uint32), lengths)
    sums = np.add.reduceat(_letters[(place & np.uint32(63)) << np.uint32(8) | letters[first:]], starts - first)
    return ((sums ^ (sums >> np.uint32(15))) * np.uint32(2654435769) >> np.uint32(16)).astype(np.uint16), starts


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The hashes of each text's words; ASCII case and punctuation do not count.

    Short texts are hashed together. Long ones are hashed in chunks cut at a space.
    """
    out, held, size = [], [], 0

    def flush() -> None:
        if held:
            hashes, starts = _hashes(b" ".join(held))
            ends = np.cumsum([len(t) + 1 for t in held])
            out.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
            held.clear()

    for text in texts:
        if size + len(text) > CHUNK:
            flush()
            size = 0
        if len(text) <= CHUNK:
            held.append(text)
            size += len(text)
            continue
        parts, at = [], 0
        while at < len(text):
            end = at + CHUNK
            end = text.rfind(b" ", at, end) + 1 if end < len(text) and b" " in text[at:end] else end
            parts.append(_hashes(text[at:end])[0])
            at = end
        out.append(np.concatenate(parts))
    flush()
    return out


def common_subsequence(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, a row of the table at a time as bits of one number."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        match = row & places.get(y, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class Passages:
    """The words of some documents in steps, and sums over passages: a step and the next of its document."""

    def __init__(self, documents: list[np.ndarray]):
        counts = np.array([len(w) for w in documents])
        steps = -(-counts // STEP)
        ends = np.cumsum(steps)
        own = np.repeat(np.arange(len(documents)), steps)
        self.words = np.concatenate(documents)
        self.begins = np.concatenate([[0], np.cumsum(counts)])
        self.starts = self.begins[own] + (np.arange(len(own)) - (ends - steps)[own]) * STEP
        self.last = np.zeros(len(own), bool)
        self.last[ends - 1] = True
        place = self.starts[:, None] + np.arange(STEP)
        self.filled = place < self.begins[own + 1][:, None]
        self.places = np.minimum(place, len(self.words) - 1)
        self.terms = np.where(self.filled, self.words[self.places] >> 1, TERMS).astype(np.int32)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sums of the table's rows for the terms; the row after the last term is zero."""
        total = table[self.terms[:, 0]]
        for column in range(1, STEP):
            total += table[self.terms[:, column]]
        return self.joined(total, np.add)

    def joined(self, steps: np.ndarray, join: np.ufunc) -> np.ndarray:
        after = np.zeros_like(steps)
        after[:-1] = steps[1:]
        after[self.last] = 0
        return join(steps, after)

    def bits(self) -> np.ndarray:
        """Each passage's words as a set of 256 bits."""
        bit = self.words[self.places].astype(np.uint64) & np.uint64(255)
        value = np.where(self.filled, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0))
        lanes = [np.bitwise_or.reduce(np.where(bit >> np.uint64(6) == lane, value, np.uint64(0)), axis=1) for lane in range(4)]
        return self.joined(np.stack(lanes, axis=1), np.bitwise_or)


def _padded(table: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.zeros_like(table[:1])])


def _groups(batches: Iterator[pa.RecordBatch], words_at_once: int = 1 << 18):
    """Documents with words, with their row's first columns, in groups of bounded size."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
            words = np.frombuffer(row[-1].as_buffer() or b"", np.uint16)
            if len(words):
                held.append((*(c.as_py() for c in row[:-1]), words))
                size += len(words)
            if size >= words_at_once:
                yield held
                held, size = [], 0
    if held:
        yield held


def latent_terms(passages: DataFrame) -> np.ndarray:
    """The weight of each term in each latent dimension, scaled to unit variance.

    A randomised decomposition of the TF-IDF passages: one pass counts terms, one multiplies
    the passage matrix and its transpose with a random matrix. Tasks send sums of fixed
    size, which are added up block by block, so nothing here grows with the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS, np.int64)
        for batch in batches:
            for words in batch.column(0):
                seen += np.bincount(np.frombuffer(words.as_buffer() or b"", np.uint16) >> 1, minlength=TERMS)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    words = passages.select("words")
    counts = words.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(TERMS)
    seen[counts["term"].to_numpy(np.int64)] = counts["n"]
    # Each of n words of the corpus starts a step with this chance.
    weight = np.log(1 + max(seen.sum(), 1) / (STEP * (1 + seen))).astype(np.float32)
    test = np.random.default_rng(5).standard_normal((TERMS, RANK)).astype(np.float32)
    projected = test * weight[:, None]
    shared = passages.sparkSession.sparkContext.broadcast((weight, projected))
    width = 1024

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, projected = shared.value
        squares, projected = _padded(weight**2), _padded(projected)
        total = np.zeros((RANK, TERMS + 1))
        for group in _groups(batches):
            passages = Passages([g[-1] for g in group])
            rows = passages.sums(projected) / passages.sums(squares)[:, None]
            back = rows.copy()  # a step's words are in its own passage and in the one before
            back[1:] += np.where(passages.last[:-1, None], 0, rows[:-1])
            terms = passages.terms.reshape(-1)
            for k in range(RANK):
                total[k] += np.bincount(terms, np.repeat(back[:, k], STEP), TERMS + 1)
        total = total.T[:TERMS].astype(np.float32)
        total *= weight[:, None]
        blocks = [total[at : at + width].tobytes() for at in range(0, TERMS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks)], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()])], ["block", "sums"]
            )

    parts = words.mapInArrow(multiply, "block int, sums binary").repartition(TERMS // width, "block")
    sums = np.zeros((TERMS, RANK))
    for row in parts.mapInArrow(add, "block int, sums binary").collect():
        sums[row["block"] * width : (row["block"] + 1) * width] = np.frombuffer(row["sums"]).reshape(-1, RANK)
    # From the product and the test matrix alone: the leading directions and their strengths.
    inner = test.T.astype(np.float64) @ sums
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > max(values.max(), 0) * 1e-9
    directions, strength, _ = np.linalg.svd(sums @ vectors[:, good] / np.sqrt(values[good]), full_matrices=False)
    good = strength > (strength[0] if len(strength) else 0) * 1e-6
    return (directions[:, good] / strength[good] * weight[:, None]).astype(np.float32)


def find_leaks(docs: DataFrame, benchmark: DataFrame, exact: float = 0.9, reworded: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, overlap, answer, text_key, n_chars.

    Passages near a piece of an item in latent space are candidates. ``overlap`` is the share
    of the item's words that the text around the passage has in the same order, and
    ``answer`` that share for the item's last quarter, where a question's answer stands. An item counts
    as leaked from an overlap of ``exact``, or of ``reworded`` with four fifths of the answer.
    Items under half a step long have too little to place them in latent space, so all
    passages are their candidates.

    The items are a stated query set, read in blocks. Null or wordless texts and items match
    nothing. Null or repeated ids are kept as they are; rows are not repeated. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                hashed = word_hashes([t.as_buffer().to_pybytes() for t in rows.column(3)])
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array([h.tobytes() for h in hashed], pa.binary())], names)

    names = ["doc_id", "text_key", "n_chars", "words"]
    passages = store_and_reread(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
            F.length(text).cast("long").alias("n_chars"), text.alias("text"),
        ).mapInArrow(words, "doc_id long, text_key long, n_chars long, words binary")
    )
    latent = latent_terms(passages)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    found, block = None, []
    for item in items.toLocalIterator():
        hashed = word_hashes([item["text"].encode()])[0]
        if len(hashed):
            block.append((item["item_id"], hashed))
        if len(block) == BLOCK:
            more = _search(passages, latent, block, exact, reworded)
            found, block = (more if found is None else found.union(more)), []
    if block or found is None:
        more = _search(passages, latent, block, exact, reworded)
        found = more if found is None else found.union(more)
    return found


def _search(passages: DataFrame, latent: np.ndarray, items: list, exact: float, reworded: float) -> DataFrame:
    pieces = [
        (i, words[at : at + 2 * STEP])
        for i, (_, words) in enumerate(items)
        for at in range(0, max(1, len(words) - STEP), STEP)
    ]
    shared = passages.sparkSession.sparkContext.broadcast((latent, items, pieces))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("overlap", pa.float64()),
         ("answer", pa.float64()), ("text_key", pa.int64()), ("n_chars", pa.int64())]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, items, pieces = shared.value
        if not pieces:
            return
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        targets = unit(np.stack([latent[words >> 1].sum(axis=0) for _, words in pieces])).T
        sizes = np.array([len(words) for _, words in pieces])
        # A passage with the whole piece and other words has about this share of its direction.
        least = np.where(sizes < STEP // 2, -2, 0.5 * np.sqrt(np.minimum(sizes, 2 * STEP) / (2 * STEP))).astype(np.float32)
        piece_bits = np.concatenate([Passages([words]).bits()[:1] for _, words in pieces])
        # Half of a piece's words must be in the passage at all before their order is looked at.
        distinct = np.array([len(np.unique(words)) for _, words in pieces])
        enough = np.bitwise_count(piece_bits).sum(axis=1) - distinct / 2
        table = _padded(latent)
        for group in _groups(batches):
            passages = Passages([g[-1] for g in group])
            rows, bits = unit(passages.sums(table)), passages.bits()
            pairs = []
            for at in range(0, len(rows), 1 << 12):
                close = rows[at : at + (1 << 12)] @ targets
                passage, piece = np.nonzero(close >= least)
                shared_bits = np.bitwise_count(bits[at + passage] & piece_bits[piece]).sum(axis=1)
                good = shared_bits >= enough[piece]
                passage, piece = passage[good], piece[good]
                pairs += zip((at + passage).tolist(), piece.tolist(), close[passage, piece].tolist())
            best: dict[tuple[int, int], tuple] = {}
            words, begins = passages.words, passages.begins
            for passage, piece, close in pairs:
                start = int(passages.starts[passage])
                own = int(np.searchsorted(begins, start, side="right")) - 1
                item = pieces[piece][0]
                target = items[item][1].tolist()
                around = words[max(start - len(target), begins[own]) : min(start + 2 * STEP + len(target), begins[own + 1])]
                around = around.tolist()
                overlap = common_subsequence(target, around) / len(target)
                if overlap >= reworded:
                    answer = target[-max(1, len(target) // 4) :]
                    share = common_subsequence(answer, around) / len(answer)
                    if overlap >= exact or share >= 0.8:
                        new = (overlap, share, close)
                        best[own, item] = max(new, best.get((own, item), new))
            out = [
                (group[own][0], items[item][0], close, overlap, share, group[own][1], group[own][2])
                for (own, item), (overlap, share, close) in best.items()
            ]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema
                )

    return passages.mapInArrow(
        search,
        "doc_id long, item_id long, similarity double, overlap double, answer double, text_key long, n_chars long",
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents without any benchmark item, with all their columns; equal texts go together."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = store_and_reread(
        find_leaks(docs, benchmark, **limits).select(F.col("text_key").alias("_key"), F.col("n_chars").alias("_size")).distinct()
    )
    return docs.join(found, (F.xxhash64(text) == F.col("_key")) & (F.length(text) == F.col("_size")), "left_anti")
