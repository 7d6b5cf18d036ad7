"""Choosing text like a target corpus by the difference of two language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Weight of the shorter context in each estimate.
PRIOR = 8.0
#: Words that a block of texts holds, and keys that are counted at once: what a task needs in memory.
#: Raise it for corpora above some 100 GB, as each block sends a row to each bucket of keys.
BLOCK = 1 << 20
#: Bytes of a text that are split into words at once.
STEP = 1 << 20
#: Buckets of keys, at least.
BUCKETS = 32
#: Stands before the first word of a text.
START = 0
#: The kinds of keys.
PAIR, WORD, CONTEXT = 0, 1, 2
SPACE = b" \t\n\x0b\f\r"

BLOCKS = "block long, row binary, doc_id array<long>, size array<long>, vocabulary binary, words binary"
TOTALS = "bucket int, block long, n binary, n_target binary, vocabulary long"
SUMS = "row long, doc_id long, n_tokens long, target_loss double, background_loss double"


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second, and so on: sorted or small ones become short."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Hashes(dict):
    """Words' hashes, found when first asked for."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word) or 1
        return found


def word_hashes(text: str | None, known: _Hashes, step: int) -> Iterator[np.ndarray]:
    """The hashes of a text's words in order, without regard to case, about ``step`` bytes at a time."""
    data, at = (text or "").lower().encode(), 0
    while at < len(data):
        end = at + step
        while end < len(data) and data[end] not in SPACE:
            end += 1
        words = data[at:end].split()
        if len(known) > BLOCK:
            known.clear()
        yield np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        at = end


def in_blocks(batches: Iterator[pa.RecordBatch], most: int, step: int) -> Iterator[pa.RecordBatch]:
    """Gathers texts (row, doc_id, text) into blocks of about ``most`` words.

    Each part of a text begins with the word before it, which is START for the first.
    """
    known, parts, held, made = _Hashes(), [], 0, 0
    first_block = TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        rows, ids, words = zip(*parts)
        vocabulary, at = np.unique(np.concatenate(words), return_inverse=True)
        return pa.RecordBatch.from_pydict(
            {
                "block": [first_block + made],
                "row": [np.array(rows, np.int64).tobytes()],
                "doc_id": pa.array([ids], pa.list_(pa.int64())),
                "size": pa.array([[len(w) for w in words]], pa.list_(pa.int64())),
                "vocabulary": [_packed(vocabulary)],
                "words": [_packed(at.astype(np.uint32))],
            }
        )

    for batch in batches:
        for row, doc_id, text in zip(*batch.columns):
            before, about = np.array([START], np.uint64), (row.as_py(), doc_id.as_py())
            empty = True
            for words in word_hashes(text.as_py(), known, step):
                if len(words):
                    parts.append((*about, np.concatenate([before, words])))
                    before, empty, held = words[-1:], False, held + len(words)
                if held >= most:
                    yield block()
                    parts, held, made = [], 0, made + 1
            if empty:
                parts.append((*about, before))
                held += 1
    if parts:
        yield block()


def _mixed(keys: np.ndarray, kind: int) -> np.ndarray:
    """Well spread keys, whose last two bits tell their kind."""
    mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(3) | np.uint64(kind)


class Grams:
    """What a block asks the corpus about: its pairs of words, words, and words before another, each with a key."""

    def __init__(self, size: list[int], vocabulary: bytes, words: bytes):
        self.size, known, words = np.array(size, np.int64), _unpacked(vocabulary, np.uint64), _unpacked(words, np.uint32)
        leads = np.zeros(len(words), bool)
        leads[np.cumsum(self.size) - self.size] = True
        second = np.flatnonzero(~leads)
        #: The part of a text that each pair is in.
        self.part = np.repeat(np.arange(len(self.size)), self.size - 1)
        first, second = words[second - 1], words[second]
        pairs, pair = np.unique(first * np.uint64(len(known)) + second, return_inverse=True)
        before, after = known[pairs // np.uint64(len(known))], known[pairs % np.uint64(len(known))]
        hashes = (before * np.uint64(0x9E3779B97F4A7C15)) ^ after
        keys = np.concatenate([_mixed(hashes, PAIR), _mixed(known, WORD), _mixed(known, CONTEXT)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        #: Where each pair, its second word and its first are among the keys before sorting.
        self.uses = pair, len(pairs) + second.astype(np.int64), len(pairs) + len(known) + first.astype(np.int64)

    def count(self, counts: np.ndarray) -> np.ndarray:
        """How often each key occurs in the parts that count."""
        weight = counts[self.part]
        return sum(np.bincount(use, weight, len(self.keys)) for use in self.uses)[self.order].astype(np.uint32)

    def totals(self, n: np.ndarray) -> list[np.ndarray]:
        """The totals of each pair, of its second word and of its first before any, from those of the keys."""
        unsorted = np.empty_like(n)
        unsorted[self.order] = n
        return [unsorted[use] for use in self.uses]


def _edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of sorted keys begins, and the end of the last."""
    starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def target_parts(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Which parts of each block belong to the target's documents (``target``), and how many words they hold (``n_target``).

    Only ids are joined here, so no text moves.
    """
    parts = blocks.select("block", F.posexplode(F.arrays_zip("doc_id", "size")).alias("at", "part"))
    parts = parts.select("block", "at", "part.doc_id", (F.col("part.size") - 1).alias("n"))
    return (
        parts.join(targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list("at")).alias("target"), F.sum("n").alias("n_target"))
    )


def corpus_totals(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, how often its keys occur in all texts and in the target's, by bucket of keys.

    A block sends each of its keys once, with its count, so a pair that is in every text
    is no more than one entry for each block. ``vocabulary`` sums to the number of different words.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, target, *texts in zip(*[c.to_pylist() for c in batch.columns]):
                grams = Grams(*texts)
                wanted = np.zeros(len(grams.size), bool)
                wanted[np.array(target or [], int)] = True
                every, wanted, edges = grams.count(np.ones_like(wanted)), grams.count(wanted), _edges(grams.keys, buckets)
                used = np.flatnonzero(np.diff(edges))
                slices = lambda values: [values[edges[b] : edges[b + 1]] for b in used]
                cut = lambda values: pa.array([_packed(v) for v in slices(values)], pa.binary())
                steps = [_packed(np.diff(v, prepend=np.uint64(0))) for v in slices(grams.keys)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(used, pa.int32()),
                        "block": np.full(len(used), block),
                        "keys": pa.array(steps, pa.binary()),
                        "n": cut(every),
                        "n_target": cut(wanted),
                    }
                )

    def add(asked: pa.Table) -> pa.Table:
        read = lambda name, kind: [_unpacked(v.as_buffer(), kind) for v in asked[name]]
        parts = [np.cumsum(steps) for steps in read("keys", np.uint64)]
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        ends = np.cumsum([len(p) for p in parts])[:-1]

        def sums(name: str) -> np.ndarray:
            return np.bincount(at, np.concatenate(read(name, np.uint32)), len(keys)).astype(np.int64)

        def totals(name: str) -> pa.Array:
            return pa.array([_packed(t) for t in np.split(sums(name)[at], ends)], pa.binary())

        words = np.zeros(len(parts), np.int64)
        words[0] = np.count_nonzero(sums("n")[keys & np.uint64(3) == WORD])  # START is no word
        return pa.table(
            {"bucket": asked["bucket"], "block": asked["block"], "n": totals("n"), "n_target": totals("n_target"), "vocabulary": words}
        )

    asked = blocks.select("block", "target", "size", "vocabulary", "words").mapInArrow(
        ask, "bucket int, block long, keys binary, n binary, n_target binary"
    )
    return asked.groupBy("bucket").applyInArrow(add, TOTALS)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross-entropy difference of every document: doc_id, n_tokens, target_loss, background_loss, score.

    One model learns from the documents whose doc_id is in ``targets``, the other from all
    of them. They are matched: the same order, vocabulary and smoothing. A word's chance after the
    one before it leans on its chance alone, and that on equal chances for the whole vocabulary.
    ``score`` is the mean loss of a word under the target's model less that under the other; the
    lower, the more a document is like the target. Case does not count.

    Texts are laid out in blocks once. Each block asks for the totals of its words and pairs, which
    are counted over the whole corpus, and sums its texts' losses by itself. None is left out.

    A null or blank text has no tokens and null losses. A null doc_id is in no target.
    Each row gives one row; other columns are ignored.
    """
    text = F.col("text").cast("string").alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    most, step = BLOCK, STEP
    blocks = store_and_reread(rows.mapInArrow(lambda batches: in_blocks(batches, most, step), BLOCKS))
    marked = store_and_reread(target_parts(blocks, targets))
    n = blocks.select(F.explode("size").alias("size")).agg(F.sum(F.col("size") - 1)).first()[0] or 0
    n_target = marked.agg(F.sum("n_target")).first()[0] or 0
    totals = store_and_reread(corpus_totals(blocks.join(marked, "block", "left"), max(BUCKETS, 2 * n // BLOCK)))
    vocabulary = totals.agg(F.sum("vocabulary")).first()[0] or 1

    def losses(grams: Grams, n: np.ndarray, all_words: int) -> np.ndarray:
        """Each part's sum of less the log probability of its words, from the totals of the block's keys."""
        pair, word, context = grams.totals(n)
        alone = (word + PRIOR / vocabulary) / (all_words + PRIOR)
        each = np.log(context + PRIOR) - np.log(pair + PRIOR * alone)
        return np.bincount(grams.part, each, len(grams.size)).astype(float)  # whole numbers if there are no words

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        (about,), found = block.to_pylist(), found.sort_by("bucket")
        grams = Grams(about["size"], about["vocabulary"], about["words"])
        total = lambda name: np.concatenate([_unpacked(v.as_buffer(), np.int64) for v in found[name]])
        return pa.table(
            {
                "row": np.frombuffer(about["row"], np.int64),
                "doc_id": pa.array(about["doc_id"], pa.int64()),
                "n_tokens": grams.size - 1,
                "target_loss": losses(grams, total("n_target"), n_target),
                "background_loss": losses(grams, total("n"), n),
            }
        )

    parts = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SUMS)
    mean = lambda name: F.try_divide(F.sum(name), F.sum("n_tokens")).alias(name)
    return (
        parts.groupBy("row", "doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), mean("target_loss"), mean("background_loss"))
        .select("doc_id", "n_tokens", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
    )
