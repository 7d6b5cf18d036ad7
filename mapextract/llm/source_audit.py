"""How the sources of a language differ in their words, and which words set each source apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Letters in lower case and bytes of characters beyond ASCII stay; all else parts words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 400_000
#: Rows and columns of a quadrant that is not divided further.
LEAF = 8
#: Shares are counted in parts of 10**9. Each count is raised by this much.
RAISED = 5


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a group, and how many of its documents have it.

    A term is a run of ASCII letters and characters beyond ASCII, with A to Z in lower case. Nulls
    are read as empty strings. Each group also has a row for the empty term, so none is lost. Groups may have several rows
    for a term, as every task counts for itself before anything is shuffled.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def counted(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            terms = [b"", *n]
            same = lambda value: pa.array([value] * len(terms), pa.string())
            columns = [same(lang), same(source), pa.array(terms, pa.binary()).cast(pa.string())]
            columns += [pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())]
            yield pa.record_batch(columns, schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        for batch in batches:
            for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
                words = text.translate(_LETTERS).split()
                n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                n.update(words)
                docs.update(set(words))
            if sum(len(n) for n, _ in groups.values()) > HELD_COUNTS:
                yield from counted(groups)
                groups = {}
        yield from counted(groups)

    read = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    plain = docs.select(read(lang_col).alias("lang"), read(source_col).alias("source"), read(text_col).cast("binary").alias("text"))
    return plain.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 5) / total), exact for totals below 9 * 10**15."""
    whole, rest = np.divmod(counts + RAISED, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def _quadrants(held: np.ndarray) -> list[np.ndarray]:
    """For each level of a quadtree, from its leaves up, which of its quadrants hold anything."""
    rows, columns = held.shape
    levels = [held.reshape(rows // LEAF, LEAF, columns // LEAF, LEAF).any((1, 3))]
    while len(levels[-1]) > 1:
        rows, columns = levels[-1].shape
        levels.append(levels[-1].reshape(rows // 2, 2, columns // 2, 2).any((1, 3)))
    return levels


def distances(a: np.ndarray, b: np.ndarray, a_totals: np.ndarray, b_totals: np.ndarray) -> np.ndarray:
    """Summed differences of shares between each group (row) of ``a`` and each of ``b``, matrices of term counts.

    The quadtrees of both are walked together. Where both have an all-zero quadrant, each of its terms costs a pair
    of groups the same, so only the terms are counted. The others are divided, and leaves are compared term by term.
    """
    width = a.shape[1]
    side = LEAF
    while side < max(len(a), len(b)):
        side *= 2
    trees, priced = [], []
    for counts, totals in ((a, a_totals), (b, b_totals)):
        room = ((0, side - len(counts)), (0, -width % side))
        trees.append(_quadrants(np.pad(counts > 0, room)))
        cells = np.pad(shares(counts, totals[:, None]), room)
        priced.append(cells.reshape(side // LEAF, LEAF, -1, LEAF).swapaxes(1, 2))
    column = np.arange(trees[0][-1].shape[1])
    i, j = np.zeros_like(column), np.zeros_like(column)
    blank_terms = np.zeros((side, side), np.int64)
    for level in reversed(range(len(trees[0]))):
        size = LEAF << level
        held = trees[0][level][i, column] | trees[1][level][j, column]
        terms = np.zeros((side // size, side // size), np.int64)
        np.add.at(terms, (i[~held], j[~held]), np.clip(width - column[~held] * size, 0, size))
        blank_terms += terms.repeat(size, 0).repeat(size, 1)
        i, j, column = i[held], j[held], column[held]
        if level:
            half = np.indices((2, 2, 2)).reshape(3, 8, 1)
            i, j, column = [(2 * at + h).ravel() for at, h in zip((i, j, column), half)]
    leaves = np.zeros((side // LEAF, side // LEAF, LEAF, LEAF), np.int64)
    for at in range(0, len(i), 4096):
        x, y, c = i[at : at + 4096], j[at : at + 4096], column[at : at + 4096]
        apart = np.abs(priced[0][x, c][:, :, None] - priced[1][y, c][:, None])
        np.add.at(leaves, (x, y), apart.sum(-1))
    compared = leaves.swapaxes(1, 2).reshape(side, side)[: len(a), : len(b)]
    zero = np.zeros(1, np.int64)
    return compared + blank_terms[: len(a), : len(b)] * np.abs(shares(zero, a_totals)[:, None] - shares(zero, b_totals))


def _matrix_distances(rows: pa.Table, tile: int) -> pa.Table:
    """Distances between the groups of one or two tiles over one slab of terms; rows without a term describe the groups."""
    lang, low, high = (rows.column(c)[0].as_py() for c in ("lang", "low", "high"))
    term = rows.column("term").combine_chunks()
    g, n, total = (rows.column(c).to_numpy() for c in ("g", "n", "total"))
    is_group = term.is_null().to_numpy(zero_copy_only=False)
    order = np.argsort(g[is_group])
    groups, totals = g[is_group][order], total[is_group][order]
    at = term.filter(pa.array(~is_group)).dictionary_encode().indices.to_numpy()
    counts = np.zeros((len(groups), int(n[is_group][0])), np.int64)
    # Terms that most groups have come first, so that zeros lie together.
    place = np.empty(counts.shape[1], np.int64)
    place[np.argsort(-np.bincount(at, minlength=counts.shape[1]), kind="stable")] = np.arange(counts.shape[1])
    counts[np.searchsorted(groups, g[~is_group]), place[at]] = n[~is_group]
    a, b = groups // tile == low, groups // tile == high
    found = distances(counts[a], counts[b], totals[a], totals[b])
    x, y = np.nonzero(groups[a][:, None] < groups[b])
    return pa.table([pa.array([lang] * len(x), pa.string()), groups[a][x], groups[b][y], found[x, y]], names=["lang", "a", "b", "value"])


def _share(count: Column, total: Column) -> Column:
    """As ``shares``, for columns."""
    raised = (count + RAISED).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", raised, total.cast("decimal(20,0)")) + 1


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50, slab_terms: int = 2048,
                  tile_groups: int = 256) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    Terms in fewer than ``least_docs`` documents of a language don't count there. For the terms
    kept, part "pair" has the summed difference between a source and each other one of its
    language, and part "term" the terms that the source has more of than its language, up to
    the ``most_terms`` that stand out most. The matrix of groups and terms is cut into slabs of
    about ``slab_terms`` terms and tiles of ``tile_groups`` groups, so no task holds a whole
    language. A source without terms is compared too, and a language without kept terms has
    differences of 0. Repeated rows count again.

    Returns lang, source, part, item, value, rank.
    """
    by_term = Window.partitionBy("lang", "term")
    summed = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    known = store_and_reread(
        summed.select("lang", "source", "term", "n", F.sum("docs").over(by_term).alias("docs"), F.sum("n").over(by_term).alias("in_lang"))
        .where((F.col("term") == "") | (F.col("docs") >= least_docs)).drop("docs")
    )
    is_term = F.col("term") != ""
    kept = known.where(is_term)
    size = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sizes = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_order = Window.partitionBy("lang").orderBy("source")
    whole = Window.partitionBy("lang")
    groups = store_and_reread(
        sizes.join(size, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0))).select(
            "lang", "source", (F.row_number().over(in_order) - 1).cast("long").alias("g"),
            (F.col("total") + F.col("terms") * RAISED).alias("total"),
            (F.sum("total").over(whole) + F.col("terms") * RAISED).alias("lang_total"),
            F.floor((F.count("*").over(whole) - 1) / tile_groups).cast("long").alias("last_tile"), "terms",
        )
    )

    most = groups.agg(F.max("terms")).first()[0] or 0
    slab = F.when(is_term, F.pmod(F.xxhash64("term"), F.lit(1 + most // slab_terms))).otherwise(F.lit(0).cast("long"))
    cells = known.withColumn("slab", slab)
    widths = cells.groupBy("lang", "slab").agg(F.count_distinct(F.when(is_term, F.col("term"))).alias("n"))
    # A term's row has its count, a group's row the number of terms in the slab.
    rows = cells.where(is_term).join(groups, ["lang", "source"]).select("lang", "slab", "g", "term", "n", "total", "last_tile").unionByName(
        groups.join(widths, "lang").select("lang", "slab", "g", F.lit(None).cast("string").alias("term"), "n", "total", "last_tile")
    )
    tile, other = F.floor(F.col("g") / tile_groups).cast("long"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_tile")))
    met = rows.withColumn("other", other).select(
        "lang", "slab", "g", "term", "n", F.greatest("total", F.lit(1)).alias("total"),
        F.least(tile, "other").alias("low"), F.greatest(tile, "other").alias("high"),
    )
    apart = met.groupBy("lang", "low", "high", "slab").applyInArrow(
        lambda rows: _matrix_distances(rows, tile_groups), "lang string, a long, b long, value long"
    )
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("g"), F.col("b").alias("h")), F.struct(F.col("b").alias("g"), F.col("a").alias("h"))))
    names = groups.select("lang", "g", "source")
    pairs = apart.select("lang", both.alias("of"), "value").select("lang", "of.*", "value").join(names, ["lang", "g"]).join(
        names.select("lang", F.col("g").alias("h"), F.col("source").alias("item")), ["lang", "h"]
    ).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    share = _share(F.col("n"), F.col("total"))
    above = kept.where("n > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share - _share(F.col("in_lang"), F.col("lang_total"))).alias("value"),
    ).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(above.select("*", rank).where(F.col("rank") <= most_terms))
