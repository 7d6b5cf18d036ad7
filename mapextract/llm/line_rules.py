"""Quality rules: repetition inside a document, and lines that a host puts into many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: ASCII white space, as a set of characters and as a pattern.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Longs in a word sketch; each holds two counters.
SKETCH = 4
#: Near copies differ in at most this percentage of their words, where a replaced word counts twice.
NEAR = 4


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def line_key(line: Column) -> Column:
    """A hash of the line without case, outer white space and the digits' values."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACE)), "[0-9]+", "0")))


def text_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def word_sketch(words: Column) -> Column:
    """Eight counters, two to a long: how many of the words' hashes have a certain bit."""
    start = F.array(*[F.lit(0).cast("long")] * SKETCH)
    bits = lambda word, k: F.shiftrightunsigned(word, k).bitwiseAND(F.lit(1 << 32 | 1))
    add = lambda done, word: F.array(*[done[k] + bits(word, k) for k in range(SKETCH)])
    return F.aggregate(F.transform(words, lambda w: F.xxhash64(w)), start, add)


def near_copies(a: Column, b: Column) -> Column:
    """Whether two texts (structs with n_words and sketch) have nearly the same words.

    A word adds one or takes one from twice a counter less the number of words, by chance. So the
    mean square of the differences between two texts estimates how many words only one of them has.
    """
    longer = a["n_words"] - b["n_words"]
    counters = lambda text: [c for k in range(SKETCH) for c in (F.shiftright(text["sketch"][k], 32), text["sketch"][k].bitwiseAND(F.lit((1 << 32) - 1)))]
    squares = [F.pow((x - y) * 2 - longer, F.lit(2)) for x, y in zip(counters(a), counters(b))]
    return sum(squares[1:], squares[0]) * 100 <= F.greatest(a["n_words"], b["n_words"]) * NEAR * len(squares)


def different_documents(rows: DataFrame) -> DataFrame:
    """Adds document, a key that copies and near copies within a host share.

    Of the texts of a host with the same smallest window (column ``family``), those nearly equal
    to the first as a whole take its key. Pages that share only a long passage keep their own.
    """
    text = F.struct("text_key", "n_words", "sketch")
    first = (
        rows.groupBy(F.col("host").alias("first_host"), F.col("family").alias("first_family"))
        .agg(F.min(text).alias("first"), F.max("text_key").alias("last_key"))
        .where(F.col("first.text_key") != F.col("last_key"))
        .drop("last_key")
    )
    same = F.col("host").eqNullSafe(F.col("first_host")) & (F.col("family") == F.col("first_family"))
    near = near_copies(F.col("first"), text)
    return (
        rows.join(first, same, "left")
        .withColumn("document", F.when(near, F.col("first.text_key")).otherwise(F.col("text_key")))
        .drop("first_host", "first_family", "first")
    )


def repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words, the words inside windows (column ``windows``) that occur twice or more.

    Only documents with equal windows are sorted to find where those lie.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn(
        "placed",
        F.when(
            repeats,
            F.sort_array(F.transform("windows", lambda key, i: F.struct(key.alias("key"), i.alias("at")))),
        ),
    )
    twin = lambda p, i: p["key"].eqNullSafe(F.get("placed", i - 1)["key"]) | p["key"].eqNullSafe(F.get("placed", i + 1)["key"])
    rows = rows.withColumn("places", F.sort_array(F.transform(F.filter("placed", twin), lambda p: p["at"])))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n"), (at + WINDOW).alias("end")
        ),
        lambda done: done["n"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed", "places")


def judge_lines(docs: DataFrame, host_col: str = "source", max_share: int = 5, min_documents: int = 5,
                min_words: int = 20, max_repeated: int = 30, max_removed: int = 50) -> DataFrame:
    """Measure every document, and reject those that fail the base rules or lose too much text.

    The base rules reject under ``min_words`` words, and over ``max_repeated`` percent of words
    in repeated 8-word windows. A line is boilerplate if over ``max_share`` percent of the
    different documents of its host have it, and more than ``min_documents``. Copies say nothing about that, so copies and near copies
    count as one document (see ``different_documents``). A document is depleted if boilerplate holds over ``max_removed`` percent
    of its words.

    A null text has no words. Null hosts are one host. Every row gives one row, also with a
    null or repeated doc_id; other columns are ignored.

    Returns doc_id, the measures, base_failed, n_removed_words, kept, and for joining back
    text_key, n_chars, host and removed (keys of the boilerplate lines).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        text.alias("text"),
    )
    rows = rows.withColumns({"words": words_of(F.col("text")), "lines": text_lines(F.col("text"))})
    last = F.size("words") - WINDOW
    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    rows = rows.withColumn("windows", F.when(last >= 0, windows).otherwise(F.array().cast("array<bigint>")))
    keyed = F.transform("lines", lambda l: F.struct(line_key(l).alias("line"), F.size(words_of(l)).alias("n")))
    rows = repeated_words(rows).select(
        "row",
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_key"),
        F.length("text").cast("long").alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.coalesce(F.array_min("windows"), F.xxhash64("text")).alias("family"),
        word_sketch(F.col("words")).alias("sketch"),
        keyed.alias("lines"),
    )
    rows = store_and_reread(rows)
    lines = rows.select("row", "host", F.inline("lines"))
    told_apart = different_documents(rows)
    hosts = told_apart.groupBy(F.col("host").alias("of_host")).agg(F.count_distinct("document").alias("host_documents"))
    common = (
        told_apart.select("host", "document", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("document").alias("documents"))
        .where(F.col("documents") > min_documents)
        .join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("documents") * 100 > F.col("host_documents") * max_share)
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    )
    found = lines.join(
        common, (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host"))
    )
    removed = found.groupBy("row").agg(
        F.sum("n").alias("n_removed_words"), F.collect_set("line").alias("removed")
    )
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    depleted = F.col("n_removed_words") * 100 > F.col("n_words") * max_removed
    return (
        rows.drop("lines", "family", "sketch")
        .join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", base)
        .withColumn("kept", ~base & ~depleted)
        .drop("row")
    )


def keep_good_documents(docs: DataFrame, host_col: str = "source", **limits: int) -> DataFrame:
    """The documents that ``judge_lines`` keeps, without their boilerplate lines, with all their columns.

    A column n_chars is set anew where text was removed. Rows of equal host and text are
    judged alike, so they are matched by these, which also holds for null and repeated ids.
    """
    judged = judge_lines(docs, host_col, **limits).where("kept").select(
        F.struct("host", "text_key", "n_chars").alias("_judged"), F.col("removed").alias("_removed")
    )
    judged = judged.groupBy("_judged").agg(F.first("_removed").alias("_removed"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(
        F.col(host_col).cast("string").alias("host"),
        F.xxhash64(text).alias("text_key"),
        F.length(text).cast("long").alias("n_chars"),
    )
    good = docs.withColumn("_text", key).join(judged, F.col("_text").eqNullSafe(F.col("_judged")))
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_removed", line_key(line)))
    good = good.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
    if "n_chars" in docs.columns:
        good = good.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return good.select(docs.columns)
