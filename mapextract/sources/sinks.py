"""Writing documents and tables, and reading written text back in document order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_document(document: DataFrame, path: str) -> None:
    """Write (section, id, line) rows as text, one line each, into a new folder.

    One range sort by (section, id) gives part files whose name order is the
    document order; there is no coalesce to a single task.
    """
    document.orderBy("section", "id").select("line").write.text(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """(n, line) of text files read in file-name order, n counted from 1.

    Rows keep their order within a file split; splits are numbered by (file
    name, split start). Only the small table of per-split counts is ordered
    globally, to turn counts into offsets.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file", "start").agg(F.count("*").alias("rows"), F.min("pos").alias("first"))
    order = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "start", "first", F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("offset"))
    return raw.join(F.broadcast(offsets), ["file", "start"]).select(
        (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("bigint").alias("n"), "line"
    )


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 64-bit hash of a whole row in which NULLs are told apart from any value."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def multiset_summary(df: DataFrame) -> DataFrame:
    """(rows, h1, h2): row count and two order-independent sums of row hashes.

    Two tables with equal summaries hold the same rows with the same repeats
    (up to a negligible hash collision); computing it is one map-side aggregate.
    """
    h = row_fingerprint(df)
    h2 = F.hash(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in df.columns])
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(h.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )


def compare_tables(name: str, source: DataFrame, copy: DataFrame) -> DataFrame:
    """(tbl, rows_in, rows_out, same) for one table and its written copy."""
    a = multiset_summary(source).select(F.col("rows").alias("rows_in"), F.col("h1").alias("a1"), F.col("h2").alias("a2"))
    b = multiset_summary(copy.select(*source.columns)).select(
        F.col("rows").alias("rows_out"), F.col("h1").alias("b1"), F.col("h2").alias("b2")
    )
    same = (
        (F.col("rows_in") == F.col("rows_out"))
        & F.coalesce(F.col("a1") == F.col("b1"), F.col("a1").isNull() & F.col("b1").isNull())
        & F.coalesce(F.col("a2") == F.col("b2"), F.col("a2").isNull() & F.col("b2").isNull())
    )
    return a.crossJoin(b).select(F.lit(name).alias("tbl"), "rows_in", "rows_out", same.alias("same"))
