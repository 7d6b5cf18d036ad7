"""Runs over a folder of tables: each takes (spark, folder) and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.llm import (
    credentials, decontamination, line_rules, lm_scoring, mixing, packing, repeats, sharding, simhash, source_audit,
    token_files, whitening,
)
from mapextract.sources.storage import scratch_path, store_and_reread


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def balanced_shards(spark: SparkSession, path: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; equal texts stay together."""
    return sharding.shard_by_bytes(documents(spark, path)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_owners(spark: SparkSession, path: str) -> DataFrame:
    """Credentials of every document, with how many look live."""
    base = F.filter("found", lambda s: s["kind"] < credentials.BASE)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return credentials.find_secrets(documents(spark, path)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(credentials.span_text(base), 256).alias("base_sha256"),
        credentials.span_text(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def token_file_check(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents' token ids to files and read each document back from them."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, path), files, tokenizer_path())
    return token_files.read_token_files(spark, files).drop("ids")


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(documents(spark, path))


def packed_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(documents(spark, path), tokenizer_path()).drop("ids")


def line_quality(spark: SparkSession, path: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    return line_rules.judge_lines(documents(spark, path)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words",
    )


def repeated_text(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    return repeats.remove_repeats(documents(spark, path)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    benchmark = spark.read.parquet(f"{path.rstrip('/')}/benchmark.parquet")
    return decontamination.find_leaks(documents(spark, path), benchmark).drop("text_key", "n_chars")


def likeness_to_good_text(spark: SparkSession, path: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    labels = spark.read.parquet(f"{path.rstrip('/')}/labels.parquet")
    return lm_scoring.score_documents(documents(spark, path), labels.where("quality = 1"))


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding's first 16 whitened components, one row each.

    Embeddings that are null or hold an entry that is null or not finite give no rows, nor does a
    table whose embeddings are all equal. There are fewer components if the embeddings vary in fewer dimensions.
    """
    vectors = whitening.in_steps(spark.read.parquet(f"{path.rstrip('/')}/embeddings.parquet"))
    fitted = whitening.fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    fit, error = fitted
    explained = F.array(*[F.lit(e) for e in fit.explained])
    return whitening.apply_whitening(vectors, fit).select(
        F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def mixed_sources(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document go into a mix of all sources, half as large again as the corpus.

    The sources weigh 5, 2 and 1 in turn, and no document is taken more than twice.
    """
    queue = store_and_reread(mixing.queue_by_weight(documents(spark, path)))
    return mixing.words_taken(queue)


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How far each two sources of a language lie apart, and the terms that set every source apart."""
    return source_audit.audit_sources(documents(spark, path))
