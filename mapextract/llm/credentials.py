"""Credentials in texts, told from copied examples by how many owners have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapextract.sources.storage import store_and_reread

#: Kind, pattern, group with the value, least length of the value.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("mixed", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
)
#: Patterns whose matches count whoever has them; the others only if they look live.
BASE = 3


def _matches(text: Column, number: int) -> Column:
    """The pattern's matches in order, each with the length of the text since the match before."""
    _, pattern, group, least = PATTERNS[number]
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), between.alias("between"), values.alias("value")),
        lambda m, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("nth"),
            F.length(m["between"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["value"]) >= least).alias("valid"),
            F.sha2(m["value"], 256).alias("value"),
            # All of lower case, upper case and digits.
            (m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]") & m["value"].rlike("[0-9]")).alias("varied"),
        ),
    )
    # The zip is as long as the text pieces, one more than there are matches.
    found = F.filter(found, lambda m: m["size"].isNotNull())
    return F.when(text.rlike(pattern), found)


def find_secrets(docs: DataFrame, owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """Find credentials in every text, and call live those that fewer than ``example_owners`` owners have.

    Each document counts as a repository of its owner. Values seen in many owners'
    documents are published examples. Assignments, access keys and hex strings are always
    returned, live or not. Other long strings of mixed letters and digits are
    returned only if they are live and lie outside all of those.

    Positions count code points; ends are exclusive. A null text is empty; null owners are
    one owner. Each row gives one row, also with a null or repeated doc_id; other
    columns are ignored.

    Returns doc_id, text_key, n_chars, owner, and found: an array of start, kind (index into
    ``PATTERNS``), end, live, n_documents, n_owners in order.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.col(owner_col).cast("string").alias("owner"),
        text.alias("text"),
    )
    found = [F.coalesce(_matches(F.col("text"), i), F.array()) for i in range(len(PATTERNS))]
    rows = store_and_reread(
        rows.select(
            "row", "doc_id", "owner", F.xxhash64("text").alias("text_key"),
            F.length("text").cast("long").alias("n_chars"), F.concat(*found).alias("matches"),
        )
    )
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    matches = (
        rows.select("row", "owner", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .where(F.col("valid") & (F.col("varied") | (F.col("kind") < BASE)))
    )
    # A value in a third of all documents is first counted within each task.
    owners = matches.groupBy("value").agg(
        F.count_distinct("row").alias("n_documents"),
        F.count_distinct(F.coalesce("owner", F.lit(""))).alias("n_owners"),
    )
    judged = matches.join(owners, "value").withColumn("live", F.col("n_owners") < example_owners)
    spans = (
        judged.where(F.col("live") | (F.col("kind") < BASE))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live", "n_documents", "n_owners"))).alias("found"))
    )
    inside = lambda s, b: (b["kind"] < BASE) & (b["start"] < s["end"]) & (s["start"] < b["end"])
    own = F.filter("found", lambda s: (s["kind"] < BASE) | ~F.exists("found", lambda b: inside(s, b)))
    return (
        rows.drop("matches").join(spans.select("row", own.alias("found")), "row", "left").drop("row")
        .withColumn("found", F.coalesce("found", F.array()))
    )


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*[F.lit(p[0]) for p in PATTERNS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", **limits) -> DataFrame:
    """All documents with all columns; in the texts, live credentials are replaced by ``mask``.

    Examples that many owners have stay. A column n_chars is set anew where text changed.
    Rows of equal text and owner are changed alike and matched by these.
    """
    owner_col = limits.get("owner_col", "source")
    live = F.filter("found", lambda s: s["live"])
    found = (
        find_secrets(docs, **limits)
        .select(F.struct("owner", "text_key", "n_chars").alias("_found"), live.alias("_live"))
        .where(F.size("_live") > 0)
        .groupBy("_found")
        .agg(F.first("_live").alias("_live"))
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(
        F.col(owner_col).cast("string").alias("owner"),
        F.xxhash64(text).alias("text_key"),
        F.length(text).cast("long").alias("n_chars"),
    )
    rows = docs.withColumn("_text", key).join(found, F.col("_text").eqNullSafe(F.col("_found")), "left")
    # Spans may overlap: each adds the text since the furthest end so far, and one mask unless it touches that end.
    step = lambda done, s: F.when(s["end"] <= done["end"], done).otherwise(
        F.struct(
            F.concat(
                done["parts"],
                F.when(
                    s["start"] >= done["end"],
                    F.array(F.substring(F.col("text"), (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")), F.lit(mask)),
                ).otherwise(F.array().cast("array<string>")),
            ).alias("parts"),
            s["end"].alias("end"),
        )
    )
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("end"))
    end = lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), (done["end"] + 1).cast("int"), F.length("text"))
    )
    masked = F.aggregate("_live", start, step, end)
    rows = rows.withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(docs.columns)
