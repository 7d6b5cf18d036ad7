"""Statistics over the map tables: contributions, tag keys, changesets, cells and ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from mapextract.functions.geo import DEFAULT_CELL_SIZE, decode, great_circle
from mapextract.operators.entities import changeset_authors
from mapextract.operators.spatial import node_cell_columns
from mapextract.sources.tables import MapTables


def _entity_changesets(t: MapTables) -> DataFrame:
    return (
        t.nodes.select(F.lit("node").alias("kind"), "changeset_id")
        .unionByName(t.ways.select(F.lit("way").alias("kind"), "changeset_id"))
        .unionByName(t.relations.select(F.lit("relation").alias("kind"), "changeset_id"))
    )


def _kind_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.when(F.col("kind") == "node", True)).alias("nodes"),
        F.count(F.when(F.col("kind") == "way", True)).alias("ways"),
        F.count(F.when(F.col("kind") == "relation", True)).alias("relations"),
    )


def user_contributions(t: MapTables) -> DataFrame:
    """(uid, user, nodes, ways, relations, changesets) for public users with entities.

    Entities are first counted per changeset (a partial aggregate that also
    absorbs a bulk-import changeset), then rolled up to users.
    """
    per_changeset = _kind_counts(_entity_changesets(t), ["changeset_id"])
    authors = changeset_authors(t).where(F.col("uid").isNotNull())
    return (
        per_changeset.join(authors, "changeset_id")
        .groupBy("uid", "user")
        .agg(
            F.sum("nodes").cast("bigint").alias("nodes"),
            F.sum("ways").cast("bigint").alias("ways"),
            F.sum("relations").cast("bigint").alias("relations"),
            F.count("*").alias("changesets"),
        )
    )


def top_changesets(t: MapTables, n: int = 100) -> DataFrame:
    """The changesets that last touched the most entities; ties at the cut all kept."""
    counts = _kind_counts(_entity_changesets(t), ["changeset_id"]).withColumn(
        "entities", F.col("nodes") + F.col("ways") + F.col("relations")
    )
    # The n-th largest total, found with a bounded top-n rather than a global sort.
    cut = counts.select("entities").orderBy(F.desc("entities")).limit(n).agg(F.min("entities").alias("cut"))
    top = counts.join(F.broadcast(cut), F.col("entities") >= F.col("cut")).drop("cut")
    return top.join(t.changesets.select(F.col("id").alias("changeset_id"), "user_id"), "changeset_id", "left").select(
        "changeset_id", "entities", "nodes", "ways", "relations", "user_id"
    )


def tag_key_stats(t: MapTables) -> DataFrame:
    from mapextract.plans.render import all_tags

    distinct_rows = all_tags(t).distinct()
    return distinct_rows.groupBy("kind", "k").agg(
        F.countDistinct("id").alias("entities"), F.countDistinct("v").alias("n_values")
    )


def changesets_per_month(t: MapTables) -> DataFrame:
    return (
        t.changesets.groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(
            F.count("*").alias("changesets"),
            F.sum(F.col("num_changes").cast("bigint")).alias("changes"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def changeset_extent_check(t: MapTables) -> DataFrame:
    """Node extremes per changeset and how many nodes fall outside its stored extent."""
    cs = t.changesets.select(F.col("id").alias("changeset_id"), "min_lat", "max_lat", "min_lon", "max_lon")
    cs = cs.select("changeset_id", *[F.col(c).alias("s_" + c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")])
    has_extent = (
        F.col("s_min_lat").isNotNull() & F.col("s_max_lat").isNotNull()
        & F.col("s_min_lon").isNotNull() & F.col("s_max_lon").isNotNull()
    )
    inside = F.col("latitude").between(F.col("s_min_lat"), F.col("s_max_lat")) & F.col("longitude").between(
        F.col("s_min_lon"), F.col("s_max_lon")
    )
    return (
        t.nodes.select("changeset_id", "latitude", "longitude")
        .join(cs, "changeset_id")
        .groupBy("changeset_id")
        .agg(
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
            F.max(has_extent.cast("int")).alias("has_extent"),
            F.count(F.when(~inside, True)).alias("n_out"),
        )
        .select(
            "changeset_id", "min_lat", "max_lat", "min_lon", "max_lon",
            F.when(F.col("has_extent") == 1, F.col("n_out")).cast("bigint").alias("outside"),
        )
    )


def cell_counts(t: MapTables, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """(cx, cy, nodes, ways): visible nodes per cell and the distinct ways they seed."""
    cells = t.nodes.where(F.col("visible")).select("id", *node_cell_columns(cell_size))
    nodes = cells.groupBy("cx", "cy").agg(F.count("*").alias("nodes"))
    ways = (
        t.way_nodes.select(F.col("node_id").alias("id"), "way_id")
        .join(cells, "id")
        .select("cx", "cy", "way_id")
        .distinct()
        .groupBy("cx", "cy")
        .agg(F.count("*").alias("ways"))
    )
    return nodes.join(ways, ["cx", "cy"], "left").select(
        "cx", "cy", "nodes", F.coalesce(F.col("ways"), F.lit(0)).cast("bigint").alias("ways")
    )


def approx_contributors_per_cell(t: MapTables, cell_size: float = DEFAULT_CELL_SIZE, rsd: float = 0.01) -> DataFrame:
    """(cx, cy, est_users): HyperLogLog++ estimate of distinct public authors per cell."""
    authors = changeset_authors(t).select("changeset_id", "uid")
    cells = t.nodes.where(F.col("visible")).select("changeset_id", *node_cell_columns(cell_size))
    return (
        cells.join(authors, "changeset_id", "left")
        .groupBy("cx", "cy")
        .agg(F.approx_count_distinct("uid", rsd).alias("est_users"))
    )


def approx_cell_density_quantiles(
    t: MapTables, cell_size: float = DEFAULT_CELL_SIZE, qs=(0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of visible nodes per non-empty cell; the maximum is exact."""
    counts = t.nodes.where(F.col("visible")).groupBy(*node_cell_columns(cell_size)).agg(F.count("*").alias("n"))
    approx = counts.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"), F.max("n").alias("mx"))
    rows = [
        F.struct(F.lit(float(q)).alias("q"), (F.col("mx") if q == 1.0 else F.col("v")[i]).cast("bigint").alias("value"))
        for i, q in enumerate(qs)
    ]
    return approx.select(F.explode(F.array(*rows)).alias("r")).select("r.q", "r.value")


def way_bounds(t: MapTables) -> DataFrame:
    pos = t.nodes.select(F.col("id").alias("node_id"), "latitude", "longitude")
    return (
        t.way_nodes.join(pos, "node_id", "left")
        .groupBy("way_id")
        .agg(
            F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
            F.count("*").alias("n_points"),
        )
    )


def way_lengths(t: MapTables) -> DataFrame:
    """(id, length_m, closed, missing) for every way header.

    Consecutive points come from a window over (way, sequence); the window is
    partitioned by way, so each way's rows meet in one task, as its ordered node
    list must.
    """
    rows = t.way_nodes.distinct()
    shape = rows.groupBy("way_id").agg(
        F.count("*").alias("n_rows"),
        F.min_by("node_id", "sequence_id").alias("first_node"),
        F.max_by("node_id", "sequence_id").alias("last_node"),
    )
    pos = t.nodes.select(F.col("id").alias("node_id"), decode("latitude").alias("lat"), decode("longitude").alias("lon"))
    pts = rows.join(pos, "node_id", "left")
    w = Window.partitionBy("way_id").orderBy("sequence_id")
    present = pts.where(F.col("lat").isNotNull())
    seg = present.select(
        "way_id",
        great_circle(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("d"),
    )
    lengths = seg.groupBy("way_id").agg(F.coalesce(F.sum("d"), F.lit(0.0)).alias("length_m"))
    missing = pts.groupBy("way_id").agg(F.count(F.when(F.col("lat").isNull(), True)).alias("missing"))
    return (
        t.ways.select(F.col("id").alias("way_id"))
        .join(shape, "way_id", "left")
        .join(lengths, "way_id", "left")
        .join(missing, "way_id", "left")
        .select(
            F.col("way_id").alias("id"),
            F.coalesce(F.col("length_m"), F.lit(0.0)).alias("length_m"),
            F.coalesce((F.col("n_rows") >= 3) & (F.col("first_node") == F.col("last_node")), F.lit(False)).alias("closed"),
            F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        )
    )


# Reference SQL (DuckDB) for the statistics.
USER_CONTRIBUTIONS_SQL = """
WITH e AS (
  SELECT 'node' AS kind, changeset_id FROM current_nodes
  UNION ALL SELECT 'way', changeset_id FROM current_ways
  UNION ALL SELECT 'relation', changeset_id FROM current_relations
)
SELECT u.id AS uid, u.display_name AS "user",
  count(*) FILTER (WHERE kind = 'node') AS nodes,
  count(*) FILTER (WHERE kind = 'way') AS ways,
  count(*) FILTER (WHERE kind = 'relation') AS relations,
  count(DISTINCT e.changeset_id) AS changesets
FROM e JOIN changesets c ON c.id = e.changeset_id JOIN users u ON u.id = c.user_id AND u.data_public
GROUP BY u.id, u.display_name
"""

TAG_KEY_STATS_SQL = """
WITH t AS (
  SELECT DISTINCT 'node' AS kind, node_id AS id, k, v FROM current_node_tags
  UNION ALL SELECT DISTINCT 'way', way_id, k, v FROM current_way_tags
  UNION ALL SELECT DISTINCT 'relation', relation_id, k, v FROM current_relation_tags
)
SELECT kind, k, count(DISTINCT id) AS entities, count(DISTINCT v) AS n_values FROM t GROUP BY kind, k
"""

CHANGESETS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS changesets,
  sum(num_changes) AS changes, count(DISTINCT user_id) AS users
FROM changesets GROUP BY 1
"""

WAY_BOUNDS_SQL = """
SELECT w.way_id, min(n.latitude) AS min_lat, max(n.latitude) AS max_lat,
  min(n.longitude) AS min_lon, max(n.longitude) AS max_lon, count(*) AS n_points
FROM current_way_nodes w LEFT JOIN current_nodes n ON n.id = w.node_id GROUP BY w.way_id
"""
