"""Integrity checks over the map tables: broken keys and references, orphans, deleted
entities still in use, duplicated positions and near-duplicate tag values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.tables import MapTables

# Child tables: (table name, parent key column, parent kind, sequence column or None).
CHILD_TABLES = [
    ("current_node_tags", "node_id", "Node", None),
    ("current_way_tags", "way_id", "Way", None),
    ("current_way_nodes", "way_id", "Way", "sequence_id"),
    ("current_relation_tags", "relation_id", "Relation", None),
    ("current_relation_members", "relation_id", "Relation", "sequence_id"),
]

HEADER_TABLES = {"Node": "current_nodes", "Way": "current_ways", "Relation": "current_relations"}


def _headers(t: MapTables, kind: str) -> DataFrame:
    return getattr(t, HEADER_TABLES[kind])


def member_targets(t: MapTables) -> DataFrame:
    """(member_type, member_id, visible) for every header of every kind."""
    return (
        t.nodes.select(F.lit("Node").alias("member_type"), F.col("id").alias("member_id"), "visible")
        .unionByName(t.ways.select(F.lit("Way").alias("member_type"), F.col("id").alias("member_id"), "visible"))
        .unionByName(
            t.relations.select(F.lit("Relation").alias("member_type"), F.col("id").alias("member_id"), "visible")
        )
    )


def relation_member_status(t: MapTables) -> DataFrame:
    """Each distinct member row with status 'missing', 'deleted' or 'ok'."""
    status = F.when(F.col("visible").isNull(), "missing").when(~F.col("visible"), "deleted").otherwise("ok")
    return (
        t.members.distinct()
        .join(member_targets(t), ["member_type", "member_id"], "left")
        .select("relation_id", "sequence_id", "member_type", "member_id", status.alias("status"))
    )


def dangling_references(t: MapTables) -> DataFrame:
    """(src, src_id, seq, target_type, target_id) for every reference to nothing."""
    node_ids = t.nodes.select(F.col("id").alias("target_id"))
    changeset_ids = t.changesets.select(F.col("id").alias("target_id"))
    user_ids = t.users.select(F.col("id").alias("target_id"))
    way_nodes = (
        t.way_nodes.select(
            F.lit("way_node").alias("src"), F.col("way_id").alias("src_id"), F.col("sequence_id").alias("seq"),
            F.lit("Node").alias("target_type"), F.col("node_id").alias("target_id"),
        ).join(node_ids, "target_id", "left_anti")
    )
    members = (
        t.members.select(
            F.lit("member").alias("src"), F.col("relation_id").alias("src_id"), F.col("sequence_id").alias("seq"),
            F.col("member_type").alias("target_type"), F.col("member_id").alias("target_id"),
        ).join(
            member_targets(t).select(F.col("member_type").alias("target_type"), F.col("member_id").alias("target_id")),
            ["target_type", "target_id"], "left_anti",
        )
    )
    parts = [way_nodes, members]
    for src, df in (("node_changeset", t.nodes), ("way_changeset", t.ways), ("relation_changeset", t.relations)):
        parts.append(
            df.select(
                F.lit(src).alias("src"), F.col("id").alias("src_id"), F.lit(None).cast("bigint").alias("seq"),
                F.lit("changeset").alias("target_type"), F.col("changeset_id").alias("target_id"),
            ).join(changeset_ids, "target_id", "left_anti")
        )
    parts.append(
        t.changesets.select(
            F.lit("changeset_user").alias("src"), F.col("id").alias("src_id"), F.lit(None).cast("bigint").alias("seq"),
            F.lit("user").alias("target_type"), F.col("user_id").alias("target_id"),
        ).join(user_ids, "target_id", "left_anti")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("src", "src_id", "seq", "target_type", "target_id").distinct()


def orphan_children(t: MapTables) -> DataFrame:
    """(tbl, parent_id, rows) for child rows whose parent header is missing."""
    parts = []
    for name, key, kind, _ in CHILD_TABLES:
        heads = _headers(t, kind).select(F.col("id").alias(key))
        parts.append(
            getattr(t, name)
            .join(heads, key, "left_anti")
            .groupBy(F.col(key).alias("parent_id"))
            .agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("tbl"), "parent_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invisible_in_use(t: MapTables) -> DataFrame:
    """Visible ways and relations that still use deleted nodes, ways or relations."""
    deleted_nodes = t.nodes.where(~F.col("visible")).select(F.col("id").alias("node_id"))
    visible_ways = t.ways.where(F.col("visible")).select(F.col("id").alias("way_id"))
    way_part = (
        t.way_nodes.join(visible_ways, "way_id", "left_semi")
        .join(deleted_nodes, "node_id", "left_semi")
        .select(F.lit("Way").alias("parent_type"), F.col("way_id").alias("parent_id"),
                F.lit("Node").alias("child_type"), F.col("node_id").alias("child_id"))
    )
    visible_relations = t.relations.where(F.col("visible")).select(F.col("id").alias("relation_id"))
    deleted = member_targets(t).where(~F.col("visible")).select("member_type", "member_id")
    rel_part = (
        t.members.join(visible_relations, "relation_id", "left_semi")
        .join(deleted, ["member_type", "member_id"], "left_semi")
        .select(F.lit("Relation").alias("parent_type"), F.col("relation_id").alias("parent_id"),
                F.col("member_type").alias("child_type"), F.col("member_id").alias("child_id"))
    )
    return way_part.unionByName(rel_part).distinct()


def duplicate_positions(t: MapTables) -> DataFrame:
    """Groups of two or more visible nodes at exactly the same fixed-point position."""
    return (
        t.nodes.where(F.col("visible"))
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("id")).alias("node_ids"))
        .where(F.col("n") >= 2)
    )


def tag_value_variants(t: MapTables) -> DataFrame:
    """(k, normal, variants, rows): values of one key that differ only in case or
    surrounding white space. Rows are first reduced to distinct (k, v) with counts, so
    a hot key never ships its raw rows to one task."""
    from mapextract.plans.render import all_tags

    # Two letters whose lower case depends on context or has two characters get their simple one first.
    normal = F.lower(F.translate(F.regexp_replace(F.col("v"), r"(?U)^\s+|\s+$", ""), "İΣ", "iσ"))
    per_value = all_tags(t).groupBy("k", "v").agg(F.count("*").alias("rows"))
    return (
        per_value.withColumn("normal", normal)
        .groupBy("k", "normal")
        .agg(F.sort_array(F.collect_list("v")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") > 1)
        .select("k", "normal", "variants", F.col("rows").cast("bigint"))
    )


# Key columns per table for the duplicate_key check.
TABLE_KEYS = {
    "current_nodes": ["id"],
    "current_ways": ["id"],
    "current_relations": ["id"],
    "changesets": ["id"],
    "users": ["id"],
    "current_node_tags": ["node_id", "k"],
    "current_way_tags": ["way_id", "k"],
    "current_relation_tags": ["relation_id", "k"],
    "current_way_nodes": ["way_id", "sequence_id"],
    "current_relation_members": ["relation_id", "sequence_id"],
}


def table_checks(t: MapTables) -> dict[tuple[str, str], DataFrame]:
    """Offending rows per (table, check). Duplicate checks return one row per group
    with ``extra`` = rows beyond the first; other checks return the rows themselves."""
    out: dict[tuple[str, str], DataFrame] = {}
    for name, df in t.items():
        cols = df.columns
        out[(name, "duplicate_row")] = (
            df.groupBy(*cols).agg((F.count("*") - 1).alias("extra")).where(F.col("extra") > 0)
        )
        keys = TABLE_KEYS[name]
        out[(name, "duplicate_key")] = (
            df.distinct().groupBy(*keys).agg((F.count("*") - 1).alias("extra")).where(F.col("extra") > 0)
        )
    for name, key, kind, _ in CHILD_TABLES:
        heads = _headers(t, kind).select(F.col("id").alias(key))
        out[(name, "missing_parent")] = getattr(t, name).join(heads, key, "left_anti")
    changeset_ids = t.changesets.select(F.col("id").alias("changeset_id"))
    for name in ("current_nodes", "current_ways", "current_relations"):
        out[(name, "missing_changeset")] = getattr(t, name).join(changeset_ids, "changeset_id", "left_anti")
    out[("changesets", "missing_user")] = t.changesets.join(
        t.users.select(F.col("id").alias("user_id")), "user_id", "left_anti"
    )
    out[("current_way_nodes", "dangling_ref")] = t.way_nodes.join(
        t.nodes.select(F.col("id").alias("node_id")), "node_id", "left_anti"
    )
    out[("current_relation_members", "dangling_ref")] = t.members.join(
        member_targets(t).select("member_type", "member_id"), ["member_type", "member_id"], "left_anti"
    )
    return out


def validate_tables(t: MapTables, quarantine: str | None = None) -> DataFrame:
    """(tbl, check, n): offending rows per table and check, zeros included.

    With ``quarantine``, each check's offending rows are also written to
    ``<quarantine>/<tbl>/<check>``.
    """
    parts = []
    for (name, check), bad in table_checks(t).items():
        if quarantine:
            bad.write.parquet(f"{quarantine.rstrip('/')}/{name}/{check}")
        n = F.sum("extra") if "extra" in bad.columns else F.count("*")
        parts.append(
            bad.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("n")).select(
                F.lit(name).alias("tbl"), F.lit(check).alias("check"), "n"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the integrity checks.
ORPHAN_CHILDREN_SQL = """
SELECT 'current_node_tags' AS tbl, node_id AS parent_id, count(*) AS "rows" FROM current_node_tags
  WHERE node_id NOT IN (SELECT id FROM current_nodes) GROUP BY node_id
UNION ALL
SELECT 'current_way_tags', way_id, count(*) FROM current_way_tags
  WHERE way_id NOT IN (SELECT id FROM current_ways) GROUP BY way_id
UNION ALL
SELECT 'current_way_nodes', way_id, count(*) FROM current_way_nodes
  WHERE way_id NOT IN (SELECT id FROM current_ways) GROUP BY way_id
UNION ALL
SELECT 'current_relation_tags', relation_id, count(*) FROM current_relation_tags
  WHERE relation_id NOT IN (SELECT id FROM current_relations) GROUP BY relation_id
UNION ALL
SELECT 'current_relation_members', relation_id, count(*) FROM current_relation_members
  WHERE relation_id NOT IN (SELECT id FROM current_relations) GROUP BY relation_id
"""

RELATION_MEMBER_STATUS_SQL = """
WITH targets AS (
  SELECT 'Node' AS t, id, visible FROM current_nodes
  UNION ALL SELECT 'Way', id, visible FROM current_ways
  UNION ALL SELECT 'Relation', id, visible FROM current_relations
)
SELECT DISTINCT m.relation_id, m.sequence_id, m.member_type, m.member_id,
  CASE WHEN x.visible IS NULL THEN 'missing' WHEN NOT x.visible THEN 'deleted' ELSE 'ok' END AS status
FROM current_relation_members m LEFT JOIN targets x ON x.t = m.member_type AND x.id = m.member_id
"""

DUPLICATE_POSITIONS_SQL = """
SELECT latitude, longitude, count(*) AS n, list(id ORDER BY id) AS node_ids
FROM current_nodes WHERE visible GROUP BY latitude, longitude HAVING count(*) >= 2
"""
