"""Entity assembly: authors, nested tags, ordered way nodes and members.

Each assembler takes an optional DataFrame of ids with one column ``id``. The
ids are semi-joined to the header and child tables *before* any aggregation, so
only the rows needed are grouped (late materialisation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapextract.functions.geo import decode
from mapextract.functions.text import member_type_name
from mapextract.schema import NODE_COLUMNS, RELATION_COLUMNS, WAY_COLUMNS
from mapextract.sources.tables import MapTables


def _restrict(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    return df.join(ids.select(F.col("id").alias(key)), key, "left_semi")


def changeset_authors(t: MapTables) -> DataFrame:
    """One row per changeset: (changeset_id, user, uid), author shown only when public.

    The privacy test sits in the join condition, so a private or missing user
    nulls both fields and keeps the changeset. ``uid`` comes from ``users``.
    """
    public = t.users.where(F.col("data_public")).select(
        F.col("id").alias("uid"), F.col("display_name").alias("user")
    )
    return (
        t.changesets.select(F.col("id").alias("changeset_id"), "user_id")
        .join(public, F.col("user_id") == F.col("uid"), "left")
        .select("changeset_id", "user", "uid")
    )


def collect_tags(tags: DataFrame, id_col: str) -> DataFrame:
    """(id, tags) with tags sorted by key in code-point order, then value; repeats kept."""
    return tags.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("k", "v"))).alias("tags")
    )


def _node_list(ref: Column) -> Column:
    """Node ids of a group's (sequence_id, node_id), in sequence order."""
    return F.transform(F.sort_array(F.collect_list(ref)), lambda x: x["node_id"]).alias("nodes")


def collect_way_nodes(way_nodes: DataFrame) -> DataFrame:
    """(way_id, nodes) with node references in sequence order, repeats and dangling ids kept."""
    return way_nodes.groupBy("way_id").agg(_node_list(F.struct("sequence_id", "node_id")))


def _member() -> Column:
    """A member row as (sequence_id, type, ref, role), type lower-cased."""
    return F.struct(
        F.col("sequence_id"),
        member_type_name("member_type").alias("type"),
        F.col("member_id").alias("ref"),
        F.col("member_role").alias("role"),
    )


def _member_list(member: Column) -> Column:
    """(type, ref, role) of a group's members, in sequence order."""
    return F.transform(
        F.sort_array(F.collect_list(member)),
        lambda m: F.struct(m["type"].alias("type"), m["ref"].alias("ref"), m["role"].alias("role")),
    ).alias("members")


def collect_members(members: DataFrame) -> DataFrame:
    """(relation_id, members) in sequence order as (type, ref, role), type lower-cased."""
    return members.groupBy("relation_id").agg(_member_list(_member()))


def _with_author(headers: DataFrame, authors: DataFrame) -> DataFrame:
    """Inner join to the changeset (a missing changeset drops the entity), author attached."""
    return headers.join(authors, headers["changeset_id"] == authors["changeset_id"], "inner").drop(
        authors["changeset_id"]
    )


def assemble_nodes(t: MapTables, ids: DataFrame | None = None, authors: DataFrame | None = None) -> DataFrame:
    """Typed node rows (id, visible, version, changeset, timestamp, user, uid, lat, lon, tags)
    for node rows whose changeset exists, visible or not."""
    authors = authors if authors is not None else changeset_authors(t)
    heads = _restrict(t.nodes, "id", ids)
    tags = collect_tags(_restrict(t.node_tags, "node_id", ids), "node_id")
    return (
        _with_author(heads, authors)
        .join(tags, "id", "left")
        .select(
            "id",
            "visible",
            "version",
            F.col("changeset_id").alias("changeset"),
            "timestamp",
            "user",
            "uid",
            decode("latitude").alias("lat"),
            decode("longitude").alias("lon"),
            "tags",
        )
    )


def assemble_ways(t: MapTables, ids: DataFrame | None = None, authors: DataFrame | None = None) -> DataFrame:
    """Typed way rows with tags and ordered node references, for headers with a changeset."""
    authors = authors if authors is not None else changeset_authors(t)
    heads = _restrict(t.ways, "id", ids)
    tags = collect_tags(_restrict(t.way_tags, "way_id", ids), "way_id")
    nodes = collect_way_nodes(_restrict(t.way_nodes, "way_id", ids)).withColumnRenamed("way_id", "id")
    return (
        _with_author(heads, authors)
        .join(tags, "id", "left")
        .join(nodes, "id", "left")
        .select("id", "visible", "version", F.col("changeset_id").alias("changeset"), "timestamp", "user", "uid",
                "tags", "nodes")
    )


def assemble_relations(t: MapTables, ids: DataFrame | None = None, authors: DataFrame | None = None) -> DataFrame:
    """Typed relation rows with tags and ordered members, for headers with a changeset."""
    authors = authors if authors is not None else changeset_authors(t)
    heads = _restrict(t.relations, "id", ids)
    tags = collect_tags(_restrict(t.relation_tags, "relation_id", ids), "relation_id")
    members = collect_members(_restrict(t.members, "relation_id", ids)).withColumnRenamed("relation_id", "id")
    return (
        _with_author(heads, authors)
        .join(tags, "id", "left")
        .join(members, "id", "left")
        .select("id", "visible", "version", F.col("changeset_id").alias("changeset"), "timestamp", "user", "uid",
                "tags", "members")
    )


def assemble_all(t: MapTables, sections: tuple[int, int, int]) -> DataFrame:
    """Typed rows of all nodes, ways and relations with a changeset, in the order of (section, id) over all partitions.

    ``sections`` numbers the three kinds. Headers and children meet in the exchange that puts them in order, so this is
    the only one by entity.
    """
    authors = changeset_authors(t)
    parts = []
    for section, heads, tags, key in zip(
        sections, (t.nodes, t.ways, t.relations), (t.node_tags, t.way_tags, t.relation_tags), ("node_id", "way_id", "relation_id")
    ):
        place = [F.col(c) if c in heads.columns else F.lit(None).cast("int").alias(c) for c in ("latitude", "longitude")]
        head = F.struct("visible", "version", F.col("changeset_id").alias("changeset"), "timestamp", "user", "uid", *place)
        parts.append(_with_author(heads, authors).select(F.lit(section).alias("section"), "id", head.alias("head")))
        children = [(tags, F.struct("k", "v").alias("tag"))]
        if key == "way_id":
            children.append((t.way_nodes, F.struct("sequence_id", "node_id").alias("node")))
        if key == "relation_id":
            children.append((t.members, _member().alias("member")))
        for rows, child in children:
            parts.append(rows.where(F.col(key).isNotNull()).select(F.lit(section).alias("section"), F.col(key).alias("id"), child))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    order = ["section", "id"]
    return (
        rows.repartitionByRange(*order)
        .groupBy(*order)
        .agg(F.collect_list("head").alias("heads"), F.sort_array(F.collect_list("tag")).alias("tags"),
             _node_list(F.col("node")), _member_list(F.col("member")))
        .sortWithinPartitions(*order)
        .select(*order, F.explode("heads").alias("head"), "tags", "nodes", "members")
        .select(*order, "head.*", "tags", "nodes", "members")
        .withColumns({"lat": decode("latitude"), "lon": decode("longitude")})
    )


def lookup(kind: str, t: MapTables, ids: DataFrame | None = None) -> DataFrame:
    """Zero or one typed row per id, visible or not."""
    if kind == "node":
        return assemble_nodes(t, ids).select(*NODE_COLUMNS)
    if kind == "way":
        return assemble_ways(t, ids).select(*WAY_COLUMNS)
    if kind == "relation":
        return assemble_relations(t, ids).select(*RELATION_COLUMNS)
    raise ValueError(f"unknown kind {kind!r}")


# Reference SQL (DuckDB): each changeset with its author when the user is public.
CHANGESET_AUTHORS_SQL = """
SELECT c.id AS changeset_id, u.display_name AS "user", u.id AS uid
FROM changesets c LEFT JOIN users u ON u.id = c.user_id AND u.data_public
"""
