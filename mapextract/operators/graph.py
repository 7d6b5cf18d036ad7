"""Recursive operators over the relation hierarchy and the full dependency closure.

Each is a semi-naive iteration of DataFrame joins: only the newest frontier is
joined in each round, and the accumulated result is checkpointed into the
cluster's shared checkpoint folder so lineage stays short and a lost executor
only recomputes one round. The driver sees only whether a frontier is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.storage import cut_lineage
from mapextract.sources.tables import MapTables

_cut = cut_lineage


def relation_edges(t: MapTables) -> DataFrame:
    """(parent, child) for every Relation membership, deduplicated."""
    return (
        t.members.where(F.col("member_type") == "Relation")
        .select(F.col("relation_id").alias("parent"), F.col("member_id").alias("child"))
        .distinct()
    )


def ancestors(edges: DataFrame) -> DataFrame:
    """(relation_id, ancestor_id, depth): every ancestor reachable by one or more edges,
    with the length of the shortest path. Cycles terminate because known pairs are
    never revisited; a relation on a cycle is its own ancestor."""
    step = edges.select(F.col("child").alias("via"), F.col("parent").alias("up"))
    known = _cut(edges.select(F.col("child").alias("relation_id"), F.col("parent").alias("ancestor_id"),
                              F.lit(1).alias("depth")))
    frontier = known
    while True:
        nxt = (
            frontier.join(step, frontier["ancestor_id"] == step["via"])
            .select("relation_id", F.col("up").alias("ancestor_id"), (F.col("depth") + 1).alias("depth"))
            .join(known, ["relation_id", "ancestor_id"], "left_anti")
            .groupBy("relation_id", "ancestor_id")
            .agg(F.min("depth").alias("depth"))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        known = known.unionByName(nxt)
        frontier = nxt
    return known


def relation_ancestors(t: MapTables) -> DataFrame:
    return ancestors(relation_edges(t)).select("relation_id", "ancestor_id", F.col("depth").cast("int"))


def relation_depth(t: MapTables) -> DataFrame:
    """(id, height, in_cycle) for every relation header.

    Each round places the relations whose children are all placed, so its number is
    their height. Relations never placed reach a cycle; only their edges are searched for cycles.
    """
    heads = t.relations.select("id").distinct()
    edges = _cut(
        relation_edges(t)
        .join(heads.select(F.col("id").alias("parent")), "parent", "left_semi")
        .join(heads.select(F.col("id").alias("child")), "child", "left_semi")
    )
    parents = lambda pairs: pairs.select(F.col("parent").alias("id")).distinct()
    placed = _cut(heads.join(parents(edges), "id", "left_anti").withColumn("height", F.lit(0)))
    heights, height = placed, 0
    while not placed.isEmpty() and not edges.isEmpty():
        height += 1
        left = _cut(edges.join(placed.select(F.col("id").alias("child")), "child", "left_anti"))
        placed = _cut(parents(edges).join(parents(left), "id", "left_anti").withColumn("height", F.lit(height)))
        heights, edges = heights.unionByName(placed), left
    cyclic = ancestors(edges).where(F.col("relation_id") == F.col("ancestor_id")).select(
        F.col("relation_id").alias("id"), F.lit(True).alias("c")
    )
    return (
        heads.join(heights, "id", "left")
        .join(cyclic, "id", "left")
        .select("id", F.col("height").cast("int"), F.coalesce(F.col("c"), F.lit(False)).alias("in_cycle"))
    )


def relation_bounds(t: MapTables) -> DataFrame:
    """Bounding box (fixed point) over all nodes a relation contains at any depth.

    Each relation's own box (node members and way members' nodes) is computed
    once. Boxes then grow upwards: each round hands those that grew to the relations
    that hold them, until none grows, which cycles allow too.
    """
    pos = t.nodes.select(F.col("id").alias("node_id"), "latitude", "longitude")
    way_box = (
        t.way_nodes.select("way_id", "node_id").distinct().join(pos, "node_id")
        .groupBy("way_id")
        .agg(F.min("latitude").alias("a"), F.max("latitude").alias("b"),
             F.min("longitude").alias("c"), F.max("longitude").alias("d"))
    )
    node_part = (
        t.members.where(F.col("member_type") == "Node")
        .select("relation_id", F.col("member_id").alias("node_id")).distinct()
        .join(pos, "node_id")
        .select("relation_id", F.col("latitude").alias("a"), F.col("latitude").alias("b"),
                F.col("longitude").alias("c"), F.col("longitude").alias("d"))
    )
    way_part = (
        t.members.where(F.col("member_type") == "Way")
        .select("relation_id", F.col("member_id").alias("way_id")).distinct()
        .join(way_box, "way_id")
        .select("relation_id", "a", "b", "c", "d")
    )
    extremes = [F.min("a").alias("a"), F.max("b").alias("b"), F.min("c").alias("c"), F.max("d").alias("d")]
    boxes = _cut(node_part.unionByName(way_part).groupBy("relation_id").agg(*extremes))
    edges = _cut(relation_edges(t))
    grown = boxes
    while not grown.isEmpty():
        handed = (
            edges.join(grown.withColumnRenamed("relation_id", "child"), "child")
            .groupBy(F.col("parent").alias("relation_id")).agg(*extremes)
        )
        held = boxes.select("relation_id", F.struct("a", "b", "c", "d").alias("held"))
        wider = F.struct(*[
            pick(c, f"held.{c}").alias(c) for c, pick in zip("abcd", (F.least, F.greatest, F.least, F.greatest))
        ])
        grown = _cut(
            handed.join(held, "relation_id", "left").select("relation_id", "held", wider.alias("wider"))
            .where(~F.col("wider").eqNullSafe(F.col("held"))).select("relation_id", "wider.*")
        )
        boxes = _cut(boxes.join(grown, "relation_id", "left_anti").unionByName(grown))
    rels = t.members.select("relation_id").distinct()
    return rels.join(boxes, "relation_id", "left").select(
        "relation_id", F.col("a").alias("min_lat"), F.col("b").alias("max_lat"),
        F.col("c").alias("min_lon"), F.col("d").alias("max_lon"),
    )


KIND_OF_MEMBER = {"Node": "node", "Way": "way", "Relation": "relation"}


def _stored_by(edges: DataFrame, *keys: str) -> DataFrame:
    """``edges`` stored once, dealt out and sorted by ``keys``, so that every round of an iteration joins them in place.

    The hint keeps them from being broadcast, which would pass them through the driver in each round.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _cut(edges.repartition(partitions, *keys).sortWithinPartitions(*keys)).hint("merge")


def dependency_closure(t: MapTables, start: DataFrame, holders: bool = True) -> DataFrame:
    """Fixpoint of (kind, id): members of included relations, nodes of included ways,
    and with ``holders`` every relation holding an included entity."""
    kind_of = F.when(F.col("member_type") == "Node", "node").when(F.col("member_type") == "Way", "way").when(
        F.col("member_type") == "Relation", "relation"
    )
    members = t.members.select("relation_id", kind_of.alias("mkind"), "member_id").where(F.col("mkind").isNotNull())
    members = members.distinct()
    members_of = _stored_by(members, "relation_id")
    holders_of = _stored_by(members, "mkind", "member_id") if holders else None
    nodes_of = _stored_by(t.way_nodes.select("way_id", "node_id"), "way_id")
    known = _cut(start.select("kind", "id").distinct())
    frontier = known
    while True:
        rels = frontier.where(F.col("kind") == "relation").select(F.col("id").alias("relation_id"))
        ways = frontier.where(F.col("kind") == "way").select(F.col("id").alias("way_id"))
        down = members_of.join(rels, "relation_id").select(F.col("mkind").alias("kind"), F.col("member_id").alias("id"))
        found = down.unionByName(
            nodes_of.join(ways, "way_id").select(F.lit("node").alias("kind"), F.col("node_id").alias("id"))
        )
        if holders:
            held = frontier.select(F.col("kind").alias("mkind"), F.col("id").alias("member_id"))
            up = holders_of.join(held, ["mkind", "member_id"])
            found = found.unionByName(up.select(F.lit("relation").alias("kind"), F.col("relation_id").alias("id")))
        nxt = _cut(found.distinct().join(known.hint("merge"), ["kind", "id"], "left_anti"))
        if nxt.isEmpty():
            break
        known = known.unionByName(nxt)
        frontier = nxt
    return known


def tagged_entities(t: MapTables, key: str) -> DataFrame:
    """(kind, id) of every visible node, way and relation with a tag whose key is exactly ``key``."""
    parts = []
    for kind, heads, tags in (("node", t.nodes, t.node_tags), ("way", t.ways, t.way_tags), ("relation", t.relations, t.relation_tags)):
        ids = tags.where(F.col("k") == key).select(F.col(f"{kind}_id").alias("id")).distinct()
        parts.append(heads.where("visible").select("id").join(ids, "id").select(F.lit(kind).alias("kind"), "id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
