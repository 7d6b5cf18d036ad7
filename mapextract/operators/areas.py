"""Rings of areas: the ways of multipolygon and boundary relations, joined end to end."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.operators.components import connected_components
from mapextract.operators.entities import collect_way_nodes
from mapextract.sources.storage import store_and_reread
from mapextract.sources.tables import MapTables

#: Values of a relation's tag "type" that make it an area.
AREA_TYPES = ["multipolygon", "boundary"]


def join_ring(ways: list[list[int]]) -> list[int]:
    """The nodes along a ring of ways, of which each ends where just one other does. Joints occur once, the first node again at the end."""
    ends = defaultdict(list)
    for i, nodes in enumerate(ways):
        ends[nodes[0]].append(i)
        ends[nodes[-1]].append(i)
    ring, at = list(ways[0]), 0
    for _ in ways[1:]:
        at = next(i for i in ends[ring[-1]] if i != at)
        nodes = ways[at]
        ring += nodes[1:] if nodes[0] == ring[-1] else nodes[-2::-1]
    return ring


def _ring(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("way_id")
    nodes = join_ring(rows.column("nodes").to_pylist())
    return pa.table([rows.column("group").slice(0, 1), pa.array([nodes], pa.list_(pa.int64()))], names=["group", "nodes"])


def area_ways(t: MapTables) -> DataFrame:
    """(relation_id, way_id, first, last) for every visible way of two nodes or more in a visible area, with its end nodes."""
    typed = t.relation_tags.where((F.col("k") == "type") & F.col("v").isin(AREA_TYPES)).select(F.col("relation_id").alias("id"))
    areas = t.relations.where("visible").select("id").join(typed, "id", "left_semi").withColumnRenamed("id", "relation_id")
    held = t.members.where("member_type = 'Way'").select("relation_id", F.col("member_id").alias("way_id")).distinct()
    held = held.join(areas, "relation_id")
    visible = t.ways.where("visible").select(F.col("id").alias("way_id"))
    ends = (
        t.way_nodes.join(held.select("way_id").distinct(), "way_id").groupBy("way_id")
        .agg(F.min_by("node_id", "sequence_id").alias("first"), F.max_by("node_id", "sequence_id").alias("last"),
             F.min("sequence_id").alias("a"), F.max("sequence_id").alias("b"))
        .where("a < b").drop("a", "b")
    )
    return held.join(visible, "way_id").join(ends, "way_id").select("relation_id", "way_id", "first", "last")


def area_rings(t: MapTables) -> DataFrame:
    """(relation_id, ring, ways, closed, nodes) for every group of an area's ways that are linked by shared end nodes.

    ``ring`` is the smallest way id of the group. It is closed if just two way ends meet at each of its end nodes, which
    makes it a single ring; only then are its nodes listed. Groups are found by linking the ways at a node to the
    smallest one there, so an area with very many ways is spread over all tasks; a task only ever joins one ring.
    """
    pieces = store_and_reread(area_ways(t).withColumn("piece", F.monotonically_increasing_id()))
    ends = pieces.select("relation_id", "piece", F.explode(F.array("first", "last")).alias("node_id"))
    joints = ends.groupBy("relation_id", "node_id").agg(F.min("piece").alias("b"), F.count("*").alias("n"))
    met = ends.join(joints, ["relation_id", "node_id"])
    roots = connected_components(met.select(F.col("piece").alias("a"), "b")).withColumnRenamed("node", "piece")
    sound = met.groupBy("piece").agg((F.max(F.abs(F.col("n") - 2)) == 0).alias("sound"))
    grouped = store_and_reread(
        pieces.join(sound, "piece").join(roots, "piece", "left")
        .select("relation_id", "way_id", "sound", F.coalesce("root", "piece").alias("group"))
    )
    groups = grouped.groupBy("relation_id", "group").agg(
        F.min("way_id").alias("ring"), F.count("*").alias("ways"), F.min("sound").alias("closed")
    )
    of_rings = grouped.join(groups.where("closed").select("group"), "group").select("group", "way_id")
    refs = t.way_nodes.join(of_rings.select("way_id").distinct(), "way_id").distinct()
    rings = of_rings.join(collect_way_nodes(refs), "way_id").groupBy("group").applyInArrow(_ring, "group long, nodes array<long>")
    return groups.join(rings, "group", "left").select("relation_id", "ring", "ways", "closed", "nodes")
