"""The bounded reference expansion behind a map extract, for one box or many.

Every set is a DataFrame of ``keys + [id]``: ``keys`` is empty for a single
box and e.g. ``["box_id"]`` when many requests are expanded in one job. The
expansion is not a fixpoint: completion nodes select no further ways, and only
direct parents of the first relations are added.

Two profiles exist. ``modular`` (the default) expands ids from child rows even
when a way or relation header is missing or invisible, but drops direct nodes
without a changeset. ``monolithic`` keeps only visible way and relation
headers while expanding, and lets a node without a changeset still select ways
and relations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.sources.tables import MapTables

PROFILES = ("modular", "monolithic")


@dataclass
class ExtractSets:
    keys: list[str]
    ways: DataFrame  # W: keys + id
    nodes: DataFrame  # N
    first_relations: DataFrame  # R1
    relations: DataFrame  # R
    profile: str
    # Known for a single box only.
    direct: DataFrame | None = None  # D
    completion: DataFrame | None = None  # way nodes not in D (existence not checked)


def nodes_of_ways(way_nodes: DataFrame, way_ids: DataFrame, keys: list[str]) -> DataFrame:
    """keys + id of all nodes that the way-node rows of the ways name."""
    refs = way_nodes.select(F.col("way_id").alias("id"), "node_id")
    return refs.join(way_ids, "id").select(*keys, F.col("node_id").alias("id")).distinct()


def relations_of_members(t: MapTables, kind: str, member_ids: DataFrame, keys: list[str]) -> DataFrame:
    """keys + id of relations holding a member of ``kind`` whose id is in ``member_ids``.

    Members are matched on both type and id, since each kind has its own id space.
    """
    refs = t.members.where(F.col("member_type") == kind).select("relation_id", F.col("member_id").alias("id"))
    return refs.join(member_ids, "id").select(*keys, F.col("relation_id").alias("id"))


def parent_relations(t: MapTables, relation_ids: DataFrame, keys: list[str]) -> DataFrame:
    """One step up the relation hierarchy; no recursion."""
    return relations_of_members(t, "Relation", relation_ids, keys)


def nodes_with_changeset(t: MapTables) -> DataFrame:
    """Ids of node rows whose changeset row exists."""
    return t.nodes.join(t.changesets.select(F.col("id").alias("changeset_id")), "changeset_id", "left_semi").select(
        "id"
    )


def seed_nodes(t: MapTables, profile: str = "modular") -> DataFrame:
    """(id, way_id, latitude, longitude) of nodes that can select others: a row for each way of a node, or one without a way.

    What depends on the node alone is settled here, before nodes are paired with boxes.
    """
    nodes = t.nodes.where("visible").select("id", "latitude", "longitude")
    refs = t.way_nodes.select(F.col("node_id").alias("id"), "way_id").distinct()
    if profile == "modular":
        nodes = nodes.join(nodes_with_changeset(t), "id", "left_semi")
    else:
        refs = refs.join(t.ways.where("visible").select(F.col("id").alias("way_id")), "way_id", "left_semi")
    return nodes.join(refs, "id", "left").select("id", "way_id", "latitude", "longitude")


def expand(t: MapTables, seeds: DataFrame, keys: list[str], profile: str = "modular",
           cut: Callable[[DataFrame], DataFrame] = lambda df: df) -> ExtractSets:
    """Expand the nodes inside each box (``seeds``: keys + id + way_id, rows of ``seed_nodes`` that are paired with boxes).

    A box's nodes on a way all come back as nodes of that way. So only the box's ways and its nodes on no way are
    kept, far fewer than its nodes, and the two parts of N need no comparison. ``cut`` is applied to
    the sets that several later steps read; passing a function that stores them computes each once, cuts its lineage
    and gives the planner its real size.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    ways = cut(seeds.where("way_id IS NOT NULL").select(*keys, F.col("way_id").alias("id")).distinct())
    lone = cut(seeds.where("way_id IS NULL").select(*keys, "id"))
    present = nodes_with_changeset(t) if profile == "modular" else t.nodes.select("id")
    refs = t.way_nodes.join(present.withColumnRenamed("id", "node_id"), "node_id", "left_semi")
    on_ways = cut(nodes_of_ways(refs, ways, keys))
    nodes = on_ways.unionByName(lone)
    shown = lambda ids: ids if profile == "modular" else ids.join(t.relations.where("visible").select("id"), "id", "left_semi")
    first = cut(shown(
        relations_of_members(t, "Way", ways, keys).unionByName(relations_of_members(t, "Node", nodes, keys)).distinct()
    ))
    relations = cut(first.unionByName(shown(parent_relations(t, first, keys))).distinct())
    return ExtractSets(keys, ways, nodes, first, relations, profile)
