"""Reverse indexes and nested child lists over the reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions.geo import decode
from mapextract.operators.entities import collect_tags
from mapextract.sources.tables import MapTables


def ways_of_nodes_index(t: MapTables) -> DataFrame:
    """(node_id, way_ids ascending) for every node id used by a way, dangling ids included.

    Pairs are deduplicated before grouping, so a hot node's list is built from
    distinct pairs aggregated partially on each executor.
    """
    return (
        t.way_nodes.select("node_id", "way_id")
        .distinct()
        .groupBy("node_id")
        .agg(F.sort_array(F.collect_list("way_id")).alias("way_ids"))
    )


def relations_of_members_index(t: MapTables) -> DataFrame:
    """(member_type, member_id, relation_ids ascending) for every typed member."""
    return (
        t.members.select("member_type", "member_id", "relation_id")
        .distinct()
        .groupBy("member_type", "member_id")
        .agg(F.sort_array(F.collect_list("relation_id")).alias("relation_ids"))
    )


def parent_relation_pairs(t: MapTables) -> DataFrame:
    """(relation_id, parent_id) for every direct Relation membership; one level only."""
    return (
        t.members.where(F.col("member_type") == "Relation")
        .select(F.col("member_id").alias("relation_id"), F.col("relation_id").alias("parent_id"))
        .distinct()
    )


def collect_all_tags(t: MapTables) -> DataFrame:
    """(kind, id, tags) for every entity having tag rows, whether or not it exists."""
    return (
        collect_tags(t.node_tags, "node_id").select(F.lit("node").alias("kind"), "id", "tags")
        .unionByName(collect_tags(t.way_tags, "way_id").select(F.lit("way").alias("kind"), "id", "tags"))
        .unionByName(
            collect_tags(t.relation_tags, "relation_id").select(F.lit("relation").alias("kind"), "id", "tags")
        )
    )


def way_geometry(t: MapTables) -> DataFrame:
    """One row per way-node row with the node's position in degrees (null when missing)."""
    pos = t.nodes.select(F.col("id").alias("node_id"), decode("latitude").alias("lat"), decode("longitude").alias("lon"))
    return t.way_nodes.join(pos, "node_id", "left").select("way_id", "sequence_id", "node_id", "lat", "lon")


# Reference SQL (DuckDB) stating what the index queries return.
WAYS_OF_NODES_SQL = """
SELECT node_id, list(DISTINCT way_id ORDER BY way_id) AS way_ids
FROM current_way_nodes GROUP BY node_id
"""

RELATIONS_OF_MEMBERS_SQL = """
SELECT member_type, member_id, list(DISTINCT relation_id ORDER BY relation_id) AS relation_ids
FROM current_relation_members GROUP BY member_type, member_id
"""

PARENT_RELATIONS_SQL = """
SELECT DISTINCT member_id AS relation_id, relation_id AS parent_id
FROM current_relation_members WHERE member_type = 'Relation'
"""

COLLECT_WAY_NODES_SQL = """
SELECT way_id, list(node_id ORDER BY sequence_id) AS nodes FROM current_way_nodes GROUP BY way_id
"""

WAY_GEOMETRY_SQL = """
SELECT w.way_id, w.sequence_id, w.node_id, n.latitude / 1e7 AS lat, n.longitude / 1e7 AS lon
FROM current_way_nodes w LEFT JOIN current_nodes n ON n.id = w.node_id
"""
