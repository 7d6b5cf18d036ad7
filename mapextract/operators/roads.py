"""The road network as connected pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.operators.components import connected_components
from mapextract.sources.tables import MapTables


def visible_roads(t: MapTables, key: str = "highway") -> DataFrame:
    """The id of every visible way tagged ``key``."""
    tagged = t.way_tags.where(F.col("k") == key).select(F.col("way_id").alias("id")).distinct()
    return t.ways.where("visible").select("id").join(tagged, "id", "left_semi")


def road_islands(t: MapTables, key: str = "highway") -> DataFrame:
    """(id, island, roads): every visible way tagged ``key`` with the smallest road id that it leads to.

    Roads that share a node are joined. All roads at a node are linked to the smallest one there, so a
    busy node costs one link for each road.
    """
    roads = visible_roads(t, key)
    at = t.way_nodes.select(F.col("way_id").alias("id"), "node_id").join(roads, "id", "left_semi").distinct()
    least = at.groupBy("node_id").agg(F.min("id").alias("b"))
    links = at.join(least, "node_id").select(F.col("id").alias("a"), "b")
    joined = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("island"))
    islands = roads.join(joined, "id", "left").withColumn("island", F.coalesce("island", "id"))
    return islands.join(islands.groupBy("island").agg(F.count("*").alias("roads")), "island").select("id", "island", "roads")
