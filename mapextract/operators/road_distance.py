"""How far every point of the road network is from the nearest place of a kind, along the roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapextract.functions.geo import decode, great_circle
from mapextract.operators.roads import visible_roads
from mapextract.sources.storage import store_and_reread
from mapextract.sources.tables import MapTables


def places_of_kind(t: MapTables, key: str, value: str) -> DataFrame:
    """(node_id) of every visible node with exactly this tag."""
    tagged = t.node_tags.where((F.col("k") == key) & (F.col("v") == value)).select("node_id")
    return t.nodes.where("visible").select(F.col("id").alias("node_id")).join(tagged, "node_id", "left_semi").distinct()


def road_points(t: MapTables, places: DataFrame) -> DataFrame:
    """Every point of every road between its neighbouring stops: way_id, node_id, stop, back, ahead.

    A stop is a place, an end of a road, or a point that roads pass more than once; nothing else needs to
    be searched. ``back`` and ``ahead`` (node, metres) are the next stops on either side, null beyond the ends.
    """
    roads = visible_roads(t).withColumnRenamed("id", "way_id")
    rows = t.way_nodes.select("way_id", "node_id", "sequence_id").join(roads, "way_id", "left_semi").distinct()
    position = t.nodes.select(F.col("id").alias("node_id"), decode("latitude").alias("lat"), decode("longitude").alias("lon"))
    rows = rows.join(position.dropDuplicates(["node_id"]), "node_id")
    passed = rows.groupBy("node_id").agg((F.count("*") > 1).alias("shared"))
    rows = rows.join(passed, "node_id").join(places.withColumn("place", F.lit(True)), "node_id", "left")
    order = Window.partitionBy("way_id").orderBy("sequence_id")
    turned = Window.partitionBy("way_id").orderBy(F.desc("sequence_id"))
    step = F.coalesce(great_circle(F.lag("lat").over(order), F.lag("lon").over(order), F.col("lat"), F.col("lon")), F.lit(0.0))
    end = F.lag("node_id").over(order).isNull() | F.lead("node_id").over(order).isNull()
    rows = rows.withColumns({"step": step, "stop": F.col("shared") | F.col("place").isNotNull() | end})
    rows = rows.withColumn("along", F.sum("step").over(order))
    stop = F.when(F.col("stop"), F.struct(F.col("node_id").alias("node"), "along"))
    earlier = lambda window: F.last(stop, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("before", earlier(order)).withColumn("after", earlier(turned))
    leg = lambda other: F.when(
        F.col(other).isNotNull(), F.struct(F.col(f"{other}.node"), F.abs(F.col("along") - F.col(f"{other}.along")).alias("metres"))
    )
    return rows.select("way_id", "node_id", "stop", leg("before").alias("back"), leg("after").alias("ahead"))


def nearest_by_road(t: MapTables, key: str = "amenity", value: str = "parking") -> DataFrame:
    """(node_id, metres, place) for every point of a road: the nearest place along the roads, null if none can be reached.

    The search spreads from all places at once, a stop further in each round, and only stops that were just
    reached by a shorter way go on. Rounds are as many as the stops on the longest such way. Each is stored,
    so a lost executor costs one round. Points between two stops take the nearer way out at the end.
    """
    places = store_and_reread(places_of_kind(t, key, value))
    points = store_and_reread(road_points(t, places))
    stops = points.where("stop")
    links = stops.where("back IS NOT NULL").select(F.col("back.node").alias("a"), F.col("node_id").alias("b"), F.col("back.metres").alias("length"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "length")).where("a != b")
    links = store_and_reread(links.groupBy("a", "b").agg(F.min("length").alias("length")))
    reached = store_and_reread(
        stops.join(places, "node_id", "left_semi").select("node_id").distinct()
        .select("node_id", F.lit(0.0).alias("metres"), F.lit(True).alias("fresh"), F.col("node_id").alias("place"))
    )
    while not reached.where("fresh").isEmpty():
        sent = reached.where("fresh").join(links, F.col("node_id") == F.col("a")).select(
            F.col("b").alias("node_id"), (F.col("metres") + F.col("length")).alias("metres"), F.lit(True).alias("fresh"), "place"
        )
        # Of equal distances the known one is least, as false comes before true, so only shorter ways are fresh.
        best = F.min(F.struct("metres", "fresh", "place")).alias("best")
        known = reached.withColumn("fresh", F.lit(False))
        reached = store_and_reread(known.unionByName(sent).groupBy("node_id").agg(best).select("node_id", "best.*"))
    itself = F.struct(F.col("node_id").alias("node"), F.lit(0.0).alias("metres"))
    ways_out = points.select("node_id", F.explode(F.when(F.col("stop"), F.array(itself)).otherwise(F.array("back", "ahead"))).alias("out"))
    found = reached.select(F.col("node_id").alias("node"), F.col("metres").alias("rest"), "place")
    total = F.when(F.col("rest").isNotNull(), F.struct((F.col("metres") + F.col("rest")).alias("metres"), "place"))
    return (
        ways_out.select("node_id", "out.node", "out.metres").join(found, "node", "left")
        .groupBy("node_id").agg(F.min(total).alias("best"))
        .select("node_id", "best.metres", "best.place")
    )
