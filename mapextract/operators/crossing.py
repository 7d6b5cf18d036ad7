"""Ways that pass through a box without any node inside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapextract.functions.geo import as_bbox, decode
from mapextract.sources.tables import MapTables


def segment_touches_box(x1: Column, y1: Column, x2: Column, y2: Column, w: float, s: float, e: float, n: float) -> Column:
    """Liang-Barsky clipping: does the closed segment meet the closed rectangle?"""
    dx, dy = x2 - x1, y2 - y1
    t0, t1 = F.lit(0.0), F.lit(1.0)
    ok = F.lit(True)
    for p, q in ((-dx, x1 - F.lit(w)), (dx, F.lit(e) - x1), (-dy, y1 - F.lit(s)), (dy, F.lit(n) - y1)):
        r = q / p
        ok = ok & ~((p == 0) & (q < 0))
        t0 = F.when(p < 0, F.greatest(t0, r)).otherwise(t0)
        t1 = F.when(p > 0, F.least(t1, r)).otherwise(t1)
    return ok & (t0 <= t1)


def ways_through_box(points: DataFrame, box) -> DataFrame:
    """(id) of ways with no point inside the box but a segment touching it.

    ``points`` has way_id, sequence_id and the node's latitude and longitude in fixed point; repeated rows
    count once. Segments come from a window over each way's points in sequence order. Only
    segments whose own bounding box overlaps the box reach the exact clipping test.
    """
    w, s, e, n = as_bbox(box).ordered
    order = Window.partitionBy("way_id").orderBy("sequence_id")
    seg = (
        points.select("way_id", "sequence_id", decode("longitude").alias("x"), decode("latitude").alias("y")).distinct()
        .select("way_id", "x", "y", F.lag("x").over(order).alias("px"), F.lag("y").over(order).alias("py"))
    )
    inside = F.col("x").between(w, e) & F.col("y").between(s, n)
    overlaps = (
        (F.least("x", "px") <= e) & (F.greatest("x", "px") >= w) & (F.least("y", "py") <= n) & (F.greatest("y", "py") >= s)
    )
    touches = F.col("px").isNotNull() & overlaps & segment_touches_box(
        F.col("px"), F.col("py"), F.col("x"), F.col("y"), w, s, e, n
    )
    per_way = seg.groupBy("way_id").agg(
        F.max(inside.cast("int")).alias("has_inside"), F.max(touches.cast("int")).alias("touches")
    )
    return per_way.where((F.col("has_inside") == 0) & (F.col("touches") == 1)).select(F.col("way_id").alias("id"))


def ways_crossing_box(t: MapTables, box) -> DataFrame:
    """(id) of visible ways that pass through the box without a point inside; reads all ways."""
    places = t.nodes.select(F.col("id").alias("node_id"), "latitude", "longitude")
    visible = t.ways.where("visible").select(F.col("id").alias("way_id"))
    return ways_through_box(t.way_nodes.join(visible, "way_id", "left_semi").join(places, "node_id"), box)
