"""Grid-cell operators: many boxes against all nodes, and per-cell statistics.

A range join of boxes with points plans as a nested loop in Spark, so boxes are
exploded into grid cells and joined to nodes on the cell as an equi-join, then
refined with the exact point-in-box test. Each box picks the finest level of a
multi-level grid at which it covers at most ``MAX_CELLS_PER_BOX`` cells, so a
city box is matched against a few small cells and a regional box against a few
large ones; the node side carries a cell only for levels that some box uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapextract.functions.geo import DEFAULT_CELL_SIZE, cell_x, cell_y, decode, in_box_columns

# Cell sizes of the grid levels, in degrees: 0.02 times powers of four.
LEVEL_SIZES = [0.02 * 4**level for level in range(7)]
MAX_CELLS_PER_BOX = 16
# Exploded request cells broadcast to the node scan when at most this many rows.
BROADCAST_CELL_ROWS = 1_000_000


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _cells(lon: Column, lat: Column, size: float) -> tuple[Column, Column]:
    """Cell of a point, on clamped coordinates so far-off values stay in range.

    Clamping is monotone, so a point inside a box always falls in one of the
    box's cells.
    """
    return cell_x(_clamp(lon, -180.0, 180.0), size), cell_y(_clamp(lat, -90.0, 90.0), size)


def explode_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """One row per (key, level, cx, cy) covered by each box, plus the ordered box corners."""
    w = F.least("minlon", "maxlon")
    e = F.greatest("minlon", "maxlon")
    s = F.least("minlat", "maxlat")
    n = F.greatest("minlat", "maxlat")
    level = None
    for lvl in reversed(range(len(LEVEL_SIZES))):
        x0, y0 = _cells(w, s, LEVEL_SIZES[lvl])
        x1, y1 = _cells(e, n, LEVEL_SIZES[lvl])
        fits = ((x1 - x0 + 1) * (y1 - y0 + 1)) <= MAX_CELLS_PER_BOX
        level = F.when(fits, F.lit(lvl)) if level is None else F.when(fits, F.lit(lvl)).otherwise(level)
    framed = boxes.select(
        key, w.alias("w"), s.alias("s"), e.alias("e"), n.alias("n"), level.alias("level")
    ).withColumn("size", F.element_at(F.array(*[F.lit(v) for v in LEVEL_SIZES]), F.col("level") + 1))
    cx0 = F.floor((_clamp(F.col("w"), -180.0, 180.0) + 180.0) / F.col("size")).cast("int")
    cx1 = F.floor((_clamp(F.col("e"), -180.0, 180.0) + 180.0) / F.col("size")).cast("int")
    cy0 = F.floor((_clamp(F.col("s"), -90.0, 90.0) + 90.0) / F.col("size")).cast("int")
    cy1 = F.floor((_clamp(F.col("n"), -90.0, 90.0) + 90.0) / F.col("size")).cast("int")
    return framed.select(
        key, "w", "s", "e", "n", "level",
        F.explode(F.sequence(cx0, cx1)).alias("cx"), cy0.alias("cy0"), cy1.alias("cy1"),
    ).select(key, "w", "s", "e", "n", "level", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))


def node_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    """Points (with latitude, longitude) with one row per used grid level and its cell."""
    lon = decode("longitude")
    lat = decode("latitude")
    per_level = [
        F.struct(F.lit(lvl).alias("level"), _cells(lon, lat, LEVEL_SIZES[lvl])[0].alias("cx"),
                 _cells(lon, lat, LEVEL_SIZES[lvl])[1].alias("cy"))
        for lvl in levels
    ]
    return points.withColumn("cell", F.explode(F.array(*per_level))).select("*", "cell.*").drop("cell")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions
    than that (a table stored as a few large row groups); a large table's scan
    already has enough partitions and is left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    key: str,
    broadcast_rows: int = BROADCAST_CELL_ROWS,
) -> DataFrame:
    """Pairs of box key and point row for every point inside a box (edges included).

    ``points`` needs fixed-point ``latitude`` and ``longitude``; ``boxes`` needs
    ``key`` and minlon, minlat, maxlon, maxlat with finite values. The exploded
    request cells are broadcast only when their counted size is within
    ``broadcast_rows``; otherwise both sides are shuffled on the cell.
    """
    cells = explode_boxes(boxes, key)
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())
    if not levels:
        return points.limit(0).select(F.lit(None).cast("bigint").alias(key), *points.columns)
    cell_rows = cells.count()
    right = F.broadcast(cells) if cell_rows <= broadcast_rows else cells
    located = node_cells(spread(points), levels)
    lat = decode("latitude")
    lon = decode("longitude")
    joined = located.join(right, ["level", "cx", "cy"])
    inside = lon.between(F.col("w"), F.col("e")) & lat.between(F.col("s"), F.col("n"))
    return joined.where(inside).select(key, *points.columns)


def nodes_in_boxes(nodes: DataFrame, boxes: DataFrame, key: str = "box_id", **kw) -> DataFrame:
    """Visible nodes inside each box: (key, id, changeset_id, latitude, longitude)."""
    visible = nodes.where(F.col("visible")).select("id", "changeset_id", "latitude", "longitude")
    return points_in_boxes(visible, boxes, key, **kw)


def node_cell_columns(size: float = DEFAULT_CELL_SIZE) -> list[Column]:
    """cx, cy of a node row at one cell size, as in the spatial layout."""
    return [cell_x(decode("longitude"), size).alias("cx"), cell_y(decode("latitude"), size).alias("cy")]


__all__ = ["explode_boxes", "node_cells", "points_in_boxes", "nodes_in_boxes", "node_cell_columns",
           "in_box_columns", "LEVEL_SIZES"]
