"""Boxes as runs of the nodes' tile number, which interleaves a 16-bit column and row of the world's grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapextract.functions.geo import SCALE, BBox, as_bbox

#: Halvings of the world in each direction.
DEPTH = 16
#: Fixed-point width of the world from its west and south edges, by axis.
SPANS = {"longitude": 360 * SCALE, "latitude": 180 * SCALE}


def grid_index(fixed: Column, axis: str) -> Column:
    """The column or row of a fixed-point coordinate."""
    span = SPANS[axis]
    return F.call_function("div", (fixed.cast("long") + span // 2) * (2**DEPTH - 1), F.lit(span))


def _span(low: Column, high: Column, axis: str) -> tuple[Column, Column]:
    """The columns or rows from the least to the greatest fixed-point coordinate whose degrees lie between two numbers."""
    first, last = F.ceil(low * SCALE), F.floor(high * SCALE)
    first = F.when((first - 1) / F.lit(1e7) >= low, first - 1).when(first / F.lit(1e7) >= low, first).otherwise(first + 1)
    last = F.when((last + 1) / F.lit(1e7) <= high, last + 1).when(last / F.lit(1e7) <= high, last).otherwise(last - 1)
    edge = SPANS[axis] // 2
    first, last = F.greatest(first, F.lit(-edge)), F.least(last, F.lit(edge))
    return F.when(first <= last, grid_index(first, axis)), F.when(first <= last, grid_index(last, axis))


def tile_ranges(boxes: DataFrame, key: str) -> DataFrame:
    """(key, first_tile, last_tile): the longest runs of tile numbers that each box covers.

    The world is quartered again and again; a quarter inside the box is a run of its own, and one outside is
    dropped. Runs that adjoin are then joined. Boxes without a fixed-point position give no row.
    """
    x0, x1 = _span(F.least("minlon", "maxlon"), F.greatest("minlon", "maxlon"), "longitude")
    y0, y1 = _span(F.least("minlat", "maxlat"), F.greatest("minlat", "maxlat"), "latitude")
    spans = boxes.select(key, x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")).where("x0 IS NOT NULL AND y0 IS NOT NULL")
    edges = ["x0", "x1", "y0", "y1"]
    shapes = spans.select(*edges).distinct()
    # code: the quarter's number among those of its size.
    quarters = shapes.select(*edges, *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "code")], F.lit(DEPTH).alias("depth"))
    for depth in range(DEPTH - 1, -1, -1):
        size = 2 ** (depth + 1)
        inside = (F.col("x") >= F.col("x0")) & (F.col("x") + size - 1 <= F.col("x1")) & (F.col("y") >= F.col("y0")) & (F.col("y") + size - 1 <= F.col("y1"))
        whole = (F.col("depth") > depth + 1) | inside
        half = size // 2
        parts = [
            F.struct((F.col("x") + a * half).alias("x"), (F.col("y") + b * half).alias("y"),
                     (F.col("code") * 4 + 2 * a + b).alias("code"), F.lit(depth).alias("depth"))
            for a in (0, 1) for b in (0, 1)
        ]
        meets = lambda q: (
            (q["x"] <= F.col("x1")) & (q["x"] + half - 1 >= F.col("x0")) & (q["y"] <= F.col("y1")) & (q["y"] + half - 1 >= F.col("y0"))
        )
        split = F.when(whole, F.array(F.struct("x", "y", "code", "depth"))).otherwise(F.filter(F.array(*parts), meets))
        quarters = quarters.select(*edges, F.explode(split).alias("q")).select(*edges, "q.*")
    tiles = F.pow(F.lit(4.0), F.col("depth")).cast("long")
    runs = quarters.select(*edges, (F.col("code") * tiles).alias("first"), ((F.col("code") + 1) * tiles - 1).alias("last"))
    order = Window.partitionBy(*edges).orderBy("first")
    starts = (F.col("first") != F.coalesce(F.lag("last").over(order), F.lit(-2)) + 1).cast("long")
    joined = (
        runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
        .groupBy(*edges, "run").agg(F.min("first").alias("first_tile"), F.max("last").alias("last_tile"))
    )
    return spans.join(joined, edges).select(key, "first_tile", "last_tile")


def _ranges_around(box: BBox, most: int) -> list[tuple[int, int]]:
    """At most ``most`` runs of tile numbers that together hold every position in one box, and maybe some around it."""
    w, s, e, n = box.ordered
    at = lambda degrees, span: int((min(max(degrees * SCALE, -span // 2), span // 2) + span // 2) * (2**DEPTH - 1) // span)
    # A column and row more on each side make up for rounding.
    x0, x1 = at(w, SPANS["longitude"]) - 1, at(e, SPANS["longitude"]) + 1
    y0, y1 = at(s, SPANS["latitude"]) - 1, at(n, SPANS["latitude"]) + 1
    quarters, depth = [(0, 0, 0)], DEPTH
    while depth:
        half = 2 ** (depth - 1)
        parts = [(x + a * half, y + b * half, code * 4 + 2 * a + b) for x, y, code in quarters for a in (0, 1) for b in (0, 1)]
        parts = [(x, y, code) for x, y, code in parts if x <= x1 and x + half > x0 and y <= y1 and y + half > y0]
        if len(parts) > most:
            break
        quarters, depth = parts, depth - 1
    runs = []
    for code in sorted(code for _, _, code in quarters):
        first, last = code * 4**depth, (code + 1) * 4**depth - 1
        if runs and runs[-1][1] == first - 1:
            runs[-1] = (runs[-1][0], last)
        else:
            runs.append((first, last))
    return runs


def in_tile_ranges(box: BBox | tuple, most: int = 16) -> Column:
    """A condition on ``tile`` that holds for all nodes in a box, for tables stored in its order.

    It is a few ranges, so the scan skips other row groups. Nodes without a tile number pass, so the exact test has to follow.
    """
    box = as_bbox(box)
    if box.has_nan:
        return F.lit(False)
    found = F.col("tile").isNull()
    for first, last in _ranges_around(box, most):
        found = found | F.col("tile").between(first, last)
    return found
