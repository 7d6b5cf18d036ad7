"""Ways stored for box reads: an index of ways by the cells that they cover, and way-node rows by the cell of their node.

A box reads only the folders and row groups of cells that it meets. The index tells how far its ways
reach, and so where the rest of their nodes lies.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions.geo import DEFAULT_CELL_SIZE, SCALE, as_bbox, cell_x, cell_y, decode
from mapextract.operators.crossing import ways_through_box
from mapextract.plans.storage import TILE_CELLS, Area, cells_of_box, in_areas, with_cells, write_by_cell
from mapextract.schema import TABLE_DDL
from mapextract.sources.tables import MapTables, table_path

WAY_NODES_DDL = TABLE_DDL["current_way_nodes"] + ", cx INT, cy INT"
WAY_POINTS_DDL = WAY_NODES_DDL + ", latitude INT, longitude INT"
WAY_INDEX_DDL = "way_id BIGINT, level INT, cx INT, cy INT, min_lat INT, max_lat INT, min_lon INT, max_lon INT"
FOLDERS_DDL = ", tile_x INT, tile_y INT"
#: Folder names of a map's way index and way-node rows.
WAY_INDEX, WAY_POINTS = "way_index", "way_points"


def cell_sizes(cell_size: float = DEFAULT_CELL_SIZE) -> list[float]:
    """Cell sizes of the index's levels: doubled until two cells span the world."""
    sizes = [cell_size]
    while sizes[-1] < 360:
        sizes.append(sizes[-1] * 2)
    return sizes


def index_ways(bounds: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per way and cell that its bounds cover, at the finest level with two columns and rows of cells at most.

    ``bounds`` has way_id and min_lat, max_lat, min_lon, max_lon in fixed point; ways without bounds give no row.
    """
    covers = []
    for level, size in enumerate(cell_sizes(cell_size)):
        x0, x1 = cell_x(decode("min_lon"), size), cell_x(decode("max_lon"), size)
        y0, y1 = cell_y(decode("min_lat"), size), cell_y(decode("max_lat"), size)
        cover = F.struct(F.lit(level).alias("level"), x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))
        covers.append(F.when((x1 - x0 <= 1) & (y1 - y0 <= 1), cover))
    edges = ["min_lat", "max_lat", "min_lon", "max_lon"]
    return (
        bounds.where(F.col("min_lat").isNotNull())
        .select("way_id", F.coalesce(*covers).alias("c"), *edges)
        .select("way_id", "c", F.explode(F.sequence("c.x0", "c.x1")).alias("cx"), *edges)
        .select("way_id", "c.level", "cx", F.explode(F.sequence("c.y0", "c.y1")).alias("cy"), *edges)
    )


def write_way_index(bounds: DataFrame, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> None:
    """Write the index with a folder per level and block of cells, sorted by cell within."""
    write_by_cell(index_ways(bounds, cell_size).withColumn("at_level", F.col("level")), path, folders=["at_level"])


def read_way_index(spark: SparkSession, path: str, box=None, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """The stored index; with a box, only the rows of cells that meet it, read from few folders at each level."""
    rows = spark.read.schema(WAY_INDEX_DDL + ", at_level INT" + FOLDERS_DDL).parquet(path)
    if box is not None:
        # Folders and row groups are skipped by separate conditions, as each knows only its own columns.
        areas = [cells_of_box(box, size) for size in cell_sizes(cell_size)]
        by_level = [[(F.col(name) == level) & part for name, part in zip(("at_level", "level"), in_areas([area]))]
                    for level, area in enumerate(areas) if area]
        rows = rows.where(reduce(and_, [reduce(or_, parts) for parts in zip(*by_level)], F.lit(bool(by_level))))
    return rows.drop("at_level", "tile_x", "tile_y")


def write_way_nodes(t: MapTables, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> None:
    """Write every way-node row by the cell of its node, with the node's position.

    Rows whose node has no row are kept in a folder of their own, without a cell.
    """
    places = with_cells(t.nodes, cell_size).select(F.col("id").alias("node_id"), "cx", "cy", "latitude", "longitude")
    write_by_cell(t.way_nodes.join(places, "node_id", "left"), path, "way_id", "sequence_id")


def read_way_nodes(spark: SparkSession, path: str, areas: list[Area] | None = None, lost: bool = False,
                   ddl: str = WAY_NODES_DDL) -> DataFrame:
    """The stored way-node rows with their cells; with areas, only those inside, and with ``lost`` also those without a node."""
    rows = spark.read.schema(ddl + FOLDERS_DDL).parquet(path)
    if areas is not None:
        nowhere = [F.col(name).isNull() & lost for name in ("tile_x", "cx")]
        rows = rows.where(reduce(and_, [part | other for part, other in zip(in_areas(areas), nowhere)]))
    return rows.drop("tile_x", "tile_y")


def store_ways(t: MapTables, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> None:
    """Write the way-node rows, then the index, which is made from the stored rows, under the new folder ``path``."""
    spark = t.nodes.sparkSession
    write_way_nodes(t, table_path(path, WAY_POINTS), cell_size)
    points = read_way_nodes(spark, table_path(path, WAY_POINTS), ddl=WAY_POINTS_DDL)
    bounds = points.groupBy("way_id").agg(
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    )
    write_way_index(bounds, table_path(path, WAY_INDEX), cell_size)


def areas_of_ways(ways: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> list[Area]:
    """Ranges of cells that hold all nodes of indexed ways: one for each column of folders.

    The world has 72 such columns at the default cell size, so the driver gets few rows for any number of ways.
    """
    x0, x1 = cell_x(decode("min_lon"), cell_size), cell_x(decode("max_lon"), cell_size)
    column = F.explode(F.sequence(F.floor(x0 / TILE_CELLS), F.floor(x1 / TILE_CELLS)))
    spans = ways.select(x0.alias("x0"), x1.alias("x1"), cell_y(decode("min_lat"), cell_size).alias("y0"),
                        cell_y(decode("max_lat"), cell_size).alias("y1"), column.alias("column"))
    first = F.col("column") * TILE_CELLS
    found = spans.groupBy("column").agg(
        F.min(F.greatest("x0", first)), F.max(F.least("x1", first + TILE_CELLS - 1)), F.min("y0"), F.max("y1")
    )
    return [tuple(row[1:]) for row in found.collect()]


def areas_of_cells(rows: DataFrame) -> list[Area]:
    """Ranges of cells that hold all cells (cx, cy) of the rows: one for each column of folders."""
    found = rows.where(F.col("cx").isNotNull()).groupBy(F.floor(F.col("cx") / TILE_CELLS)).agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy"))
    return [tuple(row[1:]) for row in found.collect()]


def _overlaps(box) -> Column:
    """Bounds that share a point with the box."""
    w, s, e, n = as_bbox(box).ordered
    return (
        (F.col("min_lon") / SCALE <= e) & (F.col("max_lon") / SCALE >= w) & (F.col("min_lat") / SCALE <= n) & (F.col("max_lat") / SCALE >= s)
    )


def stored_ways_crossing_box(spark: SparkSession, path: str, ways: DataFrame, box, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """(id) of visible ways that pass through a box without a node inside, from stored ways.

    Only ways whose bounds meet the box are looked at, and of the way-node rows only those in cells that such ways reach.
    """
    near = read_way_index(spark, table_path(path, WAY_INDEX), box, cell_size).where(_overlaps(box))
    near = near.select("way_id", "min_lat", "max_lat", "min_lon", "max_lon").distinct()
    visible = near.join(ways.where("visible").select(F.col("id").alias("way_id")), "way_id").select("way_id")
    points = read_way_nodes(spark, table_path(path, WAY_POINTS), areas_of_ways(near, cell_size), ddl=WAY_POINTS_DDL)
    return ways_through_box(points.join(visible, "way_id"), box)
