"""A stored copy of the map from which any number of boxes can be answered cheaply.

Nodes and way-node rows are stored by grid cell, and an index tells how far the ways of a cell reach,
so the cells that hold the other nodes of a box's ways are known before any of them is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions.geo import DEFAULT_CELL_SIZE, SAMPLE_BOX, as_bbox
from mapextract.plans.extract import NODES, RELATIONS, WAYS, map_extract
from mapextract.plans.storage import ID_COLUMNS, NODE_LAYOUT_DDL, cells_of_box, in_areas, read_spatial_layout, write_spatial_layout
from mapextract.plans.way_storage import (
    WAY_INDEX, WAY_POINTS, areas_of_cells, areas_of_ways, read_way_index, read_way_nodes, store_ways,
)
from mapextract.sources.storage import store_and_reread
from mapextract.sources.tables import MapTables, scan_some_tables, table_path

#: Tables that are stored by cell and not by id.
BY_CELL = ["current_nodes", "current_way_nodes"]


def store_map(t: MapTables, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> None:
    """Write the ten tables, with all rows, into the new folder ``path``."""
    write_spatial_layout(t.nodes, table_path(path, "current_nodes"), cell_size)
    store_ways(t, path, cell_size)
    for name, df in t.items():
        if name not in BY_CELL:
            key = ID_COLUMNS[name]
            df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(table_path(path, name))


def tables_for_box(spark: SparkSession, path: str, box=SAMPLE_BOX, cell_size: float = DEFAULT_CELL_SIZE) -> MapTables:
    """The stored tables, with only those nodes and way-node rows that the box's document may need.

    These lie in the box or on a way with a node in it. Way-node rows without a node are all kept, as ways list them too.
    """
    nodes_path, refs_path = table_path(path, "current_nodes"), table_path(path, WAY_POINTS)
    own = [area for area in [cells_of_box(box, cell_size)] if area]
    inside = read_spatial_layout(spark, nodes_path, box, cell_size).where("visible").select(F.col("id").alias("node_id"))
    ways = store_and_reread(read_way_nodes(spark, refs_path, own).join(inside, "node_id").select("way_id").distinct())
    reach = read_way_index(spark, table_path(path, WAY_INDEX), box, cell_size).join(ways, "way_id")
    on_ways = read_way_nodes(spark, refs_path, areas_of_ways(reach, cell_size)).join(ways, "way_id")
    areas = own + areas_of_cells(on_ways)
    folder, cell = in_areas(areas)
    nodes = spark.read.schema(NODE_LAYOUT_DDL).parquet(nodes_path).where(folder & cell).drop("cx", "cy", "tile_x", "tile_y")
    refs = read_way_nodes(spark, refs_path, areas, lost=True).drop("cx", "cy")
    return scan_some_tables(spark, path, current_nodes=nodes, current_way_nodes=refs)


def extract_from_stored_map(spark: SparkSession, path: str, box=SAMPLE_BOX,
                            cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """(kind, id, line): the entity lines of the box's document, read from the stored map alone."""
    box = as_bbox(box)
    section = F.col("section")
    kind = F.when(section == NODES, "node").when(section == WAYS, "way").when(section == RELATIONS, "relation")
    lines = map_extract(tables_for_box(spark, path, box, cell_size), box)
    return lines.select(kind.alias("kind"), "id", "line").where(F.col("kind").isNotNull())
