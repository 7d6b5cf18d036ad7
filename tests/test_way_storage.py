"""Ways stored by cell: the index against its rule, and reads that leave far cells alone."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mapextract import jobs
from mapextract.functions.geo import SAMPLE_BOX
from mapextract.operators.crossing import ways_crossing_box
from mapextract.plans import way_storage
from mapextract.plans.stored_map import extract_from_stored_map, store_map
from mapextract.sources.tables import scan_tables, table_path

from conftest import EDGE_BOX


def plain_index(t, size):
    """Every way's cells from its bounds, level by level."""
    places = {r.id: (r.longitude / 1e7, r.latitude / 1e7) for r in t.nodes.collect()}
    points = defaultdict(list)
    for r in t.way_nodes.collect():
        if r.node_id in places:
            points[r.way_id].append(places[r.node_id])
    rows = set()
    for way, found in points.items():
        for level in range(20):
            xs = [math.floor((x + 180) / (size * 2**level)) for x, _ in found]
            ys = [math.floor((y + 90) / (size * 2**level)) for _, y in found]
            if max(xs) - min(xs) < 2 and max(ys) - min(ys) < 2:
                break
        rows |= {(way, level, x, y) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    return rows


def test_way_index_covers_every_way(spark, sf0001, data_dir):
    for folder in (sf0001, os.path.join(data_dir, "odd")):
        rows = jobs.way_index_by_cell(spark, folder).collect()
        keys = [(r.way_id, r.level, r.cx, r.cy) for r in rows]
        assert set(keys) == plain_index(scan_tables(spark, folder), 0.05) and len(keys) == len(set(keys))
        bounds = {r.way_id: (r.min_lat, r.max_lat, r.min_lon, r.max_lon) for r in jobs.way_bounds(spark, folder).collect()}
        assert all(bounds[r.way_id] == (r.min_lat, r.max_lat, r.min_lon, r.max_lon) for r in rows)


def test_way_node_layout_keeps_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    t = scan_tables(spark, folder)
    cells = {r.id: (math.floor((r.longitude / 1e7 + 180) / 0.05), math.floor((r.latitude / 1e7 + 90) / 0.05)) for r in t.nodes.collect()}
    want = Counter((*r, *cells.get(r.node_id, (None, None))) for r in t.way_nodes.collect())
    assert Counter(map(tuple, jobs.way_node_layout(spark, folder).collect())) == want


BOXES = [tuple(SAMPLE_BOX.ordered), (27.6, 53.9, 27.5, 53.8), (27.55, 53.9, 27.55, 53.9), (-180.0, -90.0, 180.0, 90.0), (float("nan"), 0.0, 1.0, 1.0)]


def test_stored_ways_cross_the_same_boxes(spark, sf0001, edge):
    for t, boxes in ((scan_tables(spark, sf0001), BOXES), (edge, [EDGE_BOX, (20.0, 55.0, 25.0, 65.0)])):
        out = tempfile.mkdtemp(prefix="ways-") + "/new"
        way_storage.store_ways(t, out)
        for box in boxes:
            got = way_storage.stored_ways_crossing_box(spark, out, t.ways, box)
            assert {r.id for r in got.collect()} == {r.id for r in ways_crossing_box(t, box).collect()}


def _spoil_far_files(path, near):
    """Overwrite the data files of all folders that are not named in ``near``, so that reading one fails; returns how many."""
    spoiled = 0
    for folder, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet") and not any(part in folder for part in near):
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"made unreadable for the test")
                os.remove(os.path.join(folder, f".{name}.crc"))
                spoiled += 1
    return spoiled


def test_a_box_reads_no_folder_beyond_its_ways(spark, edge):
    out = tempfile.mkdtemp(prefix="stored-") + "/map"
    store_map(edge, out)
    box = (10.0, 50.0, 10.1, 50.1)
    before = {(r.kind, r.id, r.line) for r in extract_from_stored_map(spark, out, box).collect()}
    # The box holds node 2 alone; its way leads to node 6, at 20 degrees east and 60 north.
    near = ["tile_x=38/tile_y=28", "tile_x=40/tile_y=30"]
    assert _spoil_far_files(table_path(out, "current_nodes"), near) >= 2
    assert _spoil_far_files(table_path(out, way_storage.WAY_POINTS), [*near, "__HIVE_DEFAULT_PARTITION__"]) >= 2
    assert {(r.kind, r.id, r.line) for r in extract_from_stored_map(spark, out, box).collect()} == before
    with pytest.raises(Exception):
        extract_from_stored_map(spark, out, (-180.0, -90.0, 180.0, 90.0)).collect()


def test_cells_are_pushed_to_the_scan(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ways-") + "/new"
    way_storage.store_ways(scan_tables(spark, sf0001), out)
    spark.conf.set("spark.sql.maxMetadataStringLength", "20000")
    for rows in (way_storage.read_way_index(spark, table_path(out, way_storage.WAY_INDEX), SAMPLE_BOX),
                 way_storage.read_way_nodes(spark, table_path(out, way_storage.WAY_POINTS), [(1, 2, 3, 4), (9, 9, 9, 9)], lost=True)):
        plan = rows.select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
        folders = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
        pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
        assert "tile_x" in folders and "LessThanOrEqual(cx" in pushed and "GreaterThanOrEqual(cy" in pushed
