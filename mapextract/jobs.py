"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls; each reads the tables it needs
with fixed schemas and returns the result DataFrame. Jobs that write take an
output folder; when none is given they write under the session's shared
checkpoint folder (``spark.checkpoint.dir``). Nothing that is stored is deleted: documents,
snapshots, tiles and merged nodes are written as versions, of which readers take the newest, and other jobs need a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions.geo import DEFAULT_CELL_SIZE, SAMPLE_BOX
from mapextract.operators import areas, graph, indexes, quality, stats
from mapextract.operators.entities import changeset_authors as _authors
from mapextract.operators.entities import collect_members as _members
from mapextract.operators.entities import collect_way_nodes as _way_nodes
from mapextract.operators.matching import nodes_near
from mapextract.operators.road_distance import nearest_by_road as _nearest_by_road
from mapextract.operators.roads import road_islands as _road_islands
from mapextract.operators.tile_ranges import tile_ranges
from mapextract.plans import batch, calls, changes, extract, lookups, render, size_sketches, storage, tiles, way_storage
from mapextract.plans.calls import invalid_map_calls
from mapextract.plans.one_box import nodes_by_box
from mapextract.sources.sinks import read_lines_in_order, write_document
from mapextract.sources.storage import scratch_path, store_and_reread
from mapextract.sources.tables import read_api_calls, scan_tables
from mapextract.sources.versions import point_table, replace_version, versions


def _t(spark: SparkSession, path: str):
    return scan_tables(spark, path)


# --- single-box extract -------------------------------------------------------------

def map_extract(spark: SparkSession, path: str, box=SAMPLE_BOX, out: str | None = None) -> DataFrame:
    """The map document of a box, also written as text in its order."""
    lines = store_and_reread(extract.map_extract(_t(spark, path), box))
    replace_version(spark, out or scratch_path(spark, "document"), lambda version: write_document(lines, version))
    return lines


def map_extract_monolithic(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.map_extract(_t(spark, path), box, "monolithic")


def extract_nodes(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.extract_nodes(_t(spark, path), box)


def extract_ways(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.extract_ways(_t(spark, path), box)


def extract_relations(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.extract_relations(_t(spark, path), box)


def extract_stats(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.extract_stats(_t(spark, path), box)


def diff_profiles(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return extract.diff_profiles(_t(spark, path), box)


def get_nodes_by_box(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    return nodes_by_box(_t(spark, path), box)


def completion_nodes(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    """Nodes that a box's ways have beyond those in the box, and whether each exists."""
    t = _t(spark, path)
    added = store_and_reread(extract.extract_sets(t, box).completion)
    found = t.nodes.select("id").join(added, "id", "left_semi").select("id", F.lit(True).alias("e"))
    return added.join(found, "id", "left").select(F.col("id").alias("node_id"), F.coalesce(F.col("e"), F.lit(False)).alias("exists"))


def write_osm_xml(spark: SparkSession, path: str, out: str | None = None, box=SAMPLE_BOX) -> DataFrame:
    out = out or scratch_path(spark, "osm-xml")
    document = extract.map_extract(_t(spark, path), box)
    return read_lines_in_order(spark, replace_version(spark, out, lambda version: write_document(document, version)))


def full_closure_extract(spark: SparkSession, path: str, box=SAMPLE_BOX) -> DataFrame:
    t = _t(spark, path)
    sets = extract.extract_sets(t, box)
    start = (
        sets.nodes.select(F.lit("node").alias("kind"), "id")
        .unionByName(sets.ways.select(F.lit("way").alias("kind"), "id"))
        .unionByName(sets.relations.select(F.lit("relation").alias("kind"), "id"))
    )
    closure = store_and_reread(graph.dependency_closure(t, start))
    return render.entity_lines(t, closure).select("kind", "id", "line")


def extract_by_tag(spark: SparkSession, path: str, key: str = "ref") -> DataFrame:
    """All that carries a tag key, with the members and nodes it is made of."""
    t = _t(spark, path)
    closure = store_and_reread(graph.dependency_closure(t, graph.tagged_entities(t, key), holders=False))
    return render.entity_lines(t, closure).select("kind", "id", "line")


def area_rings(spark: SparkSession, path: str) -> DataFrame:
    """The ways of every area joined into rings, closed or not."""
    return areas.area_rings(_t(spark, path))


def sample_box_benchmark(spark: SparkSession, path: str, box=SAMPLE_BOX, runs: int = 4) -> DataFrame:
    """Time the single-box extract once cold and then warm; one row per run."""
    import time

    t = _t(spark, path)
    way_node_rows = t.way_nodes.count()
    rows = []
    for run in range(1, runs + 1):
        start = time.perf_counter()
        objects = extract.map_extract(t, box).where(F.col("section").between(2, 4)).count()
        rows.append((run, run > 1, objects, way_node_rows, time.perf_counter() - start))
    return spark.createDataFrame(rows, "run INT, warm BOOLEAN, objects BIGINT, way_node_rows BIGINT, seconds DOUBLE")


# --- many requests ------------------------------------------------------------------

def map_extract_batch(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The map document of every valid call. With ``out``, a new folder, each is also written as text in its call's
    folder under ``documents``, and the ids of unusable calls under ``invalid``."""
    calls = read_api_calls(spark, path)
    lines = batch.map_extract_batch(_t(spark, path), calls)
    if out:
        lines, order = store_and_reread(lines), ["call_id", "section", "id"]
        ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("call_id", "line")
        ordered.write.partitionBy("call_id").text(f"{out.rstrip('/')}/documents")
        invalid_map_calls(calls).write.parquet(f"{out.rstrip('/')}/invalid")
    return lines


def map_extract_monolithic_batch(spark: SparkSession, path: str) -> DataFrame:
    return batch.map_extract_batch(_t(spark, path), read_api_calls(spark, path), "monolithic")


def extract_rows_batch(spark: SparkSession, path: str) -> DataFrame:
    return batch.extract_rows_batch(_t(spark, path), read_api_calls(spark, path))


def extract_sizes_per_call(spark: SparkSession, path: str) -> DataFrame:
    return batch.extract_sizes_per_call(_t(spark, path), read_api_calls(spark, path))


def approx_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """An estimate of every map call's document size, from sketches by grid cell."""
    return size_sketches.estimate_sizes(_t(spark, path), read_api_calls(spark, path))


def entity_call_counts(spark: SparkSession, path: str) -> DataFrame:
    return batch.entity_call_counts(_t(spark, path), read_api_calls(spark, path))


def nodes_in_boxes(spark: SparkSession, path: str) -> DataFrame:
    return batch.nodes_in_call_boxes(_t(spark, path), read_api_calls(spark, path))


def tile_extracts(spark: SparkSession, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    return batch.tile_extracts(_t(spark, path), cell_size)


def refresh_tiles(spark: SparkSession, path: str, out: str | None = None, since: str = "2026-09-01 00:00:00",
                  cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Renew the stored documents of those tiles that edits since a time have reached."""
    return tiles.refresh_tiles(_t(spark, path), out or scratch_path(spark, "tiles"), since, cell_size)


# --- call log -----------------------------------------------------------------------

def validate_map_calls(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    checked = calls.validate_map_calls(read_api_calls(spark, path))
    if quarantine:
        checked.where(~F.col("usable")).write.parquet(quarantine)
    return checked


def bounds_xml(spark: SparkSession, path: str) -> DataFrame:
    return calls.bounds_lines(read_api_calls(spark, path))


def box_tile_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The runs of the nodes' tile number that every valid map call's box covers."""
    return tile_ranges(calls.valid_map_calls(read_api_calls(spark, path)), "call_id")


def call_status_report(spark: SparkSession, path: str) -> DataFrame:
    return calls.call_status_report(read_api_calls(spark, path))


def approx_latency_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return calls.approx_latency_quantiles(read_api_calls(spark, path))


# --- lookups ------------------------------------------------------------------------

def get_node_by_id(spark: SparkSession, path: str) -> DataFrame:
    return lookups.get_by_id(_t(spark, path), read_api_calls(spark, path), "node")


def get_way_by_id(spark: SparkSession, path: str) -> DataFrame:
    return lookups.get_by_id(_t(spark, path), read_api_calls(spark, path), "way")


def get_relation_by_id(spark: SparkSession, path: str) -> DataFrame:
    return lookups.get_by_id(_t(spark, path), read_api_calls(spark, path), "relation")


def batch_lookup_nodes(spark: SparkSession, path: str) -> DataFrame:
    return lookups.batch_lookup_nodes(_t(spark, path), read_api_calls(spark, path))


def serve_lookup_calls(spark: SparkSession, path: str) -> DataFrame:
    return lookups.serve_lookup_calls(_t(spark, path), read_api_calls(spark, path)).drop("visible")


def lookup_hit_rate(spark: SparkSession, path: str) -> DataFrame:
    return lookups.lookup_hit_rate(_t(spark, path), read_api_calls(spark, path))


# --- rendering ----------------------------------------------------------------------

def node_xml(spark: SparkSession, path: str) -> DataFrame:
    return render.node_lines(_t(spark, path))


def way_xml(spark: SparkSession, path: str) -> DataFrame:
    return render.way_lines(_t(spark, path))


def relation_xml(spark: SparkSession, path: str) -> DataFrame:
    return render.relation_lines(_t(spark, path))


def planet_xml_export(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The whole map as one document, written as text and read back."""
    out = out or scratch_path(spark, "planet-xml")
    render.write_planet(_t(spark, path), out)
    return render.read_planet(spark, out)


def export_changes(spark: SparkSession, path: str, since: str = "2026-09-01 00:00:00", out: str | None = None) -> DataFrame:
    """What was edited since a given time, also written as one change document that brings copies of the map up to date."""
    found = store_and_reread(changes.changes_since(_t(spark, path), since))
    document = changes.change_document(found)
    replace_version(spark, out or scratch_path(spark, "changes"), lambda version: write_document(document, version))
    return found


def escape_tag_text(spark: SparkSession, path: str) -> DataFrame:
    return render.escape_tag_text(_t(spark, path))


def format_timestamps(spark: SparkSession, path: str) -> DataFrame:
    return render.format_timestamps(_t(spark, path))


def decode_coordinates(spark: SparkSession, path: str) -> DataFrame:
    return render.decode_coordinates(_t(spark, path))


def privacy_audit(spark: SparkSession, path: str) -> DataFrame:
    return render.privacy_audit(_t(spark, path))


# --- indexes and nesting ------------------------------------------------------------

def ways_of_nodes(spark: SparkSession, path: str) -> DataFrame:
    return indexes.ways_of_nodes_index(_t(spark, path))


def relations_of_members(spark: SparkSession, path: str) -> DataFrame:
    return indexes.relations_of_members_index(_t(spark, path))


def parent_relations(spark: SparkSession, path: str) -> DataFrame:
    return indexes.parent_relation_pairs(_t(spark, path))


def collect_way_nodes(spark: SparkSession, path: str) -> DataFrame:
    return _way_nodes(_t(spark, path).way_nodes)


def collect_members(spark: SparkSession, path: str) -> DataFrame:
    return _members(_t(spark, path).members)


def collect_tags(spark: SparkSession, path: str) -> DataFrame:
    return indexes.collect_all_tags(_t(spark, path))


def changeset_authors(spark: SparkSession, path: str) -> DataFrame:
    return _authors(_t(spark, path))


def way_geometry(spark: SparkSession, path: str) -> DataFrame:
    return indexes.way_geometry(_t(spark, path))


# --- recursive ----------------------------------------------------------------------

def relation_ancestors(spark: SparkSession, path: str) -> DataFrame:
    return graph.relation_ancestors(_t(spark, path))


def relation_depth(spark: SparkSession, path: str) -> DataFrame:
    return graph.relation_depth(_t(spark, path))


def relation_bounds(spark: SparkSession, path: str) -> DataFrame:
    return graph.relation_bounds(_t(spark, path))


# --- quality ------------------------------------------------------------------------

def relation_member_status(spark: SparkSession, path: str) -> DataFrame:
    return quality.relation_member_status(_t(spark, path))


def dangling_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.dangling_references(_t(spark, path))


def orphan_children(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_children(_t(spark, path))


def invisible_in_use(spark: SparkSession, path: str) -> DataFrame:
    return quality.invisible_in_use(_t(spark, path))


def duplicate_positions(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_positions(_t(spark, path))


def tag_value_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.tag_value_variants(_t(spark, path))


# --- statistics ---------------------------------------------------------------------

def user_contributions(spark: SparkSession, path: str) -> DataFrame:
    return stats.user_contributions(_t(spark, path))


def top_changesets(spark: SparkSession, path: str) -> DataFrame:
    return stats.top_changesets(_t(spark, path))


def tag_key_stats(spark: SparkSession, path: str) -> DataFrame:
    return stats.tag_key_stats(_t(spark, path))


def changesets_per_month(spark: SparkSession, path: str) -> DataFrame:
    return stats.changesets_per_month(_t(spark, path))


def changeset_extent_check(spark: SparkSession, path: str) -> DataFrame:
    return stats.changeset_extent_check(_t(spark, path))


def cell_counts(spark: SparkSession, path: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    return stats.cell_counts(_t(spark, path), cell_size)


def approx_contributors_per_cell(spark: SparkSession, path: str) -> DataFrame:
    return stats.approx_contributors_per_cell(_t(spark, path))


def approx_cell_density_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return stats.approx_cell_density_quantiles(_t(spark, path))


def way_bounds(spark: SparkSession, path: str) -> DataFrame:
    return stats.way_bounds(_t(spark, path))


def way_lengths(spark: SparkSession, path: str) -> DataFrame:
    return stats.way_lengths(_t(spark, path))


# --- stored layouts -----------------------------------------------------------------

def snapshot_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return storage.snapshot_tables(_t(spark, path), out or scratch_path(spark, "snapshot"))[1]


def id_layout(spark: SparkSession, path: str, out: str | None = None, prefix: str | None = None) -> DataFrame:
    return storage.id_layout(_t(spark, path), out or scratch_path(spark, "id-layout"), prefix=prefix)


def spatial_layout(spark: SparkSession, path: str, out: str | None = None,
                   cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    return storage.spatial_layout(_t(spark, path).nodes, out or scratch_path(spark, "spatial-layout"), cell_size)


def stored_map_extract(spark: SparkSession, path: str, out: str | None = None, box=SAMPLE_BOX) -> DataFrame:
    """Store the map under ``out``, a new folder, and answer a box from it. For more boxes, call
    ``plans.stored_map.extract_from_stored_map`` on the same folder."""
    from mapextract.plans.stored_map import extract_from_stored_map, store_map

    out = out or scratch_path(spark, "stored-map")
    store_map(_t(spark, path), out)
    return extract_from_stored_map(spark, out, box)


def materialize_nodes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return storage.materialize(_t(spark, path), "node", out or scratch_path(spark, "nodes"))


def materialize_ways(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return storage.materialize(_t(spark, path), "way", out or scratch_path(spark, "ways"))


def materialize_relations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return storage.materialize(_t(spark, path), "relation", out or scratch_path(spark, "relations"))


# --- raw map files ------------------------------------------------------------------

def _parsed(spark: SparkSession, path: str):
    from mapextract.sources.osm_xml import parse_map_files
    from mapextract.sources.tables import read_map_files

    return parse_map_files(read_map_files(spark, path))


def import_map_files_nodes(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.osm_xml import imported_nodes

    return imported_nodes(_parsed(spark, path))


def match_imported_nodes(spark: SparkSession, path: str, radius: float = 25.0) -> DataFrame:
    """Visible nodes of the map that visible nodes of raw map files may repeat, as they lie within ``radius`` metres."""
    imported = import_map_files_nodes(spark, path).where("visible")
    return nodes_near(imported, _t(spark, path).nodes.where("visible"), radius)


def import_map_files_way_nodes(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.osm_xml import imported_way_nodes

    return imported_way_nodes(_parsed(spark, path))


def import_map_files_members(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.osm_xml import imported_members

    return imported_members(_parsed(spark, path))


def import_map_files_tags(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.osm_xml import imported_tags

    return imported_tags(store_and_reread(_parsed(spark, path)))


def import_map_files(spark: SparkSession, path: str, out: str | None = None):
    """Import all well-formed map files into the ten tables under ``out``; returns them.

    Each file is parsed once, and all tables are made from the stored result.
    """
    from mapextract.sources.osm_xml import imported_tables
    from mapextract.sources.tables import table_path

    out = out or scratch_path(spark, "imported")
    for name, df in imported_tables(store_and_reread(_parsed(spark, path))).items():
        df.write.parquet(table_path(out, name))
    return scan_tables(spark, out)


def import_map_database(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the raw map files into ten new tables, set malformed files aside, and render all that was loaded."""
    quarantine_map_files(spark, path)
    return render.entity_lines(import_map_files(spark, path, out)).select("kind", "id", "line")


def quarantine_map_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Copy malformed files (with their content) to ``out``; returns (file_id, path, reason)."""
    from mapextract.sources.osm_xml import quarantine
    from mapextract.sources.tables import read_map_files

    files = read_map_files(spark, path)
    bad = quarantine(files)
    out = out or scratch_path(spark, "quarantine")
    files.join(bad.select("file_id", "reason"), "file_id").write.parquet(out)
    return bad


def merge_imported_nodes(spark: SparkSession, path: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Upsert imported nodes into the node table stored under ``out``, which starts as a copy of the current nodes.

    Readers see the merged table once it is complete, and until then the one before; ``table`` names a catalog table that
    is to show it. An import that has been merged before writes nothing.
    """
    from mapextract.sources.osm_xml import imported_nodes, merge_nodes

    out = out or scratch_path(spark, "merged-nodes")
    nodes, imported = _t(spark, path).nodes, store_and_reread(imported_nodes(_parsed(spark, path)))
    stored = versions(spark, out)
    current = spark.read.schema(nodes.schema).parquet(stored[-1]) if stored else nodes
    held = current.select("id", F.col("version").alias("held")).join(imported, "id")
    news = imported.join(held.where("held >= version").select("id"), "id", "left_anti")
    if stored and news.isEmpty():
        version = stored[-1]
    else:
        version = replace_version(spark, out, lambda new: merge_nodes(current, imported).write.parquet(new))
    if table:
        point_table(spark, table, version, nodes.schema)
    return spark.read.schema(nodes.schema).parquet(version)


def xml_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.plans.roundtrip import xml_roundtrip as _roundtrip

    return _roundtrip(_t(spark, path))


def sql_functions(spark: SparkSession, path: str) -> DataFrame:
    """Register the SQL surface over the tables and answer the sample box through SQL."""
    from mapextract.plans.sql import node_lines_in_box_sql, register_sql_functions

    register_sql_functions(spark, _t(spark, path))
    return node_lines_in_box_sql(spark)


def validate_tables(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    return quality.validate_tables(_t(spark, path), quarantine or scratch_path(spark, "table-quarantine"))


def ways_crossing_box(spark: SparkSession, path: str, out: str | None = None, box=SAMPLE_BOX) -> DataFrame:
    """Store the ways by cell under ``out``, a new folder, and find those that cross a box. For more boxes, call
    ``plans.way_storage.stored_ways_crossing_box`` on the same folder."""
    t, out = _t(spark, path), out or scratch_path(spark, "ways-by-cell")
    way_storage.store_ways(t, out)
    return way_storage.stored_ways_crossing_box(spark, out, t.ways, box)


def way_index_by_cell(spark: SparkSession, path: str, out: str | None = None, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Store an index of ways by the grid cells that their bounds cover; returns the stored rows."""
    out = out or scratch_path(spark, "way-index")
    way_storage.write_way_index(stats.way_bounds(_t(spark, path)), out, cell_size)
    return way_storage.read_way_index(spark, out)


def way_node_layout(spark: SparkSession, path: str, out: str | None = None, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Store the way-node rows by the grid cell of their node; returns the stored rows."""
    out = out or scratch_path(spark, "way-node-layout")
    way_storage.write_way_nodes(_t(spark, path), out, cell_size)
    return way_storage.read_way_nodes(spark, out)


def call_latency_model(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.plans.model import call_latency_model as _model

    return _model(_t(spark, path), read_api_calls(spark, path))


# --- streams ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def dedupe_calls_stream(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.tables import table_path
    from mapextract.streaming.calls import dedupe_calls_stream as _run

    return _run(spark, table_path(path, "api_calls") + "*", *_stream_dirs(spark, "dedupe-calls"))


def call_rate_windows(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.tables import table_path
    from mapextract.streaming.calls import call_rate_windows as _run

    return _run(spark, table_path(path, "api_calls") + "*", *_stream_dirs(spark, "call-rates"))


def hot_cells_stream(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.tables import table_path
    from mapextract.streaming.calls import hot_cells_stream as _run

    return _run(spark, table_path(path, "api_calls") + "*", *_stream_dirs(spark, "hot-cells"))


def map_extract_stream(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.tables import table_path
    from mapextract.streaming.calls import map_extract_stream as _run

    return _run(spark, path, table_path(path, "api_calls") + "*", *_stream_dirs(spark, "map-stream"))


def layout_stream(spark: SparkSession, path: str) -> DataFrame:
    from mapextract.sources.tables import table_path
    from mapextract.streaming.calls import layout_stream as _run

    return _run(spark, table_path(path, "current_nodes") + "*", *_stream_dirs(spark, "layout-stream"))


def road_islands(spark: SparkSession, path: str, key: str = "highway") -> DataFrame:
    """Roads by the connected piece of the network that they belong to."""
    return _road_islands(_t(spark, path), key)


def nearest_by_road(spark: SparkSession, path: str, key: str = "amenity", value: str = "parking") -> DataFrame:
    """How far every point of a road is, along the roads, from the nearest node with a tag."""
    return _nearest_by_road(_t(spark, path), key, value)
