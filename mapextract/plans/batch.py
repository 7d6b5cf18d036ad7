"""Extracts for a whole table of requests in one job.

Requests are deduplicated by box first, so a box asked by many calls is
expanded once. The expansion carries ``box_id`` through every join; each entity
is assembled and rendered once, however many boxes contain it, and its line is
joined back to the boxes, then to the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.functions.geo import DEFAULT_CELL_SIZE, cell_x, cell_y, decode
from mapextract.operators.closure import ExtractSets, expand, nodes_with_changeset, seed_nodes
from mapextract.operators.entities import assemble_nodes, assemble_relations, assemble_ways, changeset_authors
from mapextract.operators.spatial import points_in_boxes
from mapextract.plans.calls import bounds_lines, distinct_boxes, valid_map_calls
from mapextract.plans.extract import FOOTER, HEADER, NODES, RELATIONS, WAYS
from mapextract.schema import META_COLUMNS
from mapextract.sources.storage import cut_lineage, store_and_reread
from mapextract.sources.tables import MapTables

KEY = "box_id"


def batch_sets(t: MapTables, boxes: DataFrame, profile: str = "modular", key: str = KEY) -> ExtractSets:
    """Id sets keyed by box. They are hash partitioned by box and id, so a box of any size spreads over all tasks."""
    seeds = points_in_boxes(store_and_reread(seed_nodes(t, profile)), boxes, key)
    return expand(t, seeds, [key], profile, cut_lineage)


def entity_lines_of(sets: ExtractSets, t: MapTables, pairs_to: DataFrame | None = None,
                  to_key: str = "call_id") -> DataFrame:
    """(key, section, id, line): every entity rendered once and joined to its requests.

    With ``pairs_to`` (box_id -> ``to_key``), the narrow (box, id) pairs are first
    fanned out to requests, and the line text is attached last, so no text is
    shuffled more than once.
    """
    key = sets.keys
    authors = changeset_authors(t)
    parts = []
    for section, ids, assemble, render in (
        (NODES, sets.nodes, assemble_nodes, xml.node_xml),
        (WAYS, sets.ways, assemble_ways, xml.way_xml),
        (RELATIONS, sets.relations, assemble_relations, xml.relation_xml),
    ):
        lines = assemble(t, ids.select("id").distinct(), authors).select("id", render().alias("line"))
        pairs = ids
        out_key = key
        if pairs_to is not None:
            pairs = ids.join(pairs_to, key).select(to_key, "id")
            out_key = [to_key]
        parts.append(pairs.join(lines, "id").select(*out_key, F.lit(section).alias("section"), "id", "line"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def map_extract_batch(t: MapTables, calls: DataFrame, profile: str = "modular") -> DataFrame:
    """(call_id, section, id, line) for every valid map call; each call's lines equal the
    single-box extract of its box. Invalid calls give no rows (see ``invalid_map_calls``)."""
    valid = valid_map_calls(calls)
    boxes, call_boxes = distinct_boxes(valid)
    sets = batch_sets(t, boxes, profile)
    entity = entity_lines_of(sets, t, call_boxes).select("call_id", "section", "id", "line")
    header = xml.header_line()
    framing = (
        valid.select("call_id", F.lit(HEADER).alias("section"), F.lit(header).alias("line"))
        .unionByName(valid.select("call_id", F.lit(FOOTER).alias("section"), F.lit(xml.FOOTER).alias("line")))
        .unionByName(bounds_lines(valid).select("call_id", F.lit(1).alias("section"), "line"))
        .select("call_id", "section", F.lit(0).cast("bigint").alias("id"), "line")
    )
    return framing.unionByName(entity).select(
        "call_id", F.col("section").cast("int"), F.col("id").cast("bigint"), "line"
    )


def extract_rows_batch(t: MapTables, calls: DataFrame, profile: str = "modular") -> DataFrame:
    """(call_id, kind, id, META...) for every entity each valid call's extract returns."""
    valid = valid_map_calls(calls)
    boxes, call_boxes = distinct_boxes(valid)
    sets = batch_sets(t, boxes, profile)
    authors = changeset_authors(t)
    parts = []
    for kind, ids, assemble in (
        ("node", sets.nodes, assemble_nodes),
        ("way", sets.ways, assemble_ways),
        ("relation", sets.relations, assemble_relations),
    ):
        rows = assemble(t, ids.select("id").distinct(), authors).select(*META_COLUMNS)
        parts.append(ids.join(rows, "id").select(KEY, F.lit(kind).alias("kind"), *META_COLUMNS))
    per_box = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return per_box.join(call_boxes, KEY).select("call_id", "kind", *META_COLUMNS)


def renderable_ids(t: MapTables) -> dict[str, DataFrame]:
    """Ids that yield a line: node rows, way and relation headers, each with a changeset row."""
    changeset_ids = t.changesets.select(F.col("id").alias("changeset_id"))
    return {
        "node": nodes_with_changeset(t),
        "way": t.ways.join(changeset_ids, "changeset_id", "left_semi").select("id"),
        "relation": t.relations.join(changeset_ids, "changeset_id", "left_semi").select("id"),
    }


def _line_ids(sets: ExtractSets, t: MapTables) -> DataFrame:
    """keys + kind + id for every entity line of each document, without rendering."""
    ok = renderable_ids(t)
    parts = [
        (sets.nodes if sets.profile == "modular" else sets.nodes.join(ok["node"], "id", "left_semi")).withColumn(
            "kind", F.lit("node")  # the modular node set already holds only nodes with a line
        ),
        sets.ways.join(ok["way"], "id", "left_semi").withColumn("kind", F.lit("way")),
        sets.relations.join(ok["relation"], "id", "left_semi").withColumn("kind", F.lit("relation")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _count_by_kind(line_ids: DataFrame, keys: list[str]) -> DataFrame:
    return line_ids.groupBy(*keys).agg(
        F.count(F.when(F.col("kind") == "node", True)).alias("nodes"),
        F.count(F.when(F.col("kind") == "way", True)).alias("ways"),
        F.count(F.when(F.col("kind") == "relation", True)).alias("relations"),
    )


def extract_sizes_per_call(t: MapTables, calls: DataFrame, profile: str = "modular") -> DataFrame:
    """(call_id, nodes, ways, relations, objects) for every valid map call, counted from id
    sets without assembling or rendering any entity."""
    valid = valid_map_calls(calls)
    boxes, call_boxes = distinct_boxes(valid)
    sets = batch_sets(t, boxes, profile)
    counts = _count_by_kind(_line_ids(sets, t), [KEY])
    out = call_boxes.join(counts, KEY, "left").select(
        "call_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("nodes", "ways", "relations")]
    )
    return out.withColumn("objects", F.col("nodes") + F.col("ways") + F.col("relations"))


def entity_call_counts(t: MapTables, calls: DataFrame) -> DataFrame:
    """(kind, id, calls): how many valid map calls return each entity.

    Counts are weighted by calls per distinct box, so a box asked a thousand
    times is expanded once.
    """
    valid = valid_map_calls(calls)
    boxes, call_boxes = distinct_boxes(valid)
    weights = call_boxes.groupBy(KEY).agg(F.count("*").alias("w"))
    sets = batch_sets(t, boxes)
    return (
        _line_ids(sets, t)
        .join(weights, KEY)
        .groupBy("kind", "id")
        .agg(F.sum("w").cast("bigint").alias("calls"))
    )


def tile_corners(cell_size: float = DEFAULT_CELL_SIZE) -> list[Column]:
    """minlon, minlat, maxlon and maxlat of the tile cx, cy."""
    return [(F.col(c) + step) * cell_size - offset for step in (0, 1) for c, offset in (("cx", 180.0), ("cy", 90.0))]


def tile_boxes(t: MapTables, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Tiles: cells holding at least one visible node, as boxes keyed by tile."""
    cells = t.nodes.where("visible").select(
        cell_x(decode("longitude"), cell_size).alias("cx"), cell_y(decode("latitude"), cell_size).alias("cy")
    )
    return cells.distinct().select(
        "cx", "cy", *[c.alias(name) for c, name in zip(tile_corners(cell_size), ("minlon", "minlat", "maxlon", "maxlat"))]
    )


def tiles_of_nodes(nodes: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """``nodes`` with the cx, cy of each tile whose box holds them. A node on an edge is in both tiles, as a map call would have it."""

    def around(degrees: Column, offset: float, own: Column) -> Column:
        inside = lambda c: degrees.between(c * cell_size - offset, (c + 1) * cell_size - offset)
        return F.explode(F.filter(F.array(own - 1, own, own + 1), inside))

    lon, lat = decode("longitude"), decode("latitude")
    return nodes.withColumn("cx", around(lon, 180.0, cell_x(lon, cell_size))).withColumn("cy", around(lat, 90.0, cell_y(lat, cell_size)))


def tile_extracts(t: MapTables, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """(cx, cy, nodes, ways, relations): line counts of every tile's extract, in one job."""
    tiles = tile_boxes(t, cell_size).select("cx", "cy")
    sets = expand(t, tiles_of_nodes(seed_nodes(t), cell_size).join(tiles, ["cx", "cy"]), ["cx", "cy"], cut=store_and_reread)
    counts = _count_by_kind(_line_ids(sets, t), ["cx", "cy"])
    return tiles.join(counts, ["cx", "cy"], "left").select(
        "cx", "cy", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("nodes", "ways", "relations")]
    )


def nodes_in_call_boxes(t: MapTables, calls: DataFrame) -> DataFrame:
    """(call_id, node_id): every visible node inside each map call's box (latitudes checked,
    longitudes taken as given)."""
    from mapextract.plans.calls import box_is_valid, map_calls

    ok = map_calls(calls).where(box_is_valid(check_lon=False))
    boxes, call_boxes = distinct_boxes(ok)
    pairs = points_in_boxes(
        t.nodes.where(F.col("visible")).select("id", "latitude", "longitude"), boxes, KEY
    ).select(KEY, F.col("id").alias("node_id"))
    return pairs.join(call_boxes, KEY).select("call_id", "node_id")
