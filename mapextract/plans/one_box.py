"""The ten tables narrowed to what one box's document needs.

Every step stores a small set of rows, whose real size the planner then knows. So each large table is
filtered by such a set where it is scanned, and only rows of the document are ever shuffled. For a box so
large that its sets are not small, the same joins are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions.geo import BBox, in_box
from mapextract.operators.closure import PROFILES, ExtractSets
from mapextract.operators.entities import assemble_nodes
from mapextract.schema import NODE_COLUMNS
from mapextract.sources.storage import store_and_reread
from mapextract.sources.tables import MapTables


def box_seed(t: MapTables, box: BBox) -> DataFrame:
    """Visible nodes inside one box, with the integer range pushed to the scan."""
    return t.nodes.where(F.col("visible") & in_box(box))


def _among(table: DataFrame, key: str, rows: DataFrame, column: str = "id") -> DataFrame:
    """Rows of a table whose ``key`` is in a column of ``rows``."""
    return table.join(rows.select(F.col(column).alias(key)), key, "left_semi")


def _with_authors(t: MapTables, *heads: DataFrame) -> MapTables:
    """Keep only the changesets of the given headers, and the users of those."""
    ids = heads[0].select("changeset_id")
    for more in heads[1:]:
        ids = ids.unionByName(more.select("changeset_id"))
    changesets = store_and_reread(_among(t.changesets, "id", ids, "changeset_id"))
    return t.replace(changesets=changesets, users=_among(t.users, "id", changesets, "user_id"))


def nodes_by_box(t: MapTables, box) -> DataFrame:
    """Visible nodes in a box whose changeset exists, with author and tags."""
    nodes = store_and_reread(box_seed(t, box))
    few = _with_authors(t, nodes).replace(current_nodes=nodes, current_node_tags=_among(t.node_tags, "node_id", nodes))
    return assemble_nodes(few).select(*NODE_COLUMNS)


def narrow_to_box(t: MapTables, box: BBox, profile: str = "modular") -> tuple[ExtractSets, MapTables]:
    """The id sets of one box, as ``operators.closure`` has them for many, and the tables with just the rows of its document."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    strict = profile == "monolithic"
    known = lambda nodes: nodes if strict else _among(nodes, "changeset_id", _among(t.changesets, "id", nodes, "changeset_id"))
    shown = lambda heads, ids: _among(heads.where("visible"), "id", ids).select("id") if strict else ids

    seed = store_and_reread(box_seed(t, box))
    direct = known(seed)
    touched = _among(t.way_nodes, "node_id", direct).select(F.col("way_id").alias("id"))
    ways = store_and_reread(shown(t.ways, store_and_reread(touched) if strict else touched))
    refs = store_and_reread(_among(t.way_nodes, "way_id", ways))
    on_ways = store_and_reread(_among(t.nodes, "id", refs, "node_id"))
    nodes = store_and_reread(known(on_ways.unionByName(seed).dropDuplicates(["id"])))

    typed = ways.select(F.lit("Way").alias("member_type"), F.col("id").alias("member_id")).unionByName(
        nodes.select(F.lit("Node").alias("member_type"), F.col("id").alias("member_id"))
    )
    holders = t.members.join(typed, ["member_type", "member_id"], "left_semi").select(F.col("relation_id").alias("id"))
    first = store_and_reread(shown(t.relations, store_and_reread(holders) if strict else holders))
    parents = _among(t.members.where("member_type = 'Relation'"), "member_id", first).select(F.col("relation_id").alias("id"))
    relations = store_and_reread(first.unionByName(shown(t.relations, store_and_reread(parents) if strict else parents)))

    kind = lambda heads, name: heads.withColumn("kind", F.lit(name))
    heads = store_and_reread(
        kind(_among(t.ways, "id", ways), "way").unionByName(kind(_among(t.relations, "id", relations), "relation"))
    )
    of = lambda name: heads.where(F.col("kind") == name).drop("kind")
    few = _with_authors(t, nodes, heads).replace(
        current_nodes=nodes, current_ways=of("way"), current_relations=of("relation"), current_way_nodes=refs,
        current_node_tags=_among(t.node_tags, "node_id", nodes), current_way_tags=_among(t.way_tags, "way_id", ways),
        current_relation_tags=_among(t.relation_tags, "relation_id", relations),
        current_relation_members=_among(t.members, "relation_id", relations),
    )
    direct, nodes = direct.select("id"), nodes.select("id")
    completion = refs.select(F.col("node_id").alias("id")).distinct().join(direct, "id", "left_anti")
    sets = ExtractSets([], ways.distinct(), nodes, first.distinct(), relations.distinct(), profile, direct, completion)
    return sets, few
