"""Answering logged id lookups (node, way, relation) in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.operators.entities import assemble_nodes, assemble_relations, assemble_ways, changeset_authors
from mapextract.plans.calls import distinct_calls
from mapextract.schema import NODE_COLUMNS, RELATION_COLUMNS, WAY_COLUMNS
from mapextract.sources.tables import MapTables

KINDS = {
    "node": (assemble_nodes, NODE_COLUMNS, xml.node_xml),
    "way": (assemble_ways, WAY_COLUMNS, xml.way_xml),
    "relation": (assemble_relations, RELATION_COLUMNS, xml.relation_xml),
}


def lookup_calls(calls: DataFrame, kind: str | None = None) -> DataFrame:
    kinds = [kind] if kind else list(KINDS)
    return distinct_calls(calls.where(F.col("call_type").isin(*kinds))).select("call_id", "call_type", "object_id")


def get_by_id(t: MapTables, calls: DataFrame, kind: str) -> DataFrame:
    """call_id plus the typed row for every logged lookup of ``kind`` whose object exists
    with a changeset row, visible or not. Each object is assembled once."""
    assemble, columns, _ = KINDS[kind]
    asked = lookup_calls(calls, kind)
    ids = asked.select(F.col("object_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    rows = assemble(t, ids).select(*columns)
    return asked.join(rows, asked["object_id"] == rows["id"]).select("call_id", *columns)


def lookup_lines(t: MapTables, kind: str, ids: DataFrame) -> DataFrame:
    """(id, line) for the given ids of one kind that render."""
    assemble, _, render = KINDS[kind]
    return assemble(t, ids).select("id", render().alias("line"))


def batch_lookup_nodes(t: MapTables, calls: DataFrame) -> DataFrame:
    ids = lookup_calls(calls, "node").select(F.col("object_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return lookup_lines(t, "node", ids)


def serve_lookup_calls(t: MapTables, calls: DataFrame) -> DataFrame:
    """(call_id, call_type, object_id, found, line, visible) for every lookup call."""
    asked = lookup_calls(calls)
    authors = changeset_authors(t)
    parts = []
    for kind, (assemble, _, render) in KINDS.items():
        ids = (
            asked.where(F.col("call_type") == kind)
            .select(F.col("object_id").alias("id"))
            .where(F.col("id").isNotNull())
            .distinct()
        )
        parts.append(
            assemble(t, ids, authors).select(
                F.lit(kind).alias("call_type"), F.col("id").alias("object_id"), render().alias("line"), "visible"
            )
        )
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return asked.join(lines, ["call_type", "object_id"], "left").select(
        "call_id", "call_type", "object_id", F.col("line").isNotNull().alias("found"), "line", "visible"
    )


def lookup_hit_rate(t: MapTables, calls: DataFrame) -> DataFrame:
    """(call_type, calls, found, deleted), from headers and changesets alone: whatever has both has a line."""
    asked = lookup_calls(calls)
    key = ["call_type", "object_id"]
    heads = [
        df.select(F.lit(kind).alias("call_type"), F.col("id").alias("object_id"), "visible", "changeset_id")
        for kind, df in (("node", t.nodes), ("way", t.ways), ("relation", t.relations))
    ]
    found = (
        heads[0].unionByName(heads[1]).unionByName(heads[2])
        .join(asked.select(*key), key, "left_semi")
        .join(t.changesets.select(F.col("id").alias("changeset_id")), "changeset_id", "left_semi")
        .groupBy(*key)
        .agg(F.max("visible").alias("visible"), F.lit(True).alias("found"))
    )
    return asked.join(found, key, "left").groupBy("call_type").agg(
        F.count("*").alias("calls"),
        F.count("found").alias("found"),
        F.count(F.when(~F.col("visible"), True)).alias("deleted"),
    )
