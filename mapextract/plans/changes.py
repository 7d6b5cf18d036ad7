"""Everything edited since a given time, as one change document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.plans.render import entity_lines
from mapextract.sources.storage import store_and_reread
from mapextract.sources.tables import MapTables

#: Parts of the document in their order. What others hold is made before its holders and deleted after them.
WRITTEN = ["node", "way", "relation"]
DELETED = ["relation", "way", "node"]


def changed_entities(t: MapTables, since: str) -> DataFrame:
    """(kind, id, action) of each node, way and relation with a timestamp at or after ``since``.

    The tables hold the current state alone, so what was made and edited since then counts as modified.
    """
    action = (
        F.when(~F.coalesce("visible", F.lit(False)), "delete").when(F.col("version") == 1, "create").otherwise("modify")
    )
    recent = F.col("timestamp") >= F.lit(since).cast("timestamp_ntz")
    nodes, ways, relations = (
        table.where(recent).select(F.lit(kind).alias("kind"), "id", action.alias("action")).distinct()
        for kind, table in (("node", t.nodes), ("way", t.ways), ("relation", t.relations))
    )
    return nodes.unionByName(ways).unionByName(relations)


def changes_since(t: MapTables, since: str) -> DataFrame:
    """(kind, id, action, line) of every changed entity whose changeset exists. Only the rows of changed entities are assembled."""
    changed = store_and_reread(changed_entities(t, since))
    return changed.join(entity_lines(t, changed).select("kind", "id", "line"), ["kind", "id"]).select("kind", "id", "action", "line")


def change_document(changes: DataFrame, generator: str = xml.GENERATOR) -> DataFrame:
    """(section, id, line) of the document: each line stands inside an element named for its action."""
    place = lambda kinds, first: F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")) + first
    section = F.when(F.col("action") == "delete", place(DELETED, len(WRITTEN))).otherwise(place(WRITTEN, 0))
    wrapped = F.concat(F.lit("<"), "action", F.lit(">"), "line", F.lit("</"), "action", F.lit(">"))
    start = f'<?xml version="1.0" encoding="UTF-8"?><osmChange version="{xml.OSM_VERSION}" generator="{generator}">'
    framing = changes.sparkSession.createDataFrame(
        [(0, 0, start), (len(WRITTEN) + len(DELETED) + 1, 0, "</osmChange>")], "section INT, id BIGINT, line STRING"
    )
    return framing.unionByName(changes.select(section.cast("int").alias("section"), "id", wrapped.alias("line")))
