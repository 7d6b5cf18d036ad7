"""Rendering whole tables: entity lines, tag elements, timestamps and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.functions.geo import decode
from mapextract.functions.text import escape_attribute, format_fixed7, format_timestamp
from mapextract.operators.entities import assemble_all, assemble_nodes, assemble_relations, assemble_ways, changeset_authors
from mapextract.plans.extract import FOOTER, HEADER, NODES, RELATIONS, WAYS
from mapextract.sources.tables import MapTables


def node_lines(t: MapTables, authors: DataFrame | None = None) -> DataFrame:
    return assemble_nodes(t, None, authors).select("id", xml.node_xml().alias("line"))


def way_lines(t: MapTables, authors: DataFrame | None = None) -> DataFrame:
    return assemble_ways(t, None, authors).select("id", xml.way_xml().alias("line"))


def relation_lines(t: MapTables, authors: DataFrame | None = None) -> DataFrame:
    return assemble_relations(t, None, authors).select("id", xml.relation_xml().alias("line"))


def entity_lines(t: MapTables, chosen: DataFrame | None = None) -> DataFrame:
    """(kind, section, id, line) for every node, way and relation that renders, or for those in ``chosen`` (kind, id)."""
    authors = changeset_authors(t)
    parts = []
    for kind, section, assemble, line in (
        ("node", NODES, assemble_nodes, xml.node_xml),
        ("way", WAYS, assemble_ways, xml.way_xml),
        ("relation", RELATIONS, assemble_relations, xml.relation_xml),
    ):
        ids = None if chosen is None else chosen.where(F.col("kind") == kind).select("id")
        parts.append(
            assemble(t, ids, authors).select(F.lit(kind).alias("kind"), F.lit(section).alias("section"), "id", line().alias("line"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_planet(t: MapTables, path: str, generator: str = xml.GENERATOR) -> None:
    """Write the whole map as text into a new folder: header, all nodes, ways, relations, footer.

    File name order is document order. Entities are put in order before they are rendered, as their text is far larger.
    """
    entities = assemble_all(t, (NODES, WAYS, RELATIONS))
    section = F.col("section")
    line = F.when(section == NODES, xml.node_xml()).when(section == WAYS, xml.way_xml()).otherwise(xml.relation_xml())
    frame = lambda text: t.nodes.sparkSession.range(1, numPartitions=1).select(F.lit(text).alias("line"))
    document = frame(xml.header_line(generator)).union(entities.select(line.alias("line"))).union(frame(xml.FOOTER))
    document.write.text(path)


def read_planet(spark: SparkSession, path: str) -> DataFrame:
    """(section, id, line) of a document that ``write_planet`` wrote; header and footer have id 0."""
    line = F.col("line")
    starts = {"<node": NODES, "<way": WAYS, "<relation": RELATIONS, "<?xml": HEADER, xml.FOOTER: FOOTER}
    section = F.coalesce(*[F.when(line.startswith(start), F.lit(number)) for start, number in starts.items()])
    entity = F.regexp_extract(line, r'^<\w+ id="(-?\d+)"', 1).try_cast("bigint")
    lines = spark.read.schema("line STRING").text(path).withColumn("section", section)
    return lines.select("section", F.when(F.col("section").isin(HEADER, FOOTER), F.lit(0)).otherwise(entity).alias("id"), "line")


def all_tags(t: MapTables) -> DataFrame:
    """(kind, id, k, v) for every tag row of every kind, repeats kept."""
    return (
        t.node_tags.select(F.lit("node").alias("kind"), F.col("node_id").alias("id"), "k", "v")
        .unionByName(t.way_tags.select(F.lit("way").alias("kind"), F.col("way_id").alias("id"), "k", "v"))
        .unionByName(t.relation_tags.select(F.lit("relation").alias("kind"), F.col("relation_id").alias("id"), "k", "v"))
    )


def escape_tag_text(t: MapTables) -> DataFrame:
    return all_tags(t).select("kind", "id", "k", "v", xml.tag_element("k", "v").alias("xml"))


def format_timestamps(t: MapTables) -> DataFrame:
    return (
        t.nodes.select(F.lit("node").alias("kind"), "id", "timestamp")
        .unionByName(t.ways.select(F.lit("way").alias("kind"), "id", "timestamp"))
        .unionByName(t.relations.select(F.lit("relation").alias("kind"), "id", "timestamp"))
        .select("kind", "id", format_timestamp("timestamp").alias("text"))
    )


def decode_coordinates(t: MapTables) -> DataFrame:
    return t.nodes.select(
        "id",
        decode("latitude").alias("lat"),
        decode("longitude").alias("lon"),
        format_fixed7("latitude").alias("lat_text"),
        format_fixed7("longitude").alias("lon_text"),
    )


def privacy_audit(t: MapTables) -> DataFrame:
    """(kind, id) of every rendered line that shows a user or uid although the entity's
    changeset user is missing or private. A correct renderer yields no rows."""
    public = t.users.where(F.col("data_public")).select(F.col("id").alias("user_id"), F.lit(True).alias("public"))
    shown = F.col("line").contains(' user="') | F.col("line").contains(' uid="')
    owners = (
        t.nodes.select(F.lit("node").alias("kind"), "id", "changeset_id")
        .unionByName(t.ways.select(F.lit("way").alias("kind"), "id", "changeset_id"))
        .unionByName(t.relations.select(F.lit("relation").alias("kind"), "id", "changeset_id"))
        .join(t.changesets.select(F.col("id").alias("changeset_id"), "user_id"), "changeset_id")
        .join(public, "user_id", "left")
        .where(F.col("public").isNull())
        .select("kind", "id")
    )
    # Only the opening tag carries author attributes; tag text may contain the same words.
    head = F.regexp_extract("line", r"^<[a-z]+ [^>]*?(/>|>)", 0)
    lines = entity_lines(t).select("kind", "id", head.alias("line"))
    return lines.join(owners, ["kind", "id"], "left_semi").where(shown).select("kind", "id")
