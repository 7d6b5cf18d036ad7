"""The map extract of one box: typed rows, the XML document and step counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.functions.geo import BBox, SAMPLE_BOX, as_bbox
from mapextract.operators.closure import ExtractSets
from mapextract.operators.entities import assemble_nodes, assemble_relations, assemble_ways, changeset_authors
from mapextract.plans.one_box import narrow_to_box
from mapextract.schema import NODE_COLUMNS, RELATION_COLUMNS, WAY_COLUMNS
from mapextract.sources.tables import MapTables

# Document sections, in output order.
HEADER, BOUNDS, NODES, WAYS, RELATIONS, FOOTER = range(6)


def extract_sets(t: MapTables, box: BBox | tuple = SAMPLE_BOX, profile: str = "modular") -> ExtractSets:
    """The id sets of one box."""
    return narrow_to_box(t, as_bbox(box), profile)[0]


def extract_entities(t: MapTables, box: BBox | tuple = SAMPLE_BOX,
                     profile: str = "modular") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed nodes, ways and relations of a single-box extract (only those with a line)."""
    return _assembled(narrow_to_box(t, as_bbox(box), profile)[1])


def _assembled(few: MapTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    authors = changeset_authors(few)
    return (
        assemble_nodes(few, None, authors).select(*NODE_COLUMNS),
        assemble_ways(few, None, authors).select(*WAY_COLUMNS),
        assemble_relations(few, None, authors).select(*RELATION_COLUMNS),
    )


def extract_nodes(t: MapTables, box=SAMPLE_BOX, profile: str = "modular") -> DataFrame:
    return extract_entities(t, box, profile)[0]


def extract_ways(t: MapTables, box=SAMPLE_BOX, profile: str = "modular") -> DataFrame:
    return extract_entities(t, box, profile)[1]


def extract_relations(t: MapTables, box=SAMPLE_BOX, profile: str = "modular") -> DataFrame:
    return extract_entities(t, box, profile)[2]


def render_lines(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """(section, id, line) for typed entity rows."""
    return (
        nodes.select(F.lit(NODES).alias("section"), "id", xml.node_xml().alias("line"))
        .unionByName(ways.select(F.lit(WAYS).alias("section"), "id", xml.way_xml().alias("line")))
        .unionByName(relations.select(F.lit(RELATIONS).alias("section"), "id", xml.relation_xml().alias("line")))
    )


def framing_lines(spark: SparkSession, box: BBox, generator: str = xml.GENERATOR) -> DataFrame:
    """Header, bounds and footer rows for one box."""
    return spark.createDataFrame(
        [(HEADER, 0, xml.header_line(generator)), (BOUNDS, 0, xml.bounds_text(box)), (FOOTER, 0, xml.FOOTER)],
        "section INT, id BIGINT, line STRING",
    )


def map_extract(t: MapTables, box=SAMPLE_BOX, profile: str = "modular", generator: str = xml.GENERATOR) -> DataFrame:
    """The /map document of one box as rows (section INT, id BIGINT, line STRING).

    Order the rows by (section, id) to get the document; ``write_osm_xml`` does so.
    """
    box = as_bbox(box)
    nodes, ways, relations = extract_entities(t, box, profile)
    spark = t.nodes.sparkSession
    return (
        framing_lines(spark, box, generator)
        .unionByName(render_lines(nodes, ways, relations))
        .select(F.col("section").cast("int"), F.col("id").cast("bigint"), "line")
    )


def map_extract_monolithic(t: MapTables, box=SAMPLE_BOX) -> DataFrame:
    return map_extract(t, box, "monolithic")


def extract_stats(t: MapTables, box=SAMPLE_BOX) -> DataFrame:
    """Row counts of each extract step, per profile: (profile, step, n).

    All counts come from one aggregation over labelled id sets.
    """
    box = as_bbox(box)
    parts = []
    for profile in ("modular", "monolithic"):
        sets, few = narrow_to_box(t, box, profile)
        lines = [heads.join(few.changesets.select(F.col("id").alias("changeset_id")), "changeset_id", "left_semi")
                 for heads in (few.nodes, few.ways, few.relations)]
        completion = sets.nodes.join(sets.direct, "id", "left_anti")
        labelled = [
            ("direct_nodes", sets.direct),
            ("way_ids", sets.ways),
            ("completion_nodes", completion),
            ("first_relation_ids", sets.first_relations),
            ("relation_ids", sets.relations),
            *zip(("node_lines", "way_lines", "relation_lines"), lines),
        ]
        for step, df in labelled:
            parts.append(df.select(F.lit(profile).alias("profile"), F.lit(step).alias("step"), "id"))
    steps = parts[0]
    for p in parts[1:]:
        steps = steps.unionByName(p)
    counts = steps.groupBy("profile", "step").agg(F.countDistinct("id").alias("n"))
    lines = (
        counts.where(F.col("step").isin("node_lines", "way_lines", "relation_lines"))
        .groupBy("profile")
        .agg((F.sum("n") + F.lit(3)).alias("n"))
        .select("profile", F.lit("document_lines").alias("step"), F.col("n").cast("bigint"))
    )
    return counts.select("profile", "step", F.col("n").cast("bigint")).unionByName(lines)


def diff_documents(a: DataFrame, b: DataFrame) -> DataFrame:
    """Lines added, removed or changed between two documents keyed by (section, id)."""
    left = a.select("section", "id", F.col("line").alias("old_line"), F.lit(True).alias("in_a"))
    right = b.select("section", "id", F.col("line").alias("new_line"), F.lit(True).alias("in_b"))
    joined = left.join(right, ["section", "id"], "full_outer")
    change = (
        F.when(F.col("in_b").isNull(), F.lit("removed"))
        .when(F.col("in_a").isNull(), F.lit("added"))
        .when(~F.col("old_line").eqNullSafe(F.col("new_line")), F.lit("changed"))
    )
    return joined.select("section", "id", change.alias("change"), "old_line", "new_line").where(
        F.col("change").isNotNull()
    )


def diff_profiles(t: MapTables, box=SAMPLE_BOX) -> DataFrame:
    return diff_documents(map_extract(t, box, "modular"), map_extract(t, box, "monolithic"))
