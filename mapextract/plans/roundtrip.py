"""Render the map to XML and read it back, reporting entities whose data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.operators.entities import assemble_nodes, assemble_relations, assemble_ways, changeset_authors
from mapextract.sources.osm_xml import NODE_ELEMENT, RELATION_ELEMENT, WAY_ELEMENT, XML_OPTIONS, fixed_point
from mapextract.sources.tables import MapTables

FIELDS = ["position", "visible", "version", "changeset", "timestamp", "tags", "children"]


def _reparse(lines: DataFrame, element_ddl: str) -> DataFrame:
    """Each rendered line is one complete element; parse it as the importer would."""
    return lines.select("id", F.from_xml("line", element_ddl, XML_OPTIONS).alias("e"))


def _tag_list(tags) -> F.Column:
    return F.sort_array(F.transform(tags, lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v"))))


def _first_difference(checks: list[tuple[str, F.Column]]) -> F.Column:
    out = None
    for name, same in reversed(checks):
        cond = ~F.coalesce(same, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else F.when(cond, F.lit(name)).otherwise(out)
    return out


def xml_roundtrip(t: MapTables) -> DataFrame:
    """(kind, id, field) for every rendered entity whose re-imported values differ."""
    authors = changeset_authors(t)
    parsed_ts = F.to_timestamp_ntz(F.col("e._timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    reports = []

    def common(src_alias: str) -> list[tuple[str, F.Column]]:
        def s(c: str) -> F.Column:
            return F.col(f"{src_alias}.{c}")

        return [
            ("visible", s("visible").eqNullSafe(F.coalesce(F.col("e._visible") == "true", F.lit(False)))),
            ("version", s("version").eqNullSafe(F.col("e._version"))),
            ("changeset", s("changeset").eqNullSafe(F.col("e._changeset"))),
            ("timestamp", F.date_format(s("timestamp"), "yyyy-MM-dd HH:mm:ss").eqNullSafe(
                F.date_format(parsed_ts, "yyyy-MM-dd HH:mm:ss"))),
            ("tags", F.coalesce(s("tags"), F.array()).cast("array<struct<k:string,v:string>>").eqNullSafe(
                F.coalesce(_tag_list(F.col("e.tag")), F.array()).cast("array<struct<k:string,v:string>>"))),
        ]

    nodes = assemble_nodes(t, None, authors)
    back = _reparse(nodes.select("id", xml.node_xml().alias("line")), NODE_ELEMENT)
    pos = t.nodes.select("id", "latitude", "longitude")
    j = nodes.alias("s").join(pos, "id").join(back, "id")
    position = (F.col("latitude") == fixed_point(F.col("e._lat"))) & (F.col("longitude") == fixed_point(F.col("e._lon")))
    checks = [("position", position)] + common("s") + [("children", F.lit(True))]
    reports.append(j.select(F.lit("node").alias("kind"), "id", _first_difference(checks).alias("field")))

    ways = assemble_ways(t, None, authors)
    back = _reparse(ways.select("id", xml.way_xml().alias("line")), WAY_ELEMENT)
    j = ways.alias("s").join(back, "id")
    refs = F.coalesce(F.transform(F.col("e.nd"), lambda n: n["_ref"]), F.array().cast("array<bigint>"))
    checks = [("position", F.lit(True))] + common("s") + [
        ("children", F.coalesce(F.col("s.nodes"), F.array().cast("array<bigint>")).eqNullSafe(refs))
    ]
    reports.append(j.select(F.lit("way").alias("kind"), "id", _first_difference(checks).alias("field")))

    rels = assemble_relations(t, None, authors)
    back = _reparse(rels.select("id", xml.relation_xml().alias("line")), RELATION_ELEMENT)
    j = rels.alias("s").join(back, "id")
    member_ddl = "array<struct<type:string,ref:bigint,role:string>>"
    got = F.coalesce(
        F.transform(F.col("e.member"), lambda m: F.struct(m["_type"].alias("type"), m["_ref"].alias("ref"),
                                                          m["_role"].alias("role"))),
        F.array(),
    ).cast(member_ddl)
    checks = [("position", F.lit(True))] + common("s") + [
        ("children", F.coalesce(F.col("s.members"), F.array()).cast(member_ddl).eqNullSafe(got))
    ]
    reports.append(j.select(F.lit("relation").alias("kind"), "id", _first_difference(checks).alias("field")))

    out = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return out.where(F.col("field").isNotNull())
