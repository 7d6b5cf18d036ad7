"""The extract's table functions and XML renderers, callable from Spark SQL.

``register_sql_functions`` registers the ten tables as temporary views and
creates temporary SQL functions: four table functions (nodes in a box and
single-id node, way and relation lookups) and seven scalar renderers (tag, tag
list, member, member list, node, way, relation). All are plain SQL, so Catalyst
inlines them into the calling query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapextract.functions.geo import SAMPLE_BOX, BBox, as_bbox
from mapextract.functions.text import ATTRIBUTE_ESCAPES
from mapextract.operators.entities import lookup
from mapextract.sources.tables import MapTables

TAG_T = "STRUCT<k: STRING, v: STRING>"
MEMBER_T = "STRUCT<type: STRING, ref: BIGINT, role: STRING>"
META_T = "id BIGINT, visible BOOLEAN, version BIGINT, changeset BIGINT, timestamp TIMESTAMP_NTZ, user STRING, uid BIGINT"
NODE_T = f"{META_T}, lat DOUBLE, lon DOUBLE, tags ARRAY<{TAG_T}>"
WAY_T = f"{META_T}, tags ARRAY<{TAG_T}>, nodes ARRAY<BIGINT>"
RELATION_T = f"{META_T}, tags ARRAY<{TAG_T}>, members ARRAY<{MEMBER_T}>"


def _struct(fields: str) -> str:
    return "STRUCT<" + ", ".join(f.strip().replace(" ", ": ", 1) for f in _top_level(fields)) + ">"


def _top_level(fields: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in fields:
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
            continue
        depth += ch == "<"
        depth -= ch == ">"
        cur += ch
    return out + [cur]


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t") + "'"


def esc(expr: str) -> str:
    out = f"CAST({expr} AS STRING)"
    for raw, ref in ATTRIBUTE_ESCAPES:
        out = f"replace({out}, {_lit(raw)}, {_lit(ref)})"
    return out


def attr(name: str, expr: str, escape: bool = True) -> str:
    value = esc(expr) if escape else f"CAST({expr} AS STRING)"
    return f"concat('{name}=\"', {value}, '\"')"


def element(name: str, attrs: list[str], children: str | None) -> str:
    open_tag = f"concat('<{name} ', concat_ws(' ', {', '.join(attrs)}))"
    if children is None:
        return f"concat({open_tag}, '/>')"
    kids = f"coalesce({children}, '')"
    return f"CASE WHEN {kids} = '' THEN concat({open_tag}, '/>') ELSE concat({open_tag}, '>', {kids}, '</{name}>') END"


def _meta(v: str) -> list[str]:
    return [
        attr("id", f"{v}.id", False),
        attr("visible", f"CASE WHEN {v}.visible THEN 'true' WHEN NOT {v}.visible THEN 'false' END", False),
        attr("version", f"{v}.version", False),
        attr("changeset", f"{v}.changeset", False),
        attr("timestamp", f"concat(replace(substr(CAST({v}.timestamp AS STRING), 1, 19), ' ', 'T'), 'Z')", False),
        attr("user", f"{v}.user"),
        attr("uid", f"{v}.uid", False),
    ]


def fixed7(deg: str) -> str:
    v = f"CAST(round({deg} * 1e7) AS BIGINT)"
    return (
        f"concat(CASE WHEN {v} < 0 THEN '-' ELSE '' END, CAST(abs({v}) DIV 10000000 AS STRING), '.', "
        f"lpad(CAST(abs({v}) % 10000000 AS STRING), 7, '0'))"
    )


def tag_xml(v: str) -> str:
    return element("tag", [attr("k", f"{v}.k"), attr("v", f"{v}.v")], None)


def member_xml(v: str) -> str:
    return element("member", [attr("type", f"{v}.type"), attr("ref", f"{v}.ref", False), attr("role", f"{v}.role")], None)


def tags_xml(arr: str) -> str:
    return f"array_join(transform({arr}, t -> {tag_xml('t')}), '')"


def members_xml(arr: str) -> str:
    return f"array_join(transform({arr}, m -> {member_xml('m')}), '')"


TAG_XML = tag_xml("tag")
MEMBER_XML = member_xml("member")
TAGS_XML = tags_xml("tags")
MEMBERS_XML = members_xml("members")
NODE_XML = element(
    "node",
    _meta("node") + [attr("lat", fixed7("node.lat"), False), attr("lon", fixed7("node.lon"), False)],
    tags_xml("node.tags"),
)
WAY_XML = element(
    "way",
    _meta("way"),
    f"concat_ws('', {tags_xml('way.tags')}, "
    "array_join(transform(way.nodes, n -> concat('<nd ref=\"', CAST(n AS STRING), '\"/>')), ''))",
)
RELATION_XML = element(
    "relation", _meta("relation"), f"concat_ws('', {tags_xml('relation.tags')}, {members_xml('relation.members')})"
)

SCALAR_FUNCTIONS = {
    "osm_tag_xml": (f"tag {TAG_T}", TAG_XML),
    "osm_tags_xml": (f"tags ARRAY<{TAG_T}>", TAGS_XML),
    "osm_member_xml": (f"member {MEMBER_T}", MEMBER_XML),
    "osm_members_xml": (f"members ARRAY<{MEMBER_T}>", MEMBERS_XML),
    "osm_node_xml": (f"node {_struct(NODE_T)}", NODE_XML),
    "osm_way_xml": (f"way {_struct(WAY_T)}", WAY_XML),
    "osm_relation_xml": (f"relation {_struct(RELATION_T)}", RELATION_XML),
}

AUTHOR_SQL = """
SELECT c.id AS changeset_id, u.display_name AS user, u.id AS uid
FROM changesets c LEFT JOIN users u ON u.id = c.user_id AND u.data_public
"""



def _near(column: str, a: str, b: str) -> str:
    """A whole-number range just wider than the degrees from a to b, which lets the scan skip row groups."""
    return (
        f"{column} BETWEEN floor(greatest(least({a}, {b}), -215D) * 1e7) - 1 "
        f"AND ceil(least(greatest({a}, {b}), 215D) * 1e7) + 1"
    )


NODES_BY_BOX = f"""
WITH picked AS (
  SELECT * FROM current_nodes n
  WHERE n.visible
    AND {_near("n.longitude", "minlon", "maxlon")}
    AND {_near("n.latitude", "minlat", "maxlat")}
    AND n.longitude / 1e7 BETWEEN least(minlon, maxlon) AND greatest(minlon, maxlon)
    AND n.latitude / 1e7 BETWEEN least(minlat, maxlat) AND greatest(minlat, maxlat)
), tags AS (
  SELECT node_id, sort_array(collect_list(struct(k, v))) AS tags FROM current_node_tags
  WHERE node_id IN (SELECT id FROM picked) GROUP BY node_id
)
SELECT p.id, p.visible, p.version, p.changeset_id, p.timestamp, a.user, a.uid,
       p.latitude / 1e7, p.longitude / 1e7, t.tags
FROM picked p JOIN ({AUTHOR_SQL}) a ON a.changeset_id = p.changeset_id
LEFT JOIN tags t ON t.node_id = p.id
"""

ENTITY_TYPES = {"node": NODE_T, "way": WAY_T, "relation": RELATION_T}


def register_sql_functions(spark: SparkSession, t: MapTables) -> None:
    """Register the ten tables and the assembled entities as views, and the table and scalar functions."""
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    for name, (params, body) in SCALAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING RETURN {body}")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_nodes_by_box(minlon DOUBLE, minlat DOUBLE, maxlon DOUBLE, maxlat DOUBLE) "
        f"RETURNS TABLE ({NODE_T}) RETURN {NODES_BY_BOX}"
    )
    # The asked id reaches every scan below the view, as all its joins and groups are by id.
    for kind, columns in ENTITY_TYPES.items():
        lookup(kind, t).createOrReplaceTempView(f"assembled_{kind}s")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION get_{kind}_by_id(asked BIGINT) RETURNS TABLE ({columns}) "
            f"RETURN SELECT * FROM assembled_{kind}s WHERE id = asked"
        )


def node_lines_in_box_sql(spark: SparkSession, box: BBox = SAMPLE_BOX) -> DataFrame:
    """(id, line): the box function called from SQL, each row rendered by the node renderer."""
    b = as_bbox(box)
    fields = ", ".join(f"'{c}', {c}" for c in ["id", "visible", "version", "changeset", "timestamp", "user", "uid",
                                             "lat", "lon", "tags"])
    return spark.sql(
        f"SELECT id, osm_node_xml(named_struct({fields})) AS line "
        f"FROM get_nodes_by_box({b.minlon!r}D, {b.minlat!r}D, {b.maxlon!r}D, {b.maxlat!r}D)"
    )
