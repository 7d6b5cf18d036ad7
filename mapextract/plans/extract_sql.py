"""Reference SQL (DuckDB) for extracts, entity lines and lookups.

It states the results independently of the DataFrame code: the id sets of both
profiles as plain set operations keyed by request, and the XML lines as string
functions. A single box is a request table with one row.
"""

from mapextract.functions.geo import SAMPLE_BOX
from mapextract.functions.xml import header_line

# Valid map calls: distinct call ids with four finite coordinates in range.
VALID_CALLS_SQL = """
SELECT DISTINCT call_id, minlon, minlat, maxlon, maxlat FROM api_calls
WHERE call_type = 'map' AND minlon IS NOT NULL AND minlat IS NOT NULL AND maxlon IS NOT NULL AND maxlat IS NOT NULL
  AND NOT isnan(minlon) AND NOT isnan(minlat) AND NOT isnan(maxlon) AND NOT isnan(maxlat)
  AND minlat BETWEEN -90 AND 90 AND maxlat BETWEEN -90 AND 90
  AND minlon BETWEEN -180 AND 180 AND maxlon BETWEEN -180 AND 180
"""


def _esc(expr: str) -> str:
    out = f"CAST({expr} AS VARCHAR)"
    for raw, ref in [("'&'", "&amp;"), ("'<'", "&lt;"), ("'>'", "&gt;"), ("'\"'", "&quot;"),
                     ("chr(10)", "&#10;"), ("chr(13)", "&#13;"), ("chr(9)", "&#9;")]:
        out = f"replace({out}, {raw}, '{ref}')"
    return out


def _fixed7(col: str) -> str:
    return (
        f"concat(CASE WHEN {col} < 0 THEN '-' ELSE '' END, CAST(abs(CAST({col} AS BIGINT)) // 10000000 AS VARCHAR), "
        f"'.', lpad(CAST(abs(CAST({col} AS BIGINT)) % 10000000 AS VARCHAR), 7, '0'))"
    )


def _meta(h: str) -> str:
    return (
        f"concat('id=\"', {h}.id, '\"'), "
        f"concat('visible=\"', CASE WHEN {h}.visible THEN 'true' ELSE 'false' END, '\"'), "
        f"concat('version=\"', {h}.version, '\"'), concat('changeset=\"', {h}.changeset_id, '\"'), "
        f"concat('timestamp=\"', strftime({h}.timestamp, '%Y-%m-%dT%H:%M:%SZ'), '\"'), "
        f"CASE WHEN a.uid IS NOT NULL THEN concat('user=\"', {_esc('a.\"user\"')}, '\"') END, "
        f"CASE WHEN a.uid IS NOT NULL THEN concat('uid=\"', a.uid, '\"') END"
    )


def _element(name: str, attrs: str, children: str) -> str:
    return (
        f"CASE WHEN coalesce({children}, '') = '' THEN concat('<{name} ', {attrs}, '/>') "
        f"ELSE concat('<{name} ', {attrs}, '>', {children}, '</{name}>') END"
    )


def _tags(table: str, key: str, h: str) -> str:
    return (
        f"(SELECT string_agg(concat('<tag k=\"', {_esc('g.k')}, '\" v=\"', {_esc('g.v')}, '\"/>'), '' "
        f"ORDER BY g.k, g.v) FROM {table} g WHERE g.{key} = {h}.id)"
    )


MEMBER_TYPE = "CASE m.member_type WHEN 'Node' THEN 'node' WHEN 'Way' THEN 'way' WHEN 'Relation' THEN 'relation' END"
AUTHORS = """SELECT c.id AS changeset_id, u.display_name AS "user", u.id AS uid
      FROM changesets c LEFT JOIN users u ON u.id = c.user_id AND u.data_public"""

NODE_LINES_SQL = f"""
SELECT h.id, {_element('node', f"concat_ws(' ', {_meta('h')}, concat('lat=\"', {_fixed7('h.latitude')}, '\"'), concat('lon=\"', {_fixed7('h.longitude')}, '\"'))", _tags('current_node_tags', 'node_id', 'h'))} AS line
FROM current_nodes h JOIN ({AUTHORS}) a ON a.changeset_id = h.changeset_id
"""

_ND = ("(SELECT string_agg(concat('<nd ref=\"', c.node_id, '\"/>'), '' ORDER BY c.sequence_id) "
       "FROM current_way_nodes c WHERE c.way_id = h.id)")
WAY_LINES_SQL = f"""
SELECT h.id, {_element('way', f"concat_ws(' ', {_meta('h')})", f"concat_ws('', {_tags('current_way_tags', 'way_id', 'h')}, {_ND})")} AS line
FROM current_ways h JOIN ({AUTHORS}) a ON a.changeset_id = h.changeset_id
"""

_MEMBERS = (
    f"(SELECT string_agg(concat('<member ', concat_ws(' ', "
    f"CASE WHEN {MEMBER_TYPE} IS NOT NULL THEN concat('type=\"', {MEMBER_TYPE}, '\"') END, "
    f"concat('ref=\"', m.member_id, '\"'), concat('role=\"', {_esc('m.member_role')}, '\"')), '/>'), '' "
    f"ORDER BY m.sequence_id) FROM current_relation_members m WHERE m.relation_id = h.id)"
)
RELATION_LINES_SQL = f"""
SELECT h.id, {_element('relation', f"concat_ws(' ', {_meta('h')})", f"concat_ws('', {_tags('current_relation_tags', 'relation_id', 'h')}, {_MEMBERS})")} AS line
FROM current_relations h JOIN ({AUTHORS}) a ON a.changeset_id = h.changeset_id
"""


def sets_sql(profile: str, requests: str) -> str:
    """CTEs d, w, nn, r1, r keyed by call_id, over ``requests`` (call_id + box)."""
    head = f"""
q AS ({requests}),
b AS (SELECT call_id, least(minlon, maxlon) AS w, greatest(minlon, maxlon) AS e,
             least(minlat, maxlat) AS s, greatest(minlat, maxlat) AS n FROM q),"""
    if profile == "modular":
        return head + """
d AS (SELECT b.call_id, x.id FROM current_nodes x JOIN b ON x.longitude / 1e7 BETWEEN b.w AND b.e
      AND x.latitude / 1e7 BETWEEN b.s AND b.n WHERE x.visible AND x.changeset_id IN (SELECT id FROM changesets)),
w AS (SELECT DISTINCT d.call_id, c.way_id AS id FROM d JOIN current_way_nodes c ON c.node_id = d.id),
nn AS (SELECT call_id, id FROM d UNION
       SELECT w.call_id, c.node_id FROM w JOIN current_way_nodes c ON c.way_id = w.id
       JOIN current_nodes x ON x.id = c.node_id WHERE x.changeset_id IN (SELECT id FROM changesets)),
r1 AS (SELECT w.call_id, m.relation_id AS id FROM w JOIN current_relation_members m
         ON m.member_type = 'Way' AND m.member_id = w.id
       UNION SELECT nn.call_id, m.relation_id FROM nn JOIN current_relation_members m
         ON m.member_type = 'Node' AND m.member_id = nn.id),
r AS (SELECT call_id, id FROM r1 UNION
      SELECT r1.call_id, m.relation_id FROM r1 JOIN current_relation_members m
        ON m.member_type = 'Relation' AND m.member_id = r1.id),"""
    return head + """
vw AS (SELECT id FROM current_ways WHERE visible),
vr AS (SELECT id FROM current_relations WHERE visible),
d AS (SELECT b.call_id, x.id FROM current_nodes x JOIN b ON x.longitude / 1e7 BETWEEN b.w AND b.e
      AND x.latitude / 1e7 BETWEEN b.s AND b.n WHERE x.visible),
w AS (SELECT DISTINCT d.call_id, c.way_id AS id FROM d JOIN current_way_nodes c ON c.node_id = d.id
      WHERE c.way_id IN (SELECT id FROM vw)),
nn AS (SELECT call_id, id FROM d UNION
       SELECT w.call_id, c.node_id FROM w JOIN current_way_nodes c ON c.way_id = w.id
       JOIN current_nodes x ON x.id = c.node_id),
r1 AS (SELECT call_id, id FROM (
         SELECT w.call_id, m.relation_id AS id FROM w JOIN current_relation_members m
           ON m.member_type = 'Way' AND m.member_id = w.id
         UNION SELECT nn.call_id, m.relation_id FROM nn JOIN current_relation_members m
           ON m.member_type = 'Node' AND m.member_id = nn.id) z WHERE id IN (SELECT id FROM vr)),
r AS (SELECT call_id, id FROM r1 UNION
      SELECT r1.call_id, m.relation_id FROM r1 JOIN current_relation_members m
        ON m.member_type = 'Relation' AND m.member_id = r1.id WHERE m.relation_id IN (SELECT id FROM vr)),"""


def _box_request(box) -> str:
    return (f"SELECT CAST(0 AS BIGINT) AS call_id, {box.minlon!r} AS minlon, {box.minlat!r} AS minlat, "
            f"{box.maxlon!r} AS maxlon, {box.maxlat!r} AS maxlat")


def _document(profile: str, requests: str) -> str:
    header = header_line().replace("'", "''")
    return f"""
WITH {sets_sql(profile, requests)}
nl AS ({NODE_LINES_SQL}), wl AS ({WAY_LINES_SQL}), rl AS ({RELATION_LINES_SQL})
SELECT call_id, 0 AS section, CAST(0 AS BIGINT) AS id, '{header}' AS line FROM q
UNION ALL
SELECT call_id, 1, 0, concat('<bounds minlat="', minlat, '" minlon="', minlon, '" maxlat="', maxlat,
       '" maxlon="', maxlon, '"/>') FROM q
UNION ALL SELECT nn.call_id, 2, nn.id, nl.line FROM nn JOIN nl ON nl.id = nn.id
UNION ALL SELECT w.call_id, 3, w.id, wl.line FROM w JOIN wl ON wl.id = w.id
UNION ALL SELECT r.call_id, 4, r.id, rl.line FROM r JOIN rl ON rl.id = r.id
UNION ALL SELECT call_id, 5, 0, '</osm>' FROM q
"""


def map_extract_sql(box=SAMPLE_BOX, profile: str = "modular") -> str:
    return f"SELECT section, id, line FROM ({_document(profile, _box_request(box))})"


def map_extract_batch_sql(profile: str = "modular") -> str:
    """Whole documents per valid call. Bounds text uses DuckDB's number format, which
    writes whole numbers with '.0'; the oracle is meant for boxes with fractions."""
    return _document(profile, VALID_CALLS_SQL)


def extract_sizes_sql() -> str:
    return f"""
WITH {sets_sql('modular', VALID_CALLS_SQL)}
nl AS ({NODE_LINES_SQL}), wl AS ({WAY_LINES_SQL}), rl AS ({RELATION_LINES_SQL}),
cnt AS (
  SELECT q.call_id,
    (SELECT count(*) FROM nn JOIN nl ON nl.id = nn.id WHERE nn.call_id = q.call_id) AS nodes,
    (SELECT count(*) FROM w JOIN wl ON wl.id = w.id WHERE w.call_id = q.call_id) AS ways,
    (SELECT count(*) FROM r JOIN rl ON rl.id = r.id WHERE r.call_id = q.call_id) AS relations
  FROM q)
SELECT call_id, nodes, ways, relations, nodes + ways + relations AS objects FROM cnt
"""


def extract_stats_sql(box=SAMPLE_BOX) -> str:
    parts = []
    for profile in ("modular", "monolithic"):
        parts.append(f"""
SELECT * FROM (
WITH {sets_sql(profile, _box_request(box))}
nl AS ({NODE_LINES_SQL}), wl AS ({WAY_LINES_SQL}), rl AS ({RELATION_LINES_SQL}),
c AS (
  SELECT 'direct_nodes' AS step, count(DISTINCT id) AS n FROM d
  UNION ALL SELECT 'way_ids', count(DISTINCT id) FROM w
  UNION ALL SELECT 'completion_nodes', count(DISTINCT id) FROM nn WHERE id NOT IN (SELECT id FROM d)
  UNION ALL SELECT 'first_relation_ids', count(DISTINCT id) FROM r1
  UNION ALL SELECT 'relation_ids', count(DISTINCT id) FROM r
  UNION ALL SELECT 'node_lines', count(*) FROM nn JOIN nl ON nl.id = nn.id
  UNION ALL SELECT 'way_lines', count(*) FROM w JOIN wl ON wl.id = w.id
  UNION ALL SELECT 'relation_lines', count(*) FROM r JOIN rl ON rl.id = r.id)
SELECT '{profile}' AS profile, step, n FROM c
UNION ALL SELECT '{profile}', 'document_lines', 3 + sum(n) FROM c WHERE step LIKE '%_lines')""")
    return " UNION ALL ".join(parts)


LOOKUP_SQL = {
    kind: f"""
WITH q AS (SELECT DISTINCT call_id, object_id FROM api_calls WHERE call_type = '{kind}'),
l AS ({lines})
SELECT q.call_id, l.line FROM q JOIN l ON l.id = q.object_id
"""
    for kind, lines in (("node", NODE_LINES_SQL), ("way", WAY_LINES_SQL), ("relation", RELATION_LINES_SQL))
}

SERVE_LOOKUP_CALLS_SQL = f"""
WITH q AS (SELECT DISTINCT call_id, call_type, object_id FROM api_calls WHERE call_type IN ('node', 'way', 'relation')),
l AS (SELECT 'node' AS kind, * FROM ({NODE_LINES_SQL}) UNION ALL SELECT 'way', * FROM ({WAY_LINES_SQL})
      UNION ALL SELECT 'relation', * FROM ({RELATION_LINES_SQL}))
SELECT q.call_id, q.call_type, q.object_id, l.line IS NOT NULL AS found, l.line
FROM q LEFT JOIN l ON l.kind = q.call_type AND l.id = q.object_id
"""

BATCH_LOOKUP_NODES_SQL = f"""
SELECT l.id, l.line FROM ({NODE_LINES_SQL}) l
WHERE l.id IN (SELECT object_id FROM api_calls WHERE call_type = 'node')
"""

NODES_IN_BOXES_SQL = """
WITH q AS (SELECT DISTINCT call_id, minlon, minlat, maxlon, maxlat FROM api_calls
           WHERE call_type = 'map' AND minlon IS NOT NULL AND minlat IS NOT NULL AND maxlon IS NOT NULL
             AND maxlat IS NOT NULL AND NOT isnan(minlon) AND NOT isnan(minlat) AND NOT isnan(maxlon)
             AND NOT isnan(maxlat) AND minlat BETWEEN -90 AND 90 AND maxlat BETWEEN -90 AND 90)
SELECT q.call_id, x.id AS node_id FROM current_nodes x JOIN q
  ON x.longitude / 1e7 BETWEEN least(q.minlon, q.maxlon) AND greatest(q.minlon, q.maxlon)
 AND x.latitude / 1e7 BETWEEN least(q.minlat, q.maxlat) AND greatest(q.minlat, q.maxlat)
WHERE x.visible
"""

MAP_EXTRACT_SQL = map_extract_sql()
MAP_EXTRACT_MONOLITHIC_SQL = map_extract_sql(profile="monolithic")
EXTRACT_STATS_SQL = extract_stats_sql()
EXTRACT_SIZES_PER_CALL_SQL = extract_sizes_sql()
