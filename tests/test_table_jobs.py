"""Jobs over the edge fixture, with expected values worked out by hand or by plain Python."""

import math
import re
import tempfile

import pytest

from mapextract import jobs
from mapextract.operators import graph, quality, stats
from mapextract.plans import lookups, render
from mapextract.plans.sql import register_sql_functions
from mapextract.schema import API_CALLS_DDL
from mapextract.sources.tables import table_path, tables_from_frames

from conftest import EDGE_BOX, TS, edge_frames


@pytest.fixture(scope="module")
def edge_dir(edge):
    out = tempfile.mkdtemp(prefix="edge-tables-")
    for name, df in edge.items():
        df.coalesce(1).write.parquet(table_path(out, name))
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def with_nesting(spark, members):
    """The edge tables with other members, given as {relation: [(type, id)]}."""
    made = [(r, kind, i, "", n) for r, ms in members.items() for n, (kind, i) in enumerate(ms)]
    ddl = "relation_id BIGINT, member_type STRING, member_id BIGINT, member_role STRING, sequence_id BIGINT"
    return tables_from_frames(edge_frames(spark) | {"current_relation_members": spark.createDataFrame(made, ddl)})


def test_completion_nodes(spark, edge_dir):
    got = {r.node_id: r.exists for r in jobs.completion_nodes(spark, edge_dir, EDGE_BOX).collect()}
    assert got == {3: True, 4: True, 6: True, 10: True, 999: False}


def test_full_closure_holds_all_that_is_linked(spark, edge, edge_dir):
    down = {}
    for r in edge.way_nodes.collect():
        down.setdefault(("way", r.way_id), set()).add(("node", r.node_id))
    up = {}
    for r in edge.members.collect():
        holder, member = ("relation", r.relation_id), (r.member_type.lower(), r.member_id)
        down.setdefault(holder, set()).add(member)
        up.setdefault(member, set()).add(holder)
    known, todo = set(), [("node", 1), ("node", 2), ("way", 100), ("way", 101), ("way", 105)]
    while todo:
        at = todo.pop()
        if at not in known:
            known.add(at)
            todo += down.get(at, set()) | up.get(at, set())
    lines = {(r.kind, r.id): r.line for r in render.entity_lines(edge).collect()}
    got = {(r.kind, r.id): r.line for r in jobs.full_closure_extract(spark, edge_dir, EDGE_BOX).collect()}
    assert got == {key: line for key, line in lines.items() if key in known}


def test_relation_bounds(spark, edge):
    got = {r.relation_id: tuple(r)[1:] for r in graph.relation_bounds(edge).collect()}
    large = (505000000, 700000000, 105000000, 300000000)
    one = (505000000, 505000000, 105000000, 105000000)
    assert got == {
        200: large, 202: large, 203: large, 204: one, 205: one,
        201: (510000001, 510000001, 105000000, 105000000),
        206: (None,) * 4,
        207: (500000000, 500000000, 100000000, 100000000),
        208: (508000000, 508000000, 108000000, 108000000),
    }


def test_relations_on_a_cycle_share_their_bounds(spark):
    t = with_nesting(spark, {200: [("Relation", 201), ("Node", 1)], 201: [("Relation", 200), ("Node", 2)]})
    both = (500000000, 505000000, 100000000, 105000000)
    assert {r.relation_id: tuple(r)[1:] for r in graph.relation_bounds(t).collect()} == {200: both, 201: both}


def test_relation_between_two_cycles_is_on_none(spark):
    nested = {200: [201, 206], 201: [200], 202: [200], 203: [204, 208], 205: [205], 206: [205], 208: [204]}
    t = with_nesting(spark, {r: [("Relation", c) for c in cs] for r, cs in nested.items()})
    assert {r.id: (r.height, r.in_cycle) for r in graph.relation_depth(t).collect()} == {
        200: (None, True), 201: (None, True), 202: (None, False), 203: (2, False), 204: (0, False),
        205: (None, True), 206: (None, False), 207: (0, False), 208: (1, False),
    }


def test_references_to_nothing_and_to_deleted(spark, edge):
    assert rows(quality.dangling_references(edge)) == sorted([
        ("way_node", 100, 4, "Node", 999), ("member", 206, 1, "Way", 1),
        ("node_changeset", 7, None, "changeset", 14), ("changeset_user", 13, None, "user", 99),
    ], key=str)
    assert rows(quality.invisible_in_use(edge)) == sorted([
        ("Way", 100, "Node", 4), ("Way", 103, "Node", 5), ("Relation", 205, "Relation", 204),
    ], key=str)


def test_validation_counts_and_stores_broken_rows(spark, edge):
    out = tempfile.mkdtemp(prefix="broken-")
    found = {(r.tbl, r.check): r.n for r in quality.validate_tables(edge, out).collect()}
    assert {key: n for key, n in found.items() if n} == {
        ("current_way_nodes", "missing_parent"): 2, ("current_way_nodes", "dangling_ref"): 1,
        ("current_relation_members", "dangling_ref"): 1, ("current_nodes", "missing_changeset"): 1,
        ("changesets", "missing_user"): 1,
    }
    assert [r.node_id for r in spark.read.parquet(f"{out}/current_way_nodes/dangling_ref").collect()] == [999]


def test_tag_values_that_differ_in_case_or_space(spark):
    tags = [(1, "name", "Cafe"), (2, "name", " cafe"), (3, "name", "cafe"), (4, "name", "cafe"), (5, "name", "Σ"), (6, "name", "σ")]
    t = tables_from_frames(edge_frames(spark) | {
        "current_node_tags": spark.createDataFrame(tags, "node_id BIGINT, k STRING, v STRING")
    })
    assert rows(quality.tag_value_variants(t)) == [("name", "cafe", [" cafe", "Cafe", "cafe"], 4), ("name", "σ", ["Σ", "σ"], 2)]


def test_top_changesets_keep_ties(spark, edge):
    first = (10, 21, 6, 6, 9, 1)
    assert rows(stats.top_changesets(edge, 1)) == [first]
    assert rows(stats.top_changesets(edge, 2)) == [
        first, (11, 1, 1, 0, 0, 2), (12, 1, 1, 0, 0, 3), (13, 1, 1, 0, 0, 99), (14, 1, 1, 0, 0, None)
    ]


def test_way_lengths(spark, edge):
    at = {r.id: (math.radians(r.latitude / 1e7), math.radians(r.longitude / 1e7)) for r in edge.nodes.collect()}

    def apart(a, b):
        (p, x), (q, y) = at[a], at[b]
        return 6371008.8 * math.acos(math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(x - y))

    got = {r.id: r for r in stats.way_lengths(edge).collect()}
    assert (got[100].closed, got[100].missing) == (True, 1)
    assert got[100].length_m == pytest.approx(apart(3, 1) + apart(1, 4) + apart(4, 3), rel=1e-6)
    assert tuple(got[106]) == (106, 0.0, False, 0)
    assert set(got) == {100, 101, 102, 103, 104, 106}


def test_cell_counts(spark, edge):
    cell = {r.id: ((r.longitude / 1e7 + 180) // 0.5, (r.latitude / 1e7 + 90) // 0.5) for r in edge.nodes.collect() if r.visible}
    ways = {(cell[r.node_id], r.way_id) for r in edge.way_nodes.collect() if r.node_id in cell}
    want = sorted(((*c, list(cell.values()).count(c), sum(at == c for at, _ in ways)) for c in set(cell.values())), key=str)
    assert sorted(rows(stats.cell_counts(edge, 0.5))) == sorted(want)


def test_lookup_hit_rate(spark, edge):
    asked = [(1, "node", 1), (1, "node", 1), (2, "node", 7), (3, "node", 4), (4, "way", 100), (5, "relation", None)]
    calls = spark.createDataFrame([(*a, None, None, None, None, TS, TS, "made up", 200, 1) for a in asked], API_CALLS_DDL)
    assert rows(lookups.lookup_hit_rate(edge, calls)) == [("node", 3, 2, 1), ("relation", 1, 0, 0), ("way", 1, 1, 0)]


def test_sql_functions(spark, edge_dir):
    assert jobs.sql_functions(spark, edge_dir).count() == 0
    box = spark.sql("SELECT id, user FROM get_nodes_by_box(11, 51, 10, 50)")
    assert rows(box) == [(1, "alice"), (2, None)]
    assert re.search(r"\(longitude#\d+ >= 99999999\)", box._jdf.queryExecution().executedPlan().toString())
    assert spark.sql("SELECT nodes FROM get_way_by_id(100)").first().nodes == [3, 1, 4, 999, 3]
    assert spark.sql("SELECT * FROM get_node_by_id(7)").isEmpty()
    asked = spark.sql("SELECT r.id, size(r.members) FROM VALUES (200), (207), (1) AS v(i), LATERAL get_relation_by_id(v.i) r")
    assert rows(asked) == [(200, 3), (207, 2)]


def test_stored_entities_and_privacy(spark, edge_dir):
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(jobs.materialize_nodes(spark, edge_dir)) == [1, 2, 3, 4, 5, 6, 8, 9, 10]
    assert ids(jobs.materialize_ways(spark, edge_dir)) == [100, 101, 102, 103, 104, 106]
    assert ids(jobs.materialize_relations(spark, edge_dir)) == list(range(200, 209))
    assert jobs.privacy_audit(spark, edge_dir).isEmpty()
