"""Rings of areas, extracts by tag and renewed tiles against plain versions."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from mapextract import jobs
from mapextract.operators.areas import join_ring
from mapextract.plans.batch import tile_extracts
from mapextract.plans.extract import map_extract
from mapextract.sources.tables import scan_tables


def plain_rings(t):
    """Every area's groups by merging ways that share an end, with the links around each closed ring."""
    visible = {r.id for r in t.relations.where("visible").collect()}
    areas = {r.relation_id for r in t.relation_tags.collect() if r.k == "type" and r.v in ("multipolygon", "boundary")} & visible
    shown = {r.id for r in t.ways.where("visible").collect()}
    lines = defaultdict(dict)
    for r in t.way_nodes.collect():
        lines[r.way_id][r.sequence_id] = r.node_id
    lines = {w: [n for _, n in sorted(points.items())] for w, points in lines.items() if len(points) > 1 and w in shown}
    held = defaultdict(set)
    for r in t.members.where("member_type = 'Way'").collect():
        if r.relation_id in areas and r.member_id in lines:
            held[r.relation_id].add(r.member_id)
    out = {}
    for area, ways in held.items():
        groups = []
        for way in ways:
            ends = {lines[way][0], lines[way][-1]}
            touching = [g for g in groups if g[1] & ends]
            groups = [g for g in groups if not g[1] & ends]
            groups.append(({way}.union(*[g[0] for g in touching]), ends.union(*[g[1] for g in touching])))
        for group, _ in groups:
            met = Counter(n for w in group for n in (lines[w][0], lines[w][-1]))
            closed = set(met.values()) == {2}
            links = Counter(frozenset(pair) for w in group for pair in zip(lines[w], lines[w][1:]))
            out[area, min(group)] = (len(group), closed, links if closed else None)
    return out


def test_area_rings(spark, sf0001, data_dir):
    for folder in (sf0001, os.path.join(data_dir, "odd")):
        rows = jobs.area_rings(spark, folder).collect()
        got = {(r.relation_id, r.ring): (r.ways, r.closed, r.nodes and Counter(map(frozenset, zip(r.nodes, r.nodes[1:])))) for r in rows}
        assert got == plain_rings(scan_tables(spark, folder)) and len(got) == len(rows)
        assert all(r.nodes[0] == r.nodes[-1] for r in rows if r.closed) and {r.closed for r in rows} == {True, False}


def test_rings_are_joined_in_any_order_and_direction():
    assert join_ring([[1, 2, 3], [5, 4, 3], [5, 1]]) == [1, 2, 3, 4, 5, 1]
    assert join_ring([[1, 9, 2], [1, 8, 2]]) == [1, 9, 2, 8, 1]
    assert join_ring([[7, 8, 9, 7]]) == [7, 8, 9, 7]


def test_extract_by_tag_takes_members_but_not_holders(spark, edge):
    from mapextract.operators.graph import dependency_closure, tagged_entities

    found = dependency_closure(edge, tagged_entities(edge, "type"), holders=False)
    # Relation 200 holds ways 100 and 104 and node 9; relation 202, which holds it, stays out.
    assert {(r.kind, r.id) for r in found.collect()} == {
        ("relation", 200), ("way", 100), ("way", 104), *[("node", i) for i in (1, 3, 4, 9, 999)]
    }
    assert {(r.kind, r.id) for r in tagged_entities(edge, "amenity").collect()} == {("node", 1)}
    assert tagged_entities(edge, "Amenity").collect() == []


def test_closure_rounds_broadcast_nothing(spark, edge, monkeypatch):
    from mapextract.operators import graph

    plans, cut = [], graph._cut

    def noted(df):
        stored = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())  # the plan that ran
        return stored

    monkeypatch.setattr(graph, "_cut", noted)
    found = graph.dependency_closure(edge, spark.createDataFrame([("relation", 203)], "kind STRING, id BIGINT"))
    # Down from 203 through 202 and 200 to their ways and nodes, and up to all that hold one of these.
    assert {("relation", 200), ("way", 104), ("node", 999), ("relation", 201)} <= {(r.kind, r.id) for r in found.collect()}
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


SINCE = "2020-01-01 00:00:00"
