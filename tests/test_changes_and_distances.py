"""Change documents, nodes near others and distances along roads against plain versions."""

import heapq
import math
import os
from collections import defaultdict

import pytest
from mapextract.operators.matching import nodes_near
from mapextract.operators.road_distance import nearest_by_road
from mapextract.plans.render import entity_lines
from mapextract.sources.tables import scan_tables


def metres(a, b):
    """Great-circle distance of (latitude, longitude) in fixed point, by the angle between two vectors."""
    (p, q), (r, s) = ([math.radians(v / 1e7) for v in point] for point in (a, b))
    across = math.hypot(math.cos(r) * math.sin(s - q), math.cos(p) * math.sin(r) - math.sin(p) * math.cos(r) * math.cos(s - q))
    return 6371008.8 * math.atan2(across, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(s - q))


@pytest.mark.parametrize("radius", [0.0, 25.0, 300000.0])
def test_near_nodes_are_found_at_poles_and_the_antimeridian(spark, radius):
    base = [(500000000, 100000000), (500001000, 100000000), (900000000, 0), (899999000, 1700000000), (0, 1800000000),
            (0, -1800000000), (1000, -1799999000), (-900000000, 5), (-899998000, -900000000), (510000000, 110000000)]
    nodes = dict(enumerate(base + [(lat, lon) for lat, lon in base[:3]]))
    table = spark.createDataFrame([(i, *p) for i, p in nodes.items()], "id LONG, latitude INT, longitude INT")
    got = {(r.id, r.node_id): r.metres for r in nodes_near(table, table, radius).collect()}
    apart = {(i, j): metres(p, q) for i, p in nodes.items() for j, q in nodes.items() if i != j}
    want = {pair: d for pair, d in apart.items() if d <= radius + 1e-6}
    assert got.keys() == want.keys() and want and all(abs(got[k] - want[k]) < 1e-3 for k in want)


def plain_distances(t, key, value):
    """Every road point's distance by Dijkstra's search from all places over all links."""
    tagged = {r.way_id for r in t.way_tags.where("k = 'highway'").collect()}
    roads = {r.id for r in t.ways.where("visible").collect()} & tagged
    at = {r.id: (r.latitude, r.longitude) for r in t.nodes.collect()}
    shown = {r.id for r in t.nodes.where("visible").collect()}
    rows, links = defaultdict(dict), defaultdict(set)
    for r in t.way_nodes.collect():
        if r.way_id in roads and r.node_id in at:
            rows[r.way_id][r.sequence_id] = r.node_id
    for row in rows.values():
        line = [n for _, n in sorted(row.items())]
        for a, b in zip(line, line[1:]):
            links[a].add(b)
            links[b].add(a)
    points = {n for row in rows.values() for n in row.values()}
    places = {r.node_id for r in t.node_tags.collect() if (r.k, r.v) == (key, value)} & points & shown
    best, todo = {}, [(0.0, n) for n in places]
    heapq.heapify(todo)
    while todo:
        d, n = heapq.heappop(todo)
        if n not in best:
            best[n] = d
            for m in links[n] - best.keys():
                heapq.heappush(todo, (d + metres(at[n], at[m]), m))
    return {n: best.get(n) for n in points}, places


def test_distances_along_roads(spark, sf0001, data_dir):
    for folder in (sf0001, os.path.join(data_dir, "odd")):
        t = scan_tables(spark, folder)
        want, places = plain_distances(t, "amenity", "parking")
        rows = nearest_by_road(t).collect()
        got = {r.node_id: r.metres for r in rows}
        assert len(rows) == len(want) and got.keys() == want.keys() and places
        for node, far in want.items():
            assert (got[node] is None) == (far is None) and (far is None or abs(got[node] - far) < 1e-3)
        assert {r.place for r in rows} - {None} == places
        assert all((r.place is None) == (r.metres is None) for r in rows)


def test_road_distance_on_a_made_up_network(spark, edge):
    """Way 100 runs 3, 1, 4, 3 (999 has no row) and way 104 runs 3, 9; node 1 is the only cafe and way 102 can't reach it."""
    tags = spark.createDataFrame([(w, "highway", "path") for w in (100, 101, 102, 104)], "way_id BIGINT, k STRING, v STRING")
    t = edge.replace(current_way_tags=tags)
    rows = {r.node_id: (r.metres, r.place) for r in nearest_by_road(t, "amenity", "cafe").collect()}
    at = {r.id: (r.latitude, r.longitude) for r in t.nodes.collect()}
    three = metres(at[1], at[3])
    assert rows.keys() == {1, 3, 4, 7, 8, 9} and rows[1] == (0.0, 1) and rows[7] == rows[8] == (None, None)
    assert abs(rows[3][0] - three) < 1e-3 and abs(rows[4][0] - metres(at[1], at[4])) < 1e-3
    assert abs(rows[9][0] - three - metres(at[3], at[9])) < 1e-3
    assert {r.metres for r in nearest_by_road(t, "amenity", "none").collect()} == {None}
