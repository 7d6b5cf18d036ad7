from pyspark.sql import functions as F

from mapextract.functions.geo import BBox
from mapextract.operators.entities import lookup
from mapextract.plans import extract as X

from conftest import EDGE_BOX


def ids(doc, section):
    return sorted(r.id for r in doc.where(F.col("section") == section).select("id").collect())


def test_modular_ids(edge):
    doc = X.map_extract(edge, EDGE_BOX)
    assert ids(doc, 2) == [1, 2, 3, 4, 6, 10]
    assert ids(doc, 3) == [100, 101]
    assert ids(doc, 4) == [200, 201, 202, 204, 205, 207]


def test_monolithic_ids(edge):
    doc = X.map_extract(edge, EDGE_BOX, "monolithic")
    assert ids(doc, 2) == [1, 2, 3, 4, 8]
    assert ids(doc, 3) == [100, 102]
    assert ids(doc, 4) == [200, 201, 202, 207, 208]


EXPECTED_LINES = {
    (1, 0): '<bounds minlat="50" minlon="10" maxlat="51" maxlon="11"/>',
    (2, 1): '<node id="1" visible="true" version="1" changeset="10" timestamp="2016-12-13T10:20:30Z" user="alice" '
    'uid="1" lat="50.5000000" lon="10.5000000"><tag k="amenity" v="cafe"/><tag k="name" v="a&lt;b"/></node>',
    (2, 2): '<node id="2" visible="true" version="1" changeset="11" timestamp="2016-12-13T10:20:30Z" '
    'lat="50.0000000" lon="10.0000000"/>',
    (2, 3): '<node id="3" visible="true" version="1" changeset="12" timestamp="2016-12-13T10:20:30Z" '
    'user="A&amp;B &quot;x&quot;" uid="3" lat="51.0000001" lon="10.5000000"/>',
    (3, 100): '<way id="100" visible="true" version="1" changeset="10" timestamp="2016-12-13T10:20:30Z" user="alice" '
    'uid="1"><tag k="highway" v="path"/><nd ref="3"/><nd ref="1"/><nd ref="4"/><nd ref="999"/><nd ref="3"/></way>',
    (4, 200): '<relation id="200" visible="true" version="1" changeset="10" timestamp="2016-12-13T10:20:30Z" '
    'user="alice" uid="1"><tag k="type" v="multipolygon"/><member type="way" ref="100" role="outer"/>'
    '<member type="node" ref="9" role=""/><member type="way" ref="104" role="inner"/></relation>',
}


def test_expected_lines(edge):
    doc = {(r.section, r.id): r.line for r in X.map_extract(edge, EDGE_BOX).collect()}
    for key, line in EXPECTED_LINES.items():
        assert doc[key] == line
    assert doc[(0, 0)].startswith('<?xml version="1.0" encoding="UTF-8"?><osm version="0.6" ')
    assert doc[(5, 0)] == "</osm>"


def test_tiny_coordinates(edge):
    doc = {(r.section, r.id): r.line for r in X.map_extract(edge, EDGE_BOX, "monolithic").collect()}
    assert 'lat="0.0000001" lon="-0.0000001"' in doc[(2, 8)]


def test_swapped_box_same_entities(edge):
    a = X.map_extract(edge, EDGE_BOX).where("section >= 2").collect()
    b = X.map_extract(edge, (11.0, 51.0, 10.0, 50.0)).where("section >= 2").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    bounds = X.map_extract(edge, (11.0, 51.0, 10.0, 50.0)).where("section = 1").first().line
    assert bounds == '<bounds minlat="51" minlon="11" maxlat="50" maxlon="10"/>'


def test_zero_area_and_empty_box(edge):
    sets = X.extract_sets(edge, (10.0, 50.0, 10.0, 50.0))
    assert [r.id for r in sets.direct.collect()] == [2]
    empty = X.map_extract(edge, (-5.0, -5.0, -4.0, -4.0)).collect()
    assert sorted(r.section for r in empty) == [0, 1, 5]


def test_nan_box_selects_nothing(edge):
    assert X.extract_sets(edge, BBox(float("nan"), 50.0, 11.0, 51.0)).direct.count() == 0


def test_lookups(edge, spark):
    def one(kind, i):
        return lookup(kind, edge, spark.createDataFrame([(i,)], "id BIGINT")).collect()

    assert one("node", 7) == []
    assert one("node", 999) == []
    assert one("way", 105) == []
    node5 = one("node", 5)
    assert len(node5) == 1 and node5[0].visible is False
    way106 = one("way", 106)
    assert way106[0].nodes is None and way106[0].tags is None
    rel200 = one("relation", 200)[0]
    assert [tuple(m) for m in rel200.members] == [("way", 100, "outer"), ("node", 9, ""), ("way", 104, "inner")]


def test_extract_stats_counts(edge):
    got = {(r.profile, r.step): r.n for r in X.extract_stats(edge, EDGE_BOX).collect()}
    assert got[("modular", "node_lines")] == 6
    assert got[("modular", "document_lines")] == 6 + 2 + 6 + 3
    assert got[("monolithic", "way_ids")] == 2
    assert got[("monolithic", "relation_lines")] == 5


def test_diff_profiles(edge):
    rows = {(r.section, r.id): r.change for r in X.diff_profiles(edge, EDGE_BOX).collect()}
    assert rows[(2, 6)] == "removed"
    assert rows[(2, 8)] == "added"
    assert rows[(3, 101)] == "removed"
    assert (2, 1) not in rows
