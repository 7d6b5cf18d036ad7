import tempfile

import pytest
from pyspark.sql import functions as F

from mapextract import jobs
from mapextract.plans.extract import map_extract
from mapextract.plans.stored_map import extract_from_stored_map, store_map, tables_for_box
from mapextract.schema import MAP_FILES_DDL
from mapextract.sources.tables import scan_tables

from conftest import EDGE_BOX, TS


#: Made up for the test: content of a map file, and whether it is well-formed.
FILES = [
    ('<osm><node id="1" lat="1.5" lon="2" version="1" changeset="5" visible="true" uid="7" user="b"/></osm>', True),
    ('<!-- one\ntwo -->\r\n<osm><node id="1" lat="3" lon="2" version="2" changeset="5" visible="true" uid="7" user="a"/>'
     '<node id="x" lat="3" lon="2" version="2"/><way id="4" version="1" changeset="6" visible="true"><nd ref="1"/>'
     '<tag k="a" v="&lt;"/></way></osm>\n', True),
    ("<osm></osm> text", False),
    ("<osm></osm><osm></osm>", False),
    ('<osm><node id="9" lat="1" lon="1" version="1" changeset="5"/><node', False),
    ("<html></html>", False),
    ("", False),
]


def test_import_takes_exactly_the_well_formed_files(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    rows = [(i, f"{i}.osm", text, TS) for i, (text, _) in enumerate(FILES)]
    spark.createDataFrame(rows, MAP_FILES_DDL).write.parquet(f"{folder}/map_files.parquet")
    bad = {r.file_id for r in jobs.quarantine_map_files(spark, folder).collect()}
    assert bad == {i for i, (_, good) in enumerate(FILES) if not good}
    lines = {(r.kind, r.id): r.line for r in jobs.import_map_database(spark, folder, folder + "/new").collect()}
    assert set(lines) == {("node", 1), ("way", 4)}
    assert 'lat="3.0000000"' in lines["node", 1] and 'user="a"' in lines["node", 1]
    assert "user=" not in lines["way", 4] and '<nd ref="1"/>' in lines["way", 4]
    assert scan_tables(spark, folder + "/new").way_tags.first().v == "<"


@pytest.fixture(scope="module")
def stored(spark, edge):
    folder = tempfile.mkdtemp(prefix="stored-") + "/map"
    store_map(edge, folder)
    return folder


@pytest.mark.parametrize(
    "box",
    [EDGE_BOX, (11.0, 51.0, 10.0, 50.0), (10.0, 50.0, 10.0, 50.0), (-180.0, -90.0, 180.0, 90.0), (100.0, 0.0, 101.0, 1.0),
     (float("nan"), 0.0, 1.0, 1.0)],
)
def test_stored_map_gives_the_same_lines(spark, edge, stored, box):
    want = {(r.id, r.line) for r in map_extract(edge, box).where(F.col("section").between(2, 4)).collect()}
    assert {(r.id, r.line) for r in extract_from_stored_map(spark, stored, box).collect()} == want


def test_stored_map_leaves_far_nodes_unread(spark, stored):
    box = (10.0, 50.0, 10.1, 50.1)
    # Node 2 is the only one inside; its way leads to node 6.
    assert {r.id for r in tables_for_box(spark, stored, box).nodes.collect()} == {2, 6}
