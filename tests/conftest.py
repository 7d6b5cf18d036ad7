import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from mapextract.sources.tables import tables_from_frames


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mapextract-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mapextract-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


EDGE_BOX = (10.0, 50.0, 11.0, 51.0)
TS = dt.datetime(2016, 12, 13, 10, 20, 30, 900000)


def edge_frames(spark):
    """The hand-sized edge fixture: every rule of the extract on a few rows.

    All names and values are made up for the test.
    """
    users = [(1, "alice", True), (2, "hidden", False), (3, 'A&B "x"', True)]
    changesets = [(10, 1), (11, 2), (12, 3), (13, 99)]
    nodes = [
        (1, 505000000, 105000000, 10, True),
        (2, 500000000, 100000000, 11, True),
        (3, 510000001, 105000000, 12, True),
        (4, 506000000, 106000000, 10, False),
        (5, 507000000, 107000000, 10, False),
        (6, 600000000, 200000000, 13, True),
        (7, 508000000, 108000000, 14, True),
        (8, 1, -1, 10, True),
        (9, 700000000, 300000000, 10, True),
        (10, 710000000, 310000000, 10, True),
    ]
    ways = [(100, True), (101, False), (102, True), (103, True), (104, True), (106, True)]
    way_nodes = {100: [3, 1, 4, 999, 3], 101: [2, 6], 102: [7, 8], 103: [5, 9], 104: [3, 9], 105: [1, 10]}
    relations = [(200, True), (201, True), (202, True), (203, True), (204, False), (205, True), (206, True),
                 (207, True), (208, True)]
    members = {
        200: [("Way", 100, "outer"), ("Node", 9, ""), ("Way", 104, "inner")],
        201: [("Node", 3, "stop")],
        202: [("Relation", 200, "")],
        203: [("Relation", 202, "")],
        204: [("Node", 1, "")],
        205: [("Relation", 204, "")],
        206: [("Way", 1, "")],
        207: [("Node", 2, ""), ("Relation", 207, "")],
        208: [("Node", 7, "")],
    }
    frames = {
        "users": spark.createDataFrame(users, "id BIGINT, display_name STRING, data_public BOOLEAN"),
        "changesets": spark.createDataFrame(changesets, "id BIGINT, user_id BIGINT"),
        "current_nodes": spark.createDataFrame(
            [(i, la, lo, c, v, TS, 1) for i, la, lo, c, v in nodes],
            "id BIGINT, latitude INT, longitude INT, changeset_id BIGINT, visible BOOLEAN, "
            "timestamp TIMESTAMP_NTZ, version BIGINT",
        ),
        "current_node_tags": spark.createDataFrame(
            [(1, "name", "a<b"), (1, "amenity", "cafe")], "node_id BIGINT, k STRING, v STRING"
        ),
        "current_ways": spark.createDataFrame(
            [(i, 10, TS, v, 1) for i, v in ways],
            "id BIGINT, changeset_id BIGINT, timestamp TIMESTAMP_NTZ, visible BOOLEAN, version BIGINT",
        ),
        "current_way_tags": spark.createDataFrame([(100, "highway", "path")], "way_id BIGINT, k STRING, v STRING"),
        "current_way_nodes": spark.createDataFrame(
            [(w, n, s + 1) for w, ns in way_nodes.items() for s, n in enumerate(ns)],
            "way_id BIGINT, node_id BIGINT, sequence_id BIGINT",
        ),
        "current_relations": spark.createDataFrame(
            [(i, 10, TS, v, 1) for i, v in relations],
            "id BIGINT, changeset_id BIGINT, timestamp TIMESTAMP_NTZ, visible BOOLEAN, version BIGINT",
        ),
        "current_relation_tags": spark.createDataFrame(
            [(200, "type", "multipolygon")], "relation_id BIGINT, k STRING, v STRING"
        ),
        "current_relation_members": spark.createDataFrame(
            [(r, t, i, role, s + 1) for r, ms in members.items() for s, (t, i, role) in enumerate(ms)],
            "relation_id BIGINT, member_type STRING, member_id BIGINT, member_role STRING, sequence_id BIGINT",
        ),
    }
    return frames


@pytest.fixture(scope="session")
def edge(spark):
    return tables_from_frames(edge_frames(spark))
