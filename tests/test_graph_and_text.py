from collections import deque

from pyspark.sql import functions as F

from mapextract.functions import text
from mapextract.operators import graph
from mapextract.sources.tables import tables_from_frames

from conftest import edge_frames


def test_ancestors_brute_force(spark):
    # Made-up hierarchy with a chain, a self-loop and a two-relation cycle.
    edges = [(1, 2), (2, 3), (3, 4), (5, 5), (6, 7), (7, 6), (8, 3)]
    df = spark.createDataFrame(edges, "parent BIGINT, child BIGINT")
    got = {(r.relation_id, r.ancestor_id): r.depth for r in graph.ancestors(df).collect()}
    parents = {}
    for p, c in edges:
        parents.setdefault(c, set()).add(p)
    want = {}
    for start in {c for _, c in edges}:
        seen, q = {}, deque([(start, 0)])
        while q:
            node, d = q.popleft()
            for p in parents.get(node, ()):
                if p not in seen:
                    seen[p] = d + 1
                    q.append((p, d + 1))
        for a, d in seen.items():
            want[(start, a)] = d
    assert got == want


def test_relation_depth(spark):
    frames = edge_frames(spark)
    t = tables_from_frames(frames)
    got = {r.id: (r.height, r.in_cycle) for r in graph.relation_depth(t).collect()}
    assert got[200] == (0, False)
    assert got[202] == (1, False)
    assert got[203] == (2, False)
    assert got[207] == (None, True)


def test_text_forms(spark):
    df = spark.createDataFrame(
        [(538500000, 'a&b<c>"d"\n\r\t\'', 1e-4), (-1, "", 27.0), (0, "x", float("nan"))],
        "v INT, s STRING, d DOUBLE",
    )
    rows = df.select(
        text.format_fixed7("v").alias("f"), text.escape_attribute("s").alias("e"), text.double_text("d").alias("t")
    ).collect()
    assert [r.f for r in rows] == ["53.8500000", "-0.0000001", "0.0000000"]
    assert rows[0].e == "a&amp;b&lt;c&gt;&quot;d&quot;&#10;&#13;&#9;'"
    assert [r.t for r in rows] == ["0.0001", "27", "NaN"]


def test_timestamp_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-28 02:30:59.999' AS ts")
        assert df.select(text.format_timestamp("ts").alias("x")).first().x == "2021-03-28T02:30:59Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
