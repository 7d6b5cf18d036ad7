import os
import re
import shutil
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mapextract.plans import extract as X
from mapextract.plans import one_box
from mapextract.plans.one_box import box_seed
from mapextract.plans.roundtrip import xml_roundtrip
from mapextract.sources.sinks import read_lines_in_order, write_document
from mapextract.streaming.calls import dedupe_calls_stream

from conftest import EDGE_BOX


def test_written_document_parses_in_order(spark, edge):
    out = tempfile.mkdtemp(prefix="doc-")
    doc = X.map_extract(edge, EDGE_BOX)
    write_document(doc, out + "/a")
    lines = [r.line for r in read_lines_in_order(spark, out + "/a").orderBy("n").collect()]
    expected = [r.line for r in doc.orderBy("section", "id").collect()]
    assert lines == expected
    root = ET.fromstring("\n".join(lines))
    assert root.tag == "osm" and [e.tag for e in root][:2] == ["bounds", "node"]
    fewer = doc.where("section <> 2")
    with pytest.raises(AnalysisException, match="already exists"):
        write_document(fewer, out + "/a")
    assert read_lines_in_order(spark, out + "/a").count() == len(expected)
    write_document(fewer, out + "/b")
    assert read_lines_in_order(spark, out + "/b").count() == len(expected) - 6


def test_roundtrip_of_edge_fixture(edge):
    assert xml_roundtrip(edge).collect() == []


def test_box_filter_is_pushed_to_the_scan(spark, sf0001):
    from mapextract.sources.tables import scan_tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    t = scan_tables(spark, sf0001)
    plan = box_seed(t, X.SAMPLE_BOX)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(longitude" in pushed and "LessThanOrEqual(latitude" in pushed


def test_extract_plan_has_no_python(spark, sf0001):
    from mapextract.sources.tables import scan_tables

    t = scan_tables(spark, sf0001)
    plan = X.map_extract(t)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def _unfiltered_moves(plan, tables):
    """Source tables of which a plan shuffles or broadcasts rows before it joins them with a small set of rows."""
    found, path = set(), []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [(d, name) for d, name in path if d < depth] + [(depth, line.strip(" :+-*"))]
        names = [re.sub(r"^\(\d+\) ", "", name) for _, name in path]
        if "FileScan" in names[-1] and (table := next((t for t in tables if f"/{t}.parquet" in names[-1]), None)):
            joins = [i for i, name in enumerate(names) if name.startswith("BroadcastHashJoin")]
            moves = [i for i, name in enumerate(names) if "Exchange" in name.split(" ")[0]]
            if moves and (not joins or max(moves) > max(joins)):
                found.add(table)
    return found


@pytest.mark.parametrize("profile", ["modular", "monolithic"])
def test_one_box_moves_only_rows_of_its_document(spark, sf001, monkeypatch, profile):
    from mapextract.sources.tables import scan_tables

    # So small that no table may be broadcast whole, but the box's sets may.
    kept = {"spark.sql.autoBroadcastJoinThreshold": "30000", "spark.sql.maxMetadataStringLength": "5000"}
    before = {k: spark.conf.get(k) for k in kept}
    plans = []
    store = one_box.store_and_reread

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(one_box, "store_and_reread", recorded)
    try:
        for k, v in kept.items():
            spark.conf.set(k, v)
        t = scan_tables(spark, sf001)
        recorded(X.map_extract(t, (27.61, 53.85, 27.615, 53.86), profile))
        assert len(plans) > 8
        large = ["current_nodes", "current_ways", "current_way_nodes", "current_relation_members", "changesets", "users"]
        assert [_unfiltered_moves(plan, large) for plan in plans] == [set()] * len(plans)
        # The check itself finds a table that is moved whole.
        whole = t.nodes.join(t.changesets.withColumnRenamed("id", "changeset_id"), "changeset_id")
        assert _unfiltered_moves(whole._jdf.queryExecution().executedPlan().toString(), large) == {"current_nodes", "changesets"}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_dedupe_stream_survives_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    calls = spark.read.parquet(os.path.join(sf0001, "api_calls.parquet"))
    ids = [r.call_id for r in calls.select("call_id").distinct().orderBy("call_id").collect()]
    cut = ids[len(ids) // 2]
    calls.where(F.col("call_id") <= cut).coalesce(1).write.parquet(os.path.join(base, "a"))
    # Later deliveries repeat the boundary call, as a retry would.
    calls.where(F.col("call_id") >= cut).coalesce(1).write.parquet(os.path.join(base, "b"))
    for part in ("a", "b"):
        for f in os.listdir(os.path.join(base, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(base, part, f), os.path.join(src, f"{part}-{f}"))
        first = dedupe_calls_stream(spark, src, os.path.join(base, "out"), os.path.join(base, "ck"))
        if part == "a":
            assert first.count() == len([i for i in ids if i <= cut])
    assert first.count() == len(ids)
    assert first.select("call_id").distinct().count() == len(ids)
