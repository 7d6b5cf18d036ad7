"""Stored tables: versions that replace each other, lookups by bucket, tile ranges and estimated sizes."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from mapextract import jobs
from mapextract.functions.geo import SAMPLE_BOX, in_box
from mapextract.operators.tile_ranges import in_tile_ranges
from mapextract.schema import API_CALLS_DDL
from mapextract.sources.tables import scan_tables

from conftest import TS


def _scans(df):
    """How many rows each scan of the plan gave, after running it without adaptive planning."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    return [leaf.metrics().apply("numOutputRows").value() for leaf in [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]]


def plain_runs(box):
    """The tile numbers of every grid place in a small box, one by one."""
    w, e, s, n = sorted((box[0], box[2])) + sorted((box[1], box[3]))
    def places(low, high, edge):
        at = [i for i in range(math.ceil(low * 1e7) - 2, math.ceil(low * 1e7) + 3) if low <= i / 1e7 <= high]
        to = [i for i in range(math.floor(high * 1e7) - 2, math.floor(high * 1e7) + 3) if low <= i / 1e7 <= high]
        if not at or not to:
            return []
        return range(*[(max(-edge, min(edge, i)) + edge) * 65535 // (2 * edge) + more for i, more in ((min(at), 0), (max(to), 1))])
    tile = lambda x, y: sum((x >> b & 1) << 2 * b + 1 | (y >> b & 1) << 2 * b for b in range(16))
    tiles = sorted(tile(x, y) for x in places(w, e, 1800000000) for y in places(s, n, 900000000))
    runs = []
    for t in tiles:
        if runs and runs[-1][1] == t - 1:
            runs[-1][1] = t
        else:
            runs.append([t, t])
    return {tuple(r) for r in runs}


def test_tile_ranges_cover_boxes_exactly(spark, sf0001):
    boxes = [tuple(SAMPLE_BOX.ordered), (28.0, 54.0, 27.6, 53.7), (10.0, 50.0, 10.0, 50.0), (179.9, 89.9, 180.0, 90.0), (-180.0, -90.0, -179.8, -89.9),
             (1e-9, 1e-9, 2e-9, 2e-9), (-0.3, -0.2, 0.1, 0.2)]
    frame = spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(boxes)], "call_id LONG, minlon DOUBLE, minlat DOUBLE, maxlon DOUBLE, maxlat DOUBLE")
    rows = jobs.tile_ranges(frame, "call_id").collect()
    for i, box in enumerate(boxes):
        assert {(r.first_tile, r.last_tile) for r in rows if r.call_id == i} == plain_runs(box), box
    world = frame.limit(1).select("call_id", *[F.lit(v).alias(c) for c, v in zip(frame.columns[1:], (180.0, 90.0, -180.0, -90.0))])
    assert [tuple(r)[1:] for r in jobs.tile_ranges(world, "call_id").collect()] == [(0, 2**32 - 1)]

    nodes = scan_tables(spark, sf0001).nodes
    nodes = nodes.withColumn("tile", F.when(F.col("id") % 7 > 0, F.col("tile")))
    for box in [tuple(SAMPLE_BOX.ordered), (-180.0, -90.0, 180.0, 90.0), (179.0, -90.0, 180.0, 90.0), (-180.0, 80.0, 180.0, 90.0)]:
        inside = {r.id for r in nodes.where(in_box(box)).collect()}
        assert {r.id for r in nodes.where(in_tile_ranges(box) & in_box(box)).collect()} == inside
    near = nodes.where(in_tile_ranges(SAMPLE_BOX) & F.col("tile").isNotNull()).count()
    assert near < nodes.count() / 2


def test_estimated_sizes_are_close(spark, sf001, sf0001):
    exact = {r.call_id: r.objects for r in jobs.extract_sizes_per_call(spark, sf001).collect()}
    got = {r.call_id: r.est_objects for r in jobs.approx_extract_lines(spark, sf001).collect()}
    assert set(got) == set(exact) and max(exact.values()) > 2000
    close = [abs(got[c] - n) <= (0.1 * n if n >= 1000 else 100) for c, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def _most_rows(plan):
    """The most rows that any step of a plan gave."""
    rows = plan.metrics().get("numOutputRows")
    below = [_most_rows(plan.children().apply(i)) for i in range(plan.children().size())]
    return max([rows.get().value() if rows.isDefined() else 0, *below])


def test_batch_writes_each_document_under_its_call(spark, edge, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name, df in edge.items():
        df.write.parquet(f"{tables}/{name}.parquet")
    box, end = (10.0, 50.0, 11.0, 51.0), (TS, TS, "made up", 200, 5)
    calls = [(1, "map", None, *box, *end), (2, "map", None, 10.0, 95.0, 11.0, 51.0, *end), (3, "map", None, *box[::-1], *end)]
    spark.createDataFrame(calls, API_CALLS_DDL).write.parquet(f"{tables}/api_calls.parquet")
    lines = jobs.map_extract_batch(spark, tables, out).orderBy("section", "id").collect()
    assert [r.call_id for r in spark.read.parquet(f"{out}/invalid").collect()] == [2]
    for call in (1, 3):
        folder = f"{out}/documents/call_id={call}"
        text = "".join(open(os.path.join(folder, n), encoding="utf-8").read() for n in sorted(os.listdir(folder)) if n.startswith("part-"))
        assert text == "".join(f"{r.line}\n" for r in lines if r.call_id == call)
