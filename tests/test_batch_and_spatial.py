import math

from pyspark.sql import functions as F

from mapextract.functions.geo import BBox
from mapextract.operators.spatial import points_in_boxes
from mapextract.plans import batch as B
from mapextract.plans import extract as X
from mapextract.sources.tables import read_api_calls, scan_tables


def test_grid_join_equals_brute_force(spark):
    # Made-up points and boxes, including corners, edges, swapped and very large boxes.
    pts = [(i, lat, lon) for i, (lat, lon) in enumerate(
        [(0, 0), (10, 10), (-10, -10), (899999999, 1799999999), (-900000000, -1800000000), (1, -1),
         (538500000, 276000000), (538500001, 276000001), (100000000, 100000000)])]
    boxes = [(1, 0.0, 0.0, 0.0, 0.0), (2, -180.0, -90.0, 180.0, 90.0), (3, 1.0, 1.0, -1.0, -1.0),
             (4, 27.6, 53.85, 27.6000001, 53.8500001), (5, 10.0, 10.0, 10.0, 10.0), (6, -5.0, -5.0, 5.0, 5.0)]
    p = spark.createDataFrame(pts, "id BIGINT, latitude INT, longitude INT")
    b = spark.createDataFrame(boxes, "box_id BIGINT, minlon DOUBLE, minlat DOUBLE, maxlon DOUBLE, maxlat DOUBLE")
    got = sorted((r.box_id, r.id) for r in points_in_boxes(p, b, "box_id").collect())
    want = []
    for bid, a, c, d, e in boxes:
        for i, lat, lon in pts:
            x, y = lon / 1e7, lat / 1e7
            if min(a, d) <= x <= max(a, d) and min(c, e) <= y <= max(c, e):
                want.append((bid, i))
    assert got == sorted(want)


def test_batch_equals_single_requests(spark, sf0001):
    t = scan_tables(spark, sf0001)
    calls = read_api_calls(spark, sf0001)
    out = B.map_extract_batch(t, calls)
    picked = (
        calls.where("call_type = 'map' AND minlon IS NOT NULL AND NOT isnan(minlon) AND NOT isnan(minlat) "
                    "AND NOT isnan(maxlon) AND NOT isnan(maxlat) AND minlat BETWEEN -90 AND 90 "
                    "AND maxlat BETWEEN -90 AND 90 AND minlon BETWEEN -180 AND 180 AND maxlon BETWEEN -180 AND 180")
        .dropDuplicates(["call_id"]).orderBy("call_id").limit(3).collect()
    )
    for r in picked:
        single = sorted(map(tuple, X.map_extract(t, BBox(r.minlon, r.minlat, r.maxlon, r.maxlat)).collect()))
        got = sorted(tuple(x)[1:] for x in out.where(F.col("call_id") == r.call_id).collect())
        assert got == single


def test_invalid_calls_get_no_rows(spark, sf0001):
    calls = read_api_calls(spark, sf0001)
    t = scan_tables(spark, sf0001)
    bad = {
        r.call_id
        for r in calls.where("call_type = 'map'").collect()
        if any(v is None or math.isnan(v) for v in (r.minlon, r.minlat, r.maxlon, r.maxlat))
        or not (-90 <= r.minlat <= 90 and -90 <= r.maxlat <= 90 and -180 <= r.minlon <= 180 and -180 <= r.maxlon <= 180)
    }
    got = {r.call_id for r in B.extract_sizes_per_call(t, calls).collect()}
    assert not (bad & got)


def test_tile_counts_match_single_extract(spark, sf0001):
    t = scan_tables(spark, sf0001)
    tiles = B.tile_extracts(t).orderBy(F.desc("nodes")).limit(2).collect()
    for r in tiles:
        box = (r.cx * 0.05 - 180.0, r.cy * 0.05 - 90.0, (r.cx + 1) * 0.05 - 180.0, (r.cy + 1) * 0.05 - 90.0)
        doc = X.map_extract(t, box)
        counts = {s: doc.where(F.col("section") == s).count() for s in (2, 3, 4)}
        assert (counts[2], counts[3], counts[4]) == (r.nodes, r.ways, r.relations)
