"""Streamed calls delivered late, twice and across restarts; road pieces. All calls are made up."""

import datetime as dt

from pyspark.sql import functions as F

from mapextract.functions.geo import valid_box
from mapextract.operators.quality import tag_value_variants
from mapextract.operators.roads import road_islands
from mapextract.plans.batch import map_extract_batch
from mapextract.schema import API_CALLS_DDL
from mapextract.sources.tables import scan_tables
from mapextract.streaming import calls as streams


def call(i, hour, box=(10.4, 50.4, 10.6, 50.6), kind="map"):
    at = dt.datetime(2026, 7, 1) + dt.timedelta(hours=hour)
    return (i, kind, None, *box, at, at, "made up", 200 if i % 2 else 500, 10)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, API_CALLS_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_late_and_repeated_calls_are_answered_once(spark, edge, tmp_path):
    tables, log = str(tmp_path / "tables"), str(tmp_path / "log")
    for name, df in edge.items():
        df.write.parquet(f"{tables}/{name}.parquet")
    first, late = [call(1, 100), call(2, 101)], [call(2, 101), call(3, 1), call(1, 100), call(3, 1)]
    jobs = {
        "calls": streams.dedupe_calls_stream, "rates": streams.call_rate_windows, "cells": streams.hot_cells_stream,
        "documents": lambda s, *a: streams.map_extract_stream(s, tables, *a),
    }
    for rows in (first, late):
        deliver(spark, log, rows)
        out = {n: job(spark, log, str(tmp_path / n), str(tmp_path / f"{n}-progress")) for n, job in jobs.items()}
    distinct = spark.createDataFrame([call(1, 100), call(2, 101), call(3, 1)], API_CALLS_DDL)
    assert sorted(out["calls"].collect()) == sorted(distinct.collect())
    assert out["rates"].agg(F.sum("calls"), F.sum("errors"), F.count("*")).first()[:] == (3, 1, 3)
    assert sorted(r.calls for r in out["cells"].collect()) == [1, 2]
    want = map_extract_batch(scan_tables(spark, tables), distinct).select(out["documents"].columns)
    assert sorted(out["documents"].collect()) == sorted(want.collect())


def batches_of_small_files(spark, tmp_path, job):
    """What ``job`` returns for four small files of calls, and the batches it took."""
    log, out = str(tmp_path / "log"), tmp_path / "out"
    for i in range(4):
        deliver(spark, log, [call(i, i), call(9, 1)])
    found = job(spark, log, str(out), str(tmp_path / "progress"))
    return found, [p.name for p in out.glob("batch_id=*")]


def test_call_rates_take_small_files_in_one_batch(spark, tmp_path):
    rates, batches = batches_of_small_files(spark, tmp_path, streams.call_rate_windows)
    assert rates.agg(F.sum("calls")).first()[0] == 5 and batches == ["batch_id=0"]


def test_hot_cells_take_small_files_in_one_batch(spark, tmp_path):
    cells, batches = batches_of_small_files(spark, tmp_path, streams.hot_cells_stream)
    assert [r.calls for r in cells.collect()] == [5] and batches == ["batch_id=0"]


def test_hot_cells_remember_only_map_calls(spark, tmp_path):
    log = str(tmp_path / "log")
    deliver(spark, log, [call(1, 1), call(2, 1, kind="node"), call(3, 1, box=(10.4, None, 10.6, 50.6)), call(1, 1)])
    cells = streams.hot_cells_stream(spark, log, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [r.calls for r in cells.collect()] == [1]
    assert [r.call_id for r in spark.read.parquet(str(tmp_path / "progress" / "distinct-calls")).collect()] == [1]


def test_distinct_calls_take_small_files_in_one_batch(spark, tmp_path):
    calls, batches = batches_of_small_files(spark, tmp_path, streams.dedupe_calls_stream)
    assert sorted(r.call_id for r in calls.collect()) == [0, 1, 2, 3, 9] and batches == ["batch_id=0"]


def test_roads_that_share_a_node_are_one_island(spark, edge):
    tags = spark.createDataFrame([(w, "highway", "path") for w in (100, 101, 102, 103, 104)] + [(106, "Highway", "x")],
                                 "way_id BIGINT, k STRING, v STRING")
    rows = road_islands(edge.replace(current_way_tags=tags)).collect()
    assert sorted(tuple(r) for r in rows) == [(100, 100, 3), (102, 102, 1), (103, 100, 3), (104, 100, 3)]


def test_infinite_boxes_are_not_valid(spark):
    box = [F.lit(float("inf")), F.lit(1.0), F.lit(2.0), F.lit(3.0)]
    assert spark.range(1).select(valid_box(*box, check_lon=False)).first()[0] is False


def test_values_are_compared_by_simple_case(spark, edge):
    tags = spark.createDataFrame([(1, "k", "ΟΔΟΣ"), (2, "k", "οδοσ"), (3, "k", "İx"), (4, "k", "ix ")], "way_id BIGINT, k STRING, v STRING")
    rows = tag_value_variants(edge.replace(current_way_tags=tags)).where("k = 'k'").collect()
    assert {r.normal for r in rows} == {"οδοσ", "ix"}
