"""Statistics of the call log, of cells and of changesets against counts in plain Python."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from mapextract import jobs
from mapextract.plans.render import entity_lines
from mapextract.sources.sinks import read_lines_in_order
from mapextract.sources.tables import read_api_calls, scan_tables


def within_rank(values, value, q):
    """Whether a value's rank lies within 1% of the wanted one."""
    low, high = sum(v < value for v in values), sum(v <= value for v in values)
    return value in values and low - 1 <= (q + 0.01) * len(values) and high + 1 >= (q - 0.01) * len(values)


def cells_of(t):
    cells = defaultdict(list)
    for r in t.nodes.where("visible").collect():
        cells[math.floor((r.longitude / 1e7 + 180) / 0.05), math.floor((r.latitude / 1e7 + 90) / 0.05)].append(r.changeset_id)
    return cells


def test_latency_quantiles(spark, sf0001):
    times = defaultdict(list)
    for r in read_api_calls(spark, sf0001).where("status = 200").dropDuplicates(["call_id"]).collect():
        times[r.call_type, r.client].append(r.duration_ms)
    rows = jobs.approx_latency_quantiles(spark, sf0001).collect()
    assert {(r.call_type, r.client): r.n for r in rows} == {k: len(v) for k, v in times.items()}
    for r in rows:
        values = times[r.call_type, r.client]
        assert all(within_rank(values, v, q) for v, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)))


def test_cell_statistics(spark, sf0001):
    t = scan_tables(spark, sf0001)
    public = {r.id for r in t.users.where("data_public").collect()}
    author = {r.id: r.user_id for r in t.changesets.collect() if r.user_id in public}
    cells = cells_of(t)
    users = {cell: len({author[c] for c in held if c in author}) for cell, held in cells.items()}
    got = {(r.cx, r.cy): r.est_users for r in jobs.approx_contributors_per_cell(spark, sf0001).collect()}
    assert got.keys() == users.keys()
    assert sum(abs(got[c] - n) <= 0.05 * n for c, n in users.items()) >= 0.95 * len(users)
    sizes = [len(held) for held in cells.values()]
    density = {r.q: r.value for r in jobs.approx_cell_density_quantiles(spark, sf0001).collect()}
    assert density.keys() == {0.5, 0.9, 0.99, 0.999, 1.0} and density[1.0] == max(sizes)
    assert all(within_rank(sizes, value, q) for q, value in density.items())


def test_changeset_extents(spark, sf0001):
    held = defaultdict(list)
    for r in scan_tables(spark, sf0001).nodes.collect():
        held[r.changeset_id].append((r.latitude, r.longitude))
    want = {}
    for r in spark.read.parquet(f"{sf0001}/changesets.parquet").collect():
        if r.id in held:
            lats, lons = zip(*held[r.id])
            out = None if r.min_lat is None else sum(
                not (r.min_lat <= a <= r.max_lat and r.min_lon <= b <= r.max_lon) for a, b in held[r.id]
            )
            want[r.id] = min(lats), max(lats), min(lons), max(lons), out
    assert {r[0]: tuple(r)[1:] for r in jobs.changeset_extent_check(spark, sf0001).collect()} == want


def test_entities_are_counted_once_for_each_call(spark, sf0001):
    documents = jobs.map_extract_batch(spark, sf0001).where(F.col("section").between(2, 4))
    kinds = {2: "node", 3: "way", 4: "relation"}
    want = {(kinds[r.section], r.id): r["count"] for r in documents.groupBy("section", "id").count().collect()}
    assert {(r.kind, r.id): r.calls for r in jobs.entity_call_counts(spark, sf0001).collect()} == want


def test_planet_export_writes_what_it_returns(spark, sf0001, tmp_path):
    document = jobs.planet_xml_export(spark, sf0001, str(tmp_path / "planet")).collect()
    lines = [r.line for r in sorted(document, key=lambda r: (r.section, r.id))]
    text = [r.line for r in read_lines_in_order(spark, str(tmp_path / "planet")).orderBy("n").collect()]
    assert "\n".join(lines) == "\n".join(text)


def test_planet_export_stores_its_text_once(spark, edge, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "planet")
    for name, df in edge.items():
        df.write.parquet(f"{tables}/{name}.parquet")
    document = jobs.planet_xml_export(spark, tables, out)
    assert document.inputFiles() and all(out in f for f in document.inputFiles())
    sections = {"node": 2, "way": 3, "relation": 4}
    want = {(sections[r.kind], r.id, r.line) for r in entity_lines(edge).collect()}
    got = [tuple(r) for r in document.collect()]
    assert len(got) == len(want) + 2 and want < set(got)
    text = [r.line for r in read_lines_in_order(spark, out).orderBy("n").collect()]
    assert text == [line for _, _, line in sorted(got)]
