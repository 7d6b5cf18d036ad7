"""Each query with reference SQL is compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from mapextract import jobs
from mapextract.oracle import ORACLE_SQL

TABLES = [
    "current_nodes", "current_node_tags", "current_ways", "current_way_tags", "current_way_nodes",
    "current_relations", "current_relation_tags", "current_relation_members", "changesets", "users", "api_calls",
]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((normal(tuple(r)) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got = sorted((normal(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == expected
