"""Copying the ten map tables from a live relational database with parallel reads.

Each table is read with ``spark.read.jdbc`` split into ``partitions`` ranges of
its id column, so executors read disjoint slices concurrently. The id bounds
come from one small aggregate query pushed to the database. The result has the
fixed schemas of ``scan_tables``; write it with ``snapshot_tables`` so later
extracts read one consistent copy rather than ten separate live reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.plans.storage import ID_COLUMNS
from mapextract.schema import TABLE_DDL
from mapextract.sources.tables import MapTables


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_jdbc(spark: SparkSession, url: str, table: str, props: dict, partitions: int = 64) -> DataFrame:
    column = ID_COLUMNS[table]
    bounds = _bounds(spark, url, table, column, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url, table, column=column, lowerBound=lo, upperBound=hi + 1,
            numPartitions=max(1, min(partitions, hi - lo + 1)), properties=props,
        )
    types = dict(c.strip().split(" ", 1) for c in TABLE_DDL[table].split(","))
    return df.select(
        [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    )


def scan_jdbc(spark: SparkSession, url: str, props: dict | None = None, partitions: int = 64) -> MapTables:
    """The ten tables from the database at ``url`` (JDBC properties in ``props``)."""
    props = dict(props or {})
    return MapTables(**{name: read_table_jdbc(spark, url, name, props, partitions) for name in TABLE_DDL})
