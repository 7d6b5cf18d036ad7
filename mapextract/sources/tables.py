"""Reading the ten map tables, the call log and raw map files with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from mapextract.schema import API_CALLS_DDL, MAP_FILES_DDL, REQUIRED_COLUMNS, TABLE_DDL


@dataclass(frozen=True)
class MapTables:
    """The ten normalised map tables, current state only."""

    current_nodes: DataFrame
    current_node_tags: DataFrame
    current_ways: DataFrame
    current_way_tags: DataFrame
    current_way_nodes: DataFrame
    current_relations: DataFrame
    current_relation_tags: DataFrame
    current_relation_members: DataFrame
    changesets: DataFrame
    users: DataFrame

    # Short aliases used throughout the operators.
    @property
    def nodes(self) -> DataFrame:
        return self.current_nodes

    @property
    def node_tags(self) -> DataFrame:
        return self.current_node_tags

    @property
    def ways(self) -> DataFrame:
        return self.current_ways

    @property
    def way_tags(self) -> DataFrame:
        return self.current_way_tags

    @property
    def way_nodes(self) -> DataFrame:
        return self.current_way_nodes

    @property
    def relations(self) -> DataFrame:
        return self.current_relations

    @property
    def relation_tags(self) -> DataFrame:
        return self.current_relation_tags

    @property
    def members(self) -> DataFrame:
        return self.current_relation_members

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables: DataFrame) -> "MapTables":
        current = dict(self.items())
        current.update(tables)
        return MapTables(**current)


class MissingColumnError(ValueError):
    """A table lacks a column the extract needs."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, ddl: str, required: list[str] | None = None) -> DataFrame:
    """Read one parquet table with a fixed schema, failing when a needed column is absent.

    The column check reads only the parquet footer. The data read uses the fixed
    schema so that no type is inferred.
    """
    location = table_path(path, name)
    if required:
        present = set(spark.read.parquet(location).columns)
        missing = [c for c in required if c not in present]
        if missing:
            raise MissingColumnError(f"{name} lacks column(s) {missing} at {location}")
    return spark.read.schema(ddl).parquet(location)


def scan_tables(spark: SparkSession, path: str, check_columns: bool = True) -> MapTables:
    """Read the ten map tables under ``path`` (each ``<name>.parquet``)."""
    return scan_some_tables(spark, path, check_columns)


def scan_some_tables(spark: SparkSession, path: str, check_columns: bool = True, **known: DataFrame) -> MapTables:
    """The ten map tables: those ``known``, and the others read from ``path``.

    The footer checks are independent driver-side reads and run in parallel.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        name, ddl = item
        return name, read_table(spark, path, name, ddl, REQUIRED_COLUMNS[name] if check_columns else None)

    with ThreadPoolExecutor(max_workers=len(TABLE_DDL)) as pool:
        tables = dict(pool.map(one, [item for item in TABLE_DDL.items() if item[0] not in known]))
    return MapTables(**tables, **known)


def read_api_calls(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "api_calls", API_CALLS_DDL)


def read_map_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "map_files", MAP_FILES_DDL)


def tables_from_frames(frames: dict[str, DataFrame]) -> MapTables:
    """Build ``MapTables`` from in-memory frames, projecting each to its fixed schema."""
    out = {}
    for name, ddl in TABLE_DDL.items():
        df = frames[name]
        cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]
        if missing:
            raise MissingColumnError(f"{name} lacks column(s) {missing}")
        from pyspark.sql import functions as F

        types = dict(c.strip().split(" ", 1) for c in ddl.split(","))
        out[name] = df.select(
            [(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in cols]
        )
    return MapTables(**out)
