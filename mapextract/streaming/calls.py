"""Structured Streaming jobs over the API call log and node rows.

Every job reads its source as a stream with a fixed schema, keeps its state
and progress in a checkpoint folder, and writes through a sink that is safe to
replay: ``foreachBatch`` writes each micro-batch to a folder named by its batch
id (a replayed batch overwrites its own output). Stopping and restarting on the same checkpoint therefore neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapextract.functions.geo import DEFAULT_CELL_SIZE
from mapextract.plans.storage import read_spatial_layout, write_spatial_layout
from mapextract.schema import API_CALLS_DDL, TABLE_DDL

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Bytes of input that a micro-batch takes at most (a larger file is a batch of its own). Every batch opens and commits all
#: state partitions, whatever its size, so batches follow the amount of data and not the number of files.
BATCH_SIZE = 2**30


def read_stream(spark: SparkSession, source: str, ddl: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    return spark.readStream.schema(ddl).option("maxBytesPerTrigger", batch_size).parquet(source)


def read_calls_stream(spark: SparkSession, source: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    return read_stream(spark, source, API_CALLS_DDL, batch_size)


def new_calls_stream(spark: SparkSession, source: str, wanted: Column | None = None) -> DataFrame:
    """Each call once, or each ``wanted`` one, however often and late it is delivered.

    The ids seen so far are kept in the stream's state, so no batch reads earlier calls again, and a
    replayed batch starts from the state before it. There is no watermark, as a call may be repeated at any time.
    Repeated calls are copies, so those that nobody wants are left out before they take up state.
    """
    calls = read_calls_stream(spark, source)
    return (calls if wanted is None else calls.where(wanted)).dropDuplicates(["call_id"])


@contextmanager
def state_on_disk(spark: SparkSession):
    """Keep the state of streams that start inside in RocksDB, whose size is bound by disks and not by memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def stored_batch(calls: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """A micro-batch's calls, written once and read back, so that using them again does not run the stream's state again."""
    path = f"{folder.rstrip('/')}/batch_id={batch_id}"
    calls.write.mode("overwrite").parquet(path)
    return calls.sparkSession.read.schema(API_CALLS_DDL).parquet(path)


def run_available(writer) -> None:
    """Process everything available now, then stop (restart-safe via the checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def answer_new_calls(spark: SparkSession, source: str, out: str, checkpoint: str,
                     answer: Callable[[DataFrame], DataFrame], wanted: Column | None = None) -> DataFrame:
    """Write ``answer(new calls)`` of every micro-batch to ``out/batch_id=<id>``; returns all of it."""

    def write(calls: DataFrame, batch_id: int) -> None:
        fresh = stored_batch(calls, batch_id, f"{checkpoint.rstrip('/')}/distinct-calls")
        answer(fresh).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    with state_on_disk(spark):
        new = new_calls_stream(spark, source, wanted)
        run_available(new.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return spark.read.parquet(out).drop("batch_id")


def dedupe_calls_stream(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Append each distinct call once to a parquet table; returns the table."""

    def write(calls: DataFrame, batch_id: int) -> None:
        stored_batch(calls, batch_id, out)

    with state_on_disk(spark):
        run_available(new_calls_stream(spark, source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return spark.read.parquet(out).drop("batch_id")


def call_rate_windows(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Calls, errors and total latency per 10-minute window of requested_at and call type.

    Each micro-batch adds the counts of its new calls, so rows count however late they come.
    """
    window = F.window("requested_at", "10 minutes")["start"].alias("window_start")
    added = answer_new_calls(
        spark, source, out, checkpoint,
        lambda calls: calls.groupBy(window, "call_type").agg(
            F.count("*").alias("calls"),
            F.count(F.when(F.col("status") >= 400, True)).alias("errors"),
            F.sum(F.col("duration_ms").cast("bigint")).alias("total_ms"),
        ),
    )
    return added.groupBy("window_start", "call_type").agg(
        *[F.sum(c).alias(c) for c in ("calls", "errors", "total_ms")]
    )


def hot_cells_stream(spark: SparkSession, source: str, out: str, checkpoint: str, cell_size: float = 0.05) -> DataFrame:
    """Distinct map calls per day and grid cell of the box centre, as calls stream in."""
    from mapextract.functions.geo import valid_box

    c = {k: F.col(k) for k in ("minlon", "minlat", "maxlon", "maxlat")}
    centre_lon, centre_lat = (c["minlon"] + c["maxlon"]) / 2, (c["minlat"] + c["maxlat"]) / 2
    added = answer_new_calls(
        spark, source, out, checkpoint,
        lambda calls: calls.groupBy(
            F.to_date("requested_at").alias("day"),
            F.floor((centre_lon + 180.0) / cell_size).cast("int").alias("cx"),
            F.floor((centre_lat + 90.0) / cell_size).cast("int").alias("cy"),
        ).agg(F.count("*").alias("calls")),
        wanted=(F.col("call_type") == "map") & valid_box(*c.values(), check_lon=False),
    )
    return added.groupBy("day", "cx", "cy").agg(F.sum("calls").alias("calls"))


def map_extract_stream(spark: SparkSession, tables_path: str, source: str, out: str, checkpoint: str,
                       profile: str = "modular") -> DataFrame:
    """Answer map calls as they are logged: each micro-batch of distinct new calls is
    extracted in one batch job against the static tables and appended under its batch id."""
    from mapextract.plans.batch import map_extract_batch
    from mapextract.sources.tables import scan_tables

    t = scan_tables(spark, tables_path)
    return answer_new_calls(spark, source, out, checkpoint, lambda calls: map_extract_batch(t, calls, profile))


def layout_stream(spark: SparkSession, source: str, out: str, checkpoint: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Append arriving node rows to the cell-partitioned layout, each micro-batch in a folder of its own.

    A batch is sorted by cell across tasks, as the whole layout is, so that few tasks write to the same folder.
    """

    def write(nodes: DataFrame, batch_id: int) -> None:
        write_spatial_layout(nodes, f"{out.rstrip('/')}/batch_id={batch_id}", cell_size, mode="overwrite")

    nodes = read_stream(spark, source, TABLE_DDL["current_nodes"])
    run_available(nodes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return read_spatial_layout(spark, out, cell_size=cell_size).select("id", "cx", "cy")
