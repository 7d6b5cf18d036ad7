"""Shared storage locations for written tables and checkpoints.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``, never in a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    Only a local-mode session (one machine, so any folder is shared) without a
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        root = tempfile.mkdtemp(prefix="mapextract-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` write into the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job's written output under the shared folder."""
    return f"{checkpoint_root(spark)}/mapextract/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    The copy has a short lineage (a lost executor re-reads it rather than
    recomputing the plan) and carries its real size, which lets the planner
    broadcast it when it is small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Delete the shuffle files of each query that ends inside, as its result is stored and no longer needs them."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def store_and_reread(df):
    """Write ``df`` as a table under the shared folder and read it back.

    Like ``cut_lineage`` this computes the plan once and shortens lineage, and
    the re-read table carries its real size on disk, so the planner broadcasts
    it exactly when it is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ids")
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
