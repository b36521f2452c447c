"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of the library relies on or benefits from.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Documents (pages, snapshot files) reach Python workers in Arrow batches; keep batches of
    # whole documents small enough for a worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Checkpoints written by a job (history numbering) are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shelfprice", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local-mode session without the setting gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shelfprice-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh, unique folder under the shared folder for one job's written output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``; without a scheme, the cluster's default file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. Storage errors are raised, not taken for a missing path."""
    files, folder = file_system(spark, path)
    return files.exists(folder)


# Python workers get rows in batches of about this size, as documents differ too much for a number of rows.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers at most ``BATCH_BYTES`` and one row at a time in the jobs that start inside."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and read it back.

    Used where many plans reuse one intermediate: each then scans a narrow,
    columnar table (with its own column pruning and statistics) instead of
    recomputing the intermediate from the raw table, and the lineage is cut.
    The table is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, purpose)
    with small_batches(spark):
        df.write.mode("errorifexists").parquet(path)
    files, folder = file_system(spark, path)
    files.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
