"""Access to the tracker's stored tables by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("shelf_rows", "snapshot_files", "responses", "category_lookups", "category_trees", "run_log")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read lazily from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows of whole documents over more tasks before they are parsed, where the session asks for it.

    A table is parsed split by split as stored. Set ``spark.shelfprice.document.partitions``
    for tables that hold many documents in few splits; the rows, documents included,
    are then shuffled into that many partitions first. It is unset by default.
    """
    partitions = df.sparkSession.conf.get("spark.shelfprice.document.partitions", "")
    return df.repartition(int(partitions)) if partitions else df
