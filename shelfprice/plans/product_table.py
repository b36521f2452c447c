"""Keep a stored product table up to date and clean.

The table is partitioned by store and local date, so a store-day is replaced or added as
a whole and all others stay as they are. Each job can be run again on its own result
without changing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.cleaning import screen_rows
from shelfprice.plans.refresh import table_rows
from shelfprice.session import materialize
from shelfprice.sources import product_table as ptable
from shelfprice.sources import snapshot_files as snap
from shelfprice.streaming import ingest

STORE_DAY = ["tienda", "snapshot_date"]
SNAPSHOT_FOLDERS = ("output", "legacy/output")


def refresh_product_table(spark: SparkSession, source_dir: str, table: str, state: ingest.IngestState, glob: str | None = None) -> DataFrame:
    """Bring the table at ``table`` up to date with all refresh runs whose responses lie in ``source_dir``.

    New responses pass the continuous ingest, whose state lies in ``state`` and which logs
    each run once; all pages of a run count. A store-day is replaced when the run that won it
    is not the one the table holds. Returns the table with ``snapshot_date`` and ``run_id``.
    """
    current = ingest.run_to_completion(spark, source_dir, state, glob, cap=None)
    held = ptable.read_product_table(spark, table, ["snapshot_date", "run_id"]).where("run_id is not null")
    held = materialize(held.select(*STORE_DAY, "run_id").distinct(), "refreshed-days")
    new = current.join(held, [*STORE_DAY, "run_id"], "left_anti")
    # All rows of a run carry the time of its first fetch, which gave the store-day its date.
    started = ingest.read_runs(spark, state).select("run_id", F.col("first_fetch").alias("fetched_at"))
    ptable.replace_store_days(table_rows(new.join(started, "run_id"), "run_id"), table, ["run_id"])
    return ptable.read_product_table(spark, table, ["snapshot_date", "run_id"])


def import_snapshot_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Add the store-days of a folder of daily snapshot files that the table at ``table`` lacks.

    Returns one row per file: ``path``, ``tienda``, ``snapshot_date``, ``n_rows`` added and
    ``status``, the first that applies: ``shadowed`` (an older copy of a file in the current
    folder), ``corrupt``, ``empty``, ``present`` (the table has the store-day) or ``imported``.
    """
    files = snap.files_in(spark, folder)
    found = snap.inspect_files(files).where(F.col("folder").isin(*SNAPSHOT_FOLDERS))
    current = found.where(F.col("folder") == snap.PREFERRED_FOLDER).select("tienda", "snapshot_date", F.lit(True).alias("_current"))
    held = ptable.read_product_table(spark, table, ["snapshot_date"]).select(*STORE_DAY).distinct().withColumn("_held", F.lit(True))
    status = (
        F.when((F.col("folder") != snap.PREFERRED_FOLDER) & F.col("_current"), "shadowed")
        .when(F.col("n_records").isNull(), "corrupt").when(F.col("n_records") == 0, "empty").when(F.col("_held"), "present").otherwise("imported")
    )
    # Settled before the table changes.
    found = found.join(current, STORE_DAY, "left").join(held, STORE_DAY, "left").select("path", *STORE_DAY, status.alias("status"))
    found = materialize(found, "snapshot-files")

    wanted = found.where("status = 'imported'").select("path", F.col("tienda").alias("_store"))
    rows = snap.snapshot_rows_for_table(files.join(wanted, "path", "left_semi")).join(wanted, "path")
    rows = materialize(rows.withColumn("tienda", F.col("_store")).drop("_store", "pos"), "imported-rows")
    ptable.append_products(rows.drop("path"), table)
    added = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    return found.join(added, "path", "left").select("path", *STORE_DAY, "status", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def clean_product_table(shelf_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the credible rows to ``productos`` and all others, with their reason, to ``quarantine`` below ``out_dir``.

    Returns every row's ``id`` and ``reason`` (null: kept).
    """
    judged = screen_rows(shelf_rows)
    judged.where("reason is null").drop("reason").write.mode("errorifexists").parquet(f"{out_dir}/productos")
    judged.where("reason is not null").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    spark = shelf_rows.sparkSession
    kept = spark.read.parquet(f"{out_dir}/productos").select("id", F.lit(None).cast("string").alias("reason"))
    return kept.union(spark.read.parquet(f"{out_dir}/quarantine").select("id", "reason"))
