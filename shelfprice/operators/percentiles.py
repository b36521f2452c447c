"""Price percentiles per category for any period, from small stored summaries.

A summary is a quantile sketch of one category's prices on one date. Sketches merge without
losing accuracy, so a period of any length is answered without the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.dates import utc_date
from shelfprice.session import path_exists

# Keeps ranks within 1 percent at about 10 kB a summary; twice the size halves the error.
SKETCH_SIZE = 400


def daily_summaries(shelf_rows: DataFrame) -> DataFrame:
    """One sketch per date and category of all prices above 0; undated rows and blank categories are left out."""
    rows = shelf_rows.where("precio > 0 and categoria != '' and fecha_extraccion is not null")
    sketch = F.kll_sketch_agg_double(F.col("precio").cast("double"), F.lit(SKETCH_SIZE))
    return rows.groupBy(utc_date("fecha_extraccion").alias("snapshot_date"), "categoria").agg(
        F.count(F.lit(1)).alias("n_prices"), sketch.alias("sketch")
    )


def add_summaries(spark: SparkSession, shelf_rows: DataFrame, path: str) -> DataFrame:
    """Summarise the dates that the summary table at ``path`` lacks, add them, and return the table."""
    if path_exists(spark, path):
        held = spark.read.parquet(path).select("snapshot_date").distinct()
        shelf_rows = shelf_rows.join(held, utc_date("fecha_extraccion") == F.col("snapshot_date"), "left_anti")
    daily_summaries(shelf_rows).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def price_percentiles(summaries: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Number of prices and their 10th, 50th and 90th percentile per category, both dates included (default: all)."""
    if first_date is not None:
        summaries = summaries.where(F.col("snapshot_date") >= F.lit(str(first_date)).cast("date"))
    if last_date is not None:
        summaries = summaries.where(F.col("snapshot_date") <= F.lit(str(last_date)).cast("date"))
    merged = summaries.groupBy("categoria").agg(F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("sketch").alias("sketch"))
    at = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.select("categoria", "n_prices", at(0.1).alias("p10"), at(0.5).alias("p50"), at(0.9).alias("p90"))
