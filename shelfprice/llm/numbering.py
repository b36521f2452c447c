"""Number the rows of each group from 0 without gaps, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 1024


def number_rows(df: DataFrame, group: str, key: str | Column, name: str, cells: int = CELLS, few_groups: bool = False) -> DataFrame:
    """Add ``name``: each row's number (long) within its ``group`` value.

    A hash of ``key`` deals each group over ``cells`` cells. Rows are numbered
    within their cell, and a cell starts where the group's earlier cells end, so
    the largest task holds one cell of a group, however large the group is. With
    ``few_groups`` the cells' starts are broadcast, one row for each group and cell.
    """
    df = df.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(F.col(group).alias("_group"), F.col("_cell").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    starts = F.broadcast(starts) if few_groups else starts
    within = Window.partitionBy(group, "_cell").orderBy(key)
    numbered = df.withColumn("_row", F.row_number().over(within))
    matched = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of"))
    return (
        numbered.join(starts, matched)
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_group", "_of", "_start", "_row", "_cell")
    )
