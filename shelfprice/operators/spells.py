"""When each store had a product on the shelf, and for how long it was missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.dates import local_date
from shelfprice.functions.text import WHITESPACE_CLASS, name_key


def shelf_spells(shelf_rows: DataFrame) -> DataFrame:
    """One row per unbroken run of a store's snapshot dates that all have a row of the product.

    Days without a snapshot of the store break no spell. ``n_missed`` counts the store's dates
    up to the product's next spell (null: none follows) and ``on_shelf`` tells whether the
    spell reaches the store's last date. Repeated rows are merged before any window, so a
    window holds at most one row a day.
    """
    rows = shelf_rows.select("tienda", local_date("fecha_extraccion").alias("day"), name_key("nombre").alias("name_key"))
    seen = rows.where("tienda is not null and day is not null").distinct()
    store = Window.partitionBy("tienda")
    dates = seen.select("tienda", "day").distinct().select(
        "tienda", "day", F.row_number().over(store.orderBy("day")).alias("no"), F.count(F.lit(1)).over(store).alias("last_no")
    )
    product = Window.partitionBy("tienda", "name_key")
    # Within a spell the date's number and the row's place grow together.
    placed = seen.join(dates, ["tienda", "day"]).withColumn("_spell", F.col("no") - F.row_number().over(product.orderBy("day")))
    spells = placed.groupBy("tienda", "name_key", "_spell").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("n_dates"),
        F.min("no").alias("_from"), F.max("no").alias("_to"), F.max("last_no").alias("_last"),
    )
    missed = F.lead("_from").over(product.orderBy("_from")) - F.col("_to") - 1
    return spells.select(
        "tienda", "name_key", "first_date", "last_date", "n_dates", missed.cast("long").alias("n_missed"), (F.col("_to") == F.col("_last")).alias("on_shelf")
    )


# The same result stated in SQL (DuckDB dialect) over the stored table; the tests compare the two.
SHELF_SPELLS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT tienda, CAST(fecha_extraccion - INTERVAL 3 HOUR AS DATE) AS d,
         regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS name_key
  FROM shelf_rows WHERE tienda IS NOT NULL AND fecha_extraccion IS NOT NULL),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY tienda ORDER BY d) AS no, max(d) OVER (PARTITION BY tienda) AS final FROM seen),
moves AS (SELECT *, lag(no) OVER (PARTITION BY tienda, name_key ORDER BY no) IS DISTINCT FROM no - 1 AS starts FROM placed),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tienda, name_key ORDER BY no) AS spell FROM moves)
SELECT tienda, name_key, min(d) AS first_date, max(d) AS last_date, count(*) AS n_dates,
       lead(min(no)) OVER (PARTITION BY tienda, name_key ORDER BY spell) - max(no) - 1 AS n_missed, max(d) = max(final) AS on_shelf
FROM numbered GROUP BY tienda, name_key, spell
"""
