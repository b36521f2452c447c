"""Screen the product table before price analysis.

Reruns insert a store-day twice, 0 stands for a price that was not found, and some prices
were keyed in a hundred times too high. Screening keeps one credible price per store, day
and product and gives every other row the reason why it is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.dates import local_date
from shelfprice.functions.id_sets import id_sets, in_sets
from shelfprice.functions.text import WHITESPACE_CLASS, name_key

OUTLIER_FACTOR = 10
PRODUCT_DAY = ["tienda", "local_date", "name_key"]


def _cents() -> Column:
    """The price in whole cents, so that ten times a median compares exactly."""
    return (F.col("precio") * 100).cast("long")


def _judged_prices(shelf_rows: DataFrame, factor: int) -> DataFrame:
    """The latest price of each store, day and product, and whether it is ``far`` from the product's median.

    Repeats are settled by a combinable maximum first. After that a product has at most one
    price a day in a store, so the window never sees more rows than there are days.
    """
    rows = shelf_rows.select("id", "tienda", local_date("fecha_extraccion").alias("local_date"), name_key("nombre").alias("name_key"), "precio")
    priced = rows.where(F.col("tienda").isNotNull() & F.col("local_date").isNotNull() & (_cents() > 0))
    latest = priced.groupBy(*PRODUCT_DAY).agg(F.max("id").alias("id"), F.max_by("precio", "id").alias("precio"))
    # The median needs no order, but what follows a product over time can use the same sorted rows.
    product = Window.partitionBy("tienda", "name_key").orderBy("local_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    median = F.percentile(_cents(), F.lit(0.5)).over(product)
    latest = latest.withColumn("median", median)
    far = (_cents() >= factor * F.col("median")) | (factor * _cents() <= F.col("median"))
    return latest.select("id", *PRODUCT_DAY, "precio", far.alias("far"))


def screen_rows(shelf_rows: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """All rows and columns plus ``reason`` (null: kept).

    The first that applies: ``unplaced`` (no store or time), ``no_price`` (null, 0 or less),
    ``repeat`` (the same store, day and product has a row with a greater id) and
    ``outlier`` (``factor`` times the product's median in that store or more, or that part of it or less).
    """
    judged = id_sets(_judged_prices(shelf_rows, factor), _latest=F.lit(True), _far=F.col("far"))
    unplaced = F.col("tienda").isNull() | F.col("fecha_extraccion").isNull()
    priced = F.coalesce(_cents() > 0, F.lit(False))
    reason = F.when(unplaced, "unplaced").when(~priced, "no_price").when(~F.col("_latest"), "repeat").when(F.col("_far"), "outlier")
    return in_sets(shelf_rows, judged).withColumn("reason", reason).drop("_latest", "_far")


def kept_prices(shelf_rows: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """The rows that screening keeps: ``id``, ``tienda``, ``local_date``, ``name_key`` and ``precio``."""
    return _judged_prices(shelf_rows, factor).where("not far").drop("far")


# The same screening stated in SQL (DuckDB dialect) over the stored table; the tests compare the two.
CLEAN_PRODUCT_TABLE_SQL = f"""
WITH r AS (
  SELECT id, tienda, CAST(fecha_extraccion - INTERVAL 3 HOUR AS DATE) AS d, CAST(precio * 100 AS BIGINT) AS cents,
         regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS k
  FROM shelf_rows),
valid AS (SELECT * FROM r WHERE tienda IS NOT NULL AND d IS NOT NULL AND cents > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tienda, d, k ORDER BY id DESC) AS n FROM valid),
judged AS (SELECT id, cents, median(cents) OVER (PARTITION BY tienda, k) AS m FROM ranked WHERE n = 1)
SELECT r.id, CASE WHEN r.tienda IS NULL OR r.d IS NULL THEN 'unplaced'
                  WHEN r.cents IS NULL OR r.cents <= 0 THEN 'no_price'
                  WHEN judged.id IS NULL THEN 'repeat'
                  WHEN r.cents >= 10 * m OR 10 * r.cents <= m THEN 'outlier' END AS reason
FROM r LEFT JOIN judged USING (id)
"""

KEPT_PRICES_SQL = f"""
WITH screened AS ({CLEAN_PRODUCT_TABLE_SQL})
SELECT id, tienda, CAST(fecha_extraccion - INTERVAL 3 HOUR AS DATE) AS local_date, CAST(precio AS DOUBLE) AS precio,
       regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS name_key
FROM shelf_rows JOIN screened USING (id) WHERE reason IS NULL
"""
