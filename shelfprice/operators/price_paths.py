"""Each product's price over time in one store: periods of unchanged price, and price cuts.

Input are the rows that screening keeps (``cleaning.kept_prices``). A store then has at most
one price a day for a product, so a window or array over a product holds no more rows than
there are days, however often the product occurs in the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.cleaning import KEPT_PRICES_SQL

PRODUCT = ["tienda", "name_key"]
LOW_DAYS = 30


def price_periods(kept: DataFrame) -> DataFrame:
    """One row per period of unchanged price: ``valid_from`` (included) to ``valid_to`` (excluded, null while it lasts).

    A period lasts until the product's price is next seen to differ, days without a row
    included. ``last_seen`` is the date of its last row and ``n_seen`` the number of its rows.
    """
    in_order = Window.partitionBy(*PRODUCT).orderBy("local_date")
    before = F.lag("precio").over(in_order)
    rows = kept.withColumn("_starts", F.when(before == F.col("precio"), 0).otherwise(1))
    rows = rows.withColumn("_period", F.sum("_starts").over(in_order))
    periods = rows.groupBy(*PRODUCT, "_period").agg(
        F.first("precio").cast("double").alias("price"), F.min("local_date").alias("valid_from"),
        F.max("local_date").alias("last_seen"), F.count(F.lit(1)).alias("n_seen"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("_period"))
    return periods.select(*PRODUCT, "price", "valid_from", valid_to.alias("valid_to"), "last_seen", "n_seen")


def prices_on(periods: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with ``tienda``, ``name_key`` and ``day``) plus ``valid_price``, the price valid on that day.

    The price is null before a product's first period, for unknown products and for null keys.
    Only the distinct days asked for meet the periods. The rows of ``wanted`` then join on
    product and day, which spreads a product that is asked for often over its days.
    """
    key = [*PRODUCT, "day"]
    asked = wanted.select(*key).distinct().withColumn("price", F.lit(None).cast("double")).withColumn("_asked", F.lit(True))
    starts = periods.select(*PRODUCT, F.col("valid_from").alias("day"), "price", F.lit(False).alias("_asked"))
    # A period that starts on the day itself comes first.
    so_far = Window.partitionBy(*PRODUCT).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = starts.unionByName(asked).withColumn("valid_price", F.last("price", ignorenulls=True).over(so_far))
    found = found.where(F.col("_asked") & F.col("day").isNotNull()).select(*key, "valid_price")
    return wanted.join(found, key, "left").select(*(wanted[c] for c in wanted.columns if c not in key), *key, "valid_price")


def price_cuts(kept: DataFrame, low_days: int = LOW_DAYS) -> DataFrame:
    """Every row that is cheaper than the product's row before it, with what the cut is worth.

    ``low_30d`` is the lowest price on the ``low_days`` days before the cut and ``real_pct`` the
    saving against it: 0 or less if the product was as cheap lately. ``restored_on`` is the
    first later date with at least the price from before the cut.
    """
    in_order = Window.partitionBy(*PRODUCT).orderBy("local_date")
    # Both windows read the rows in one order, so they are sorted once.
    low = F.expr(
        f"min(cast(precio as double)) over (partition by {', '.join(PRODUCT)} order by local_date range between {low_days} preceding and 1 preceding)"
    )
    rows = kept.select(
        *PRODUCT, "local_date", F.col("precio").cast("double").alias("price"),
        F.lag(F.col("precio").cast("double")).over(in_order).alias("prev_price"),
        low.alias("low_30d"),
    )
    # Prices return only where they change, so a product's changes are all that a cut has to look through.
    changes = rows.where("prev_price is null or price != prev_price")
    path = F.array_sort(F.collect_list(F.struct("local_date", "price", "prev_price", "low_30d")))
    paths = changes.groupBy(*PRODUCT).agg(path.alias("path"))
    cuts = paths.select(*PRODUCT, "path", F.explode(F.filter("path", lambda row: row.price < row.prev_price)).alias("cut"))
    returned = F.filter("path", lambda row: (row.local_date > F.col("cut.local_date")) & (row.price >= F.col("cut.prev_price")))
    return cuts.select(
        *PRODUCT, F.col("cut.local_date").alias("cut_date"), "cut.prev_price", "cut.price", "cut.low_30d",
        ((F.col("cut.low_30d") - F.col("cut.price")) / F.col("cut.low_30d") * 100).alias("real_pct"),
        F.get(returned, F.lit(0)).getField("local_date").alias("restored_on"),
    )


# The same results stated in SQL (DuckDB dialect) over the stored table; the tests compare the two.
PRICE_PERIODS_SQL = f"""
WITH kept AS ({KEPT_PRICES_SQL}),
moves AS (SELECT *, lag(precio) OVER (PARTITION BY tienda, name_key ORDER BY local_date) IS DISTINCT FROM precio AS starts FROM kept),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tienda, name_key ORDER BY local_date) AS n FROM moves)
SELECT tienda, name_key, min(precio) AS price, min(local_date) AS valid_from,
       lead(min(local_date)) OVER (PARTITION BY tienda, name_key ORDER BY n) AS valid_to, max(local_date) AS last_seen, count(*) AS n_seen
FROM numbered GROUP BY tienda, name_key, n
"""

PRICE_CUTS_SQL = f"""
WITH kept AS ({KEPT_PRICES_SQL}),
seen AS (
  SELECT tienda, name_key, local_date AS cut_date, precio AS price,
         lag(precio) OVER (PARTITION BY tienda, name_key ORDER BY local_date) AS prev_price,
         min(precio) OVER (PARTITION BY tienda, name_key ORDER BY local_date
                           RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS low_30d
  FROM kept),
cuts AS (SELECT * FROM seen WHERE price < prev_price),
restored AS (
  SELECT c.tienda, c.name_key, cut_date, min(local_date) AS restored_on
  FROM cuts c JOIN kept k ON k.tienda = c.tienda AND k.name_key = c.name_key AND local_date > cut_date AND precio >= prev_price
  GROUP BY ALL)
SELECT tienda, name_key, cut_date, prev_price, price, low_30d, (low_30d - price) / low_30d * 100 AS real_pct, restored_on
FROM cuts LEFT JOIN restored USING (tienda, name_key, cut_date)
"""
