"""Monthly inflation of like-for-like products.

The mean shelf price moves when products appear or vanish, and an index chained from month to
month drifts when they come and go. Here every month is compared with the first one by way of
every other month, over the products priced in both (the GEKS method).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.cleaning import KEPT_PRICES_SQL
from shelfprice.session import materialize


def month_links(kept: DataFrame) -> DataFrame:
    """Mean log price change from month ``a`` to month ``b`` over the ``n`` products that a store prices in both.

    A product has one price a month, so it holds no more pairs than there are pairs of months,
    and these are averaged before they are shuffled.
    """
    month = F.trunc("local_date", "month").alias("month")
    monthly = kept.groupBy("tienda", "name_key", month).agg(F.avg(F.log(F.col("precio").cast("double"))).alias("price"))
    items = monthly.groupBy("tienda", "name_key").agg(F.collect_list(F.struct("month", "price")).alias("path"))
    pairs = items.select("path", F.explode("path").alias("a")).select("a", F.explode("path").alias("b")).where("a.month <= b.month")
    links = pairs.groupBy(F.col("a.month").alias("a"), F.col("b.month").alias("b")).agg(
        F.avg(F.col("b.price") - F.col("a.price")).alias("change"), F.count(F.lit(1)).alias("n")
    )
    there, back = F.struct("a", "b", "change", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), (-F.col("change")).alias("change"), "n")
    return links.select(F.inline(F.when(F.col("a") == F.col("b"), F.array(there)).otherwise(F.array(there, back))))


def monthly_inflation(kept: DataFrame) -> DataFrame:
    """Price index (first month: 100), its change from the row before and the number of products, per month.

    The index is null for a month that no other month links to the first one.
    """
    links = materialize(month_links(kept), "month-links")  # one row per pair of months
    months = links.where("a = b").select(F.col("b").alias("month"), F.col("n").alias("n_items"))
    first = links.withColumn("_first", F.min("a").over(Window.partitionBy())).where("a = _first")
    first = first.select(F.col("b").alias("a"), F.col("change").alias("_to_a"))
    index = links.join(first, "a").groupBy(F.col("b").alias("month")).agg((100 * F.exp(F.avg(F.col("_to_a") + F.col("change")))).alias("index"))
    before = F.lag("index").over(Window.orderBy("month"))
    return months.join(index, "month", "left").select(
        "month", F.round("index", 4).alias("price_index"), F.round((F.col("index") / before - 1) * 100, 4).alias("monthly_pct"), "n_items"
    )


# The same result stated in SQL (DuckDB dialect) over the stored table; the tests compare the two.
MONTHLY_INFLATION_SQL = f"""
WITH kept AS ({KEPT_PRICES_SQL}),
p AS (SELECT tienda, name_key, CAST(date_trunc('month', local_date) AS DATE) AS m, avg(ln(precio)) AS x FROM kept GROUP BY ALL),
r AS (SELECT a.m AS a, b.m AS b, avg(b.x - a.x) AS x FROM p a JOIN p b USING (tienda, name_key) GROUP BY ALL),
i AS (SELECT t.b AS m, 100 * exp(avg(f.x + t.x)) AS v FROM r f JOIN r t ON t.a = f.b WHERE f.a = (SELECT min(m) FROM p) GROUP BY t.b)
SELECT m AS month, round(v, 4) AS price_index, round((v / lag(v) OVER (ORDER BY m) - 1) * 100, 4) AS monthly_pct, n AS n_items
FROM (SELECT m, count(*) AS n FROM p GROUP BY m) LEFT JOIN i USING (m)
"""
