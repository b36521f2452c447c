"""Split each move of the mean shelf price into price changes and changes of the catalog.

The mean moves when prices change, but also when a dear product or a whole store appears
or vanishes. Products that are priced on both dates show the first; the rest is the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.functions.text import WHITESPACE_CLASS
from shelfprice.operators.inflation import price_index
from shelfprice.operators.panel import dated


def price_change_drivers(panel: DataFrame) -> DataFrame:
    """One row per date after the first: the change of the mean price and its three parts.

    With C0 and C1 as the means over products that a store prices on both dates:
    ``price_effect`` = C1 - C0, ``entry_effect`` = new mean - C1, ``exit_effect`` = C0 - old mean.
    The three sum to ``mean_change``. Without such products they are null.
    """
    # One row per date.
    means = price_index(panel).select("snapshot_date", F.col("mean_price").alias("m1"))
    dates = Window.orderBy("snapshot_date")
    means = means.select("snapshot_date", "m1", F.lag("snapshot_date").over(dates).alias("before"), F.lag("m1").over(dates).alias("m0"))
    means = means.where("before is not null")

    item = [F.coalesce(F.concat(F.lit("="), "tienda"), F.lit("")).alias("store"), "name_key"]
    items = dated(panel).where("precio > 0").groupBy("snapshot_date", *item).agg(F.sum("precio").alias("total"), F.count(F.lit(1)).alias("rows"))
    now = items.join(means.select("snapshot_date", "before"), "snapshot_date")
    then = items.select(F.col("snapshot_date").alias("before"), "store", "name_key", F.col("total").alias("total0"), F.col("rows").alias("rows0"))
    matched = now.join(then, ["before", "store", "name_key"]).groupBy("snapshot_date").agg(
        (F.sum("total0") / F.sum("rows0")).alias("c0"), (F.sum("total") / F.sum("rows")).alias("c1"), F.count(F.lit(1)).alias("n")
    )
    c0, c1, m0, m1 = map(F.col, ("c0", "c1", "m0", "m1"))
    parts = {
        "mean_change": m1 - m0, "price_effect": c1 - c0, "entry_effect": m1 - c1, "exit_effect": c0 - m0,
        "n_matched": F.coalesce("n", F.lit(0)).cast("long"), "matched_change_pct": (c1 - c0) / c0 * 100,
    }
    # The first rounding drops the error of the division, which would else decide values that lie half-way.
    rounded = [(v if k == "n_matched" else F.round(F.round(v, 9), 4)).alias(k) for k, v in parts.items()]
    return means.join(matched, "snapshot_date", "left").select("snapshot_date", *rounded)


# The same result stated in SQL (DuckDB dialect) over the stored table; the tests compare the two.
PRICE_CHANGE_DRIVERS_SQL = f"""
WITH p AS (
  SELECT CAST(fecha_extraccion AS DATE) AS d, coalesce('=' || tienda, '') AS s, CAST(precio AS DOUBLE) AS x,
         regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS k
  FROM shelf_rows WHERE fecha_extraccion IS NOT NULL),
m AS (SELECT d, avg(x) AS m1, lag(d) OVER (ORDER BY d) AS b, lag(avg(x)) OVER (ORDER BY d) AS m0 FROM p GROUP BY d),
i AS (SELECT d, s, k, sum(x) AS t, count(*) AS n FROM p WHERE x > 0 GROUP BY d, s, k),
c AS (SELECT m.d, sum(y.t) / sum(y.n) AS c0, sum(i.t) / sum(i.n) AS c1, count(*) AS n
      FROM m JOIN i ON i.d = m.d JOIN i y ON y.d = m.b AND y.s = i.s AND y.k = i.k GROUP BY m.d)
SELECT m.d AS snapshot_date, CAST(round(CAST(m1 - m0 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS mean_change,
       CAST(round(CAST(c1 - c0 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS price_effect,
       CAST(round(CAST(m1 - c1 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS entry_effect,
       CAST(round(CAST(c0 - m0 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS exit_effect,
       coalesce(n, 0) AS n_matched,
       CAST(round(CAST((c1 - c0) / c0 * 100 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS matched_change_pct
FROM m LEFT JOIN c USING (d) WHERE b IS NOT NULL
"""
