"""Per-product price history keyed by ``product_id``.

Name-derived product ids are truncated, so they collide and one id can hold a
large share of all rows. The history is therefore never built by a window
over a whole id: positions come from a range-partitioned sort (which splits a
hot id across many tasks) plus per-block offsets, and the last two rows of an
id come from combinable ``max(struct)`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.dates import utc_date
from shelfprice.functions.text import pct, signed_pct_label
from shelfprice.session import shared_dir


def history_rows(shelf_rows: DataFrame) -> DataFrame:
    """Dated rows with a non-empty product id: id, product_id, snapshot_date, precio (double), nombre."""
    return shelf_rows.where(
        F.col("fecha_extraccion").isNotNull() & F.col("product_id").isNotNull() & (F.col("product_id") != "")
    ).select(
        "id",
        "product_id",
        utc_date("fecha_extraccion").alias("snapshot_date"),
        F.col("precio").cast("double").alias("precio"),
        "nombre",
    )


def number_within(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``pos`` (1-based place by ``order`` within ``key``) and ``n_rows`` (size of the key's group).

    ``key`` plus ``order`` must identify a row. Rows are range-partitioned on
    (key, order), so even a key holding a third of all rows is spread over many
    tasks. Each task's rows are tagged with their partition and their place in
    the sorted partition, and the tags are fixed by a reliable checkpoint. A
    small table of (partition, key) blocks then gives each block's offset
    within its key; a join on (partition, key) adds it back.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    shared_dir(spark)  # the checkpoint below needs the shared folder set
    tagged = (
        df.repartitionByRange(partitions, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy("_part", key).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_key = Window.partitionBy(key).orderBy("_part")
    blocks = blocks.select(
        "_part",
        key,
        "_first",
        (F.sum("_n").over(in_key) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(key)).alias("n_rows"),
    )
    return tagged.join(blocks, ["_part", key]).select(
        *df.columns,
        (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("int").alias("pos"),
        "n_rows",
    )


def product_history(shelf_rows: DataFrame) -> DataFrame:
    """Every dated observation of every product id with its place in the id's (date, id) order."""
    numbered = number_within(history_rows(shelf_rows), "product_id", ["snapshot_date", "id"])
    return numbered.select("id", "product_id", "pos", "snapshot_date", "precio", "nombre", "n_rows")


def price_deltas(history: DataFrame) -> DataFrame:
    """Difference and percent change from the previous history row, for ids with 2+ rows.

    The previous row is found by an equi-join on (product_id, pos - 1), which
    hashes on the position too and so stays balanced for hot ids.
    """
    rows = history.where(F.col("n_rows") >= 2)
    prev = rows.select(
        "product_id", (F.col("pos") + 1).alias("pos"), F.col("precio").alias("_prev_price")
    )
    joined = rows.join(prev, ["product_id", "pos"], "left")
    return joined.select(
        "id",
        "product_id",
        "pos",
        (F.col("precio") - F.col("_prev_price")).alias("diff"),
        pct("_prev_price", "precio").alias("change_pct"),
    )


def last_two(history: DataFrame) -> DataFrame:
    """Per product id: its last row and the one before it (by date, then id).

    Each task first keeps the last two rows of every id it holds, so an id with a
    large share of all rows sends only a few. Columns: product_id, last (struct
    snapshot_date, id, precio), prev (same, null with one row), n_rows (1 or 2).
    """
    newest_first = Window.partitionBy("product_id").orderBy(F.desc("snapshot_date"), F.desc("id"))
    row = F.struct("snapshot_date", "id", "precio")
    two = history.withColumn("_place", F.row_number().over(newest_first)).where(F.col("_place") <= 2)
    return two.groupBy("product_id").agg(
        F.max(F.when(F.col("_place") == 1, row)).alias("last"),
        F.max(F.when(F.col("_place") == 2, row)).alias("prev"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_delta(history: DataFrame, two: DataFrame | None = None) -> DataFrame:
    """Each product id's last price delta (ids with 2+ rows), its trend and a signed label.

    ``two`` is ``last_two(history)`` when the caller already has it.
    """
    two = (two if two is not None else last_two(history)).where(F.col("n_rows") >= 2)
    diff = F.col("last.precio") - F.col("prev.precio")
    change = pct("prev.precio", "last.precio")
    return two.select(
        "product_id",
        F.col("last.id").alias("id"),
        diff.alias("diff"),
        change.alias("change_pct"),
        F.when(diff > 0, "up").when(diff < 0, "down").otherwise("flat").alias("trend"),
        signed_pct_label(change).alias("trend_label"),
    )


def with_previous_price(latest: DataFrame, history: DataFrame, two: DataFrame | None = None) -> DataFrame:
    """Latest rows with the price of their id's second-to-last history row and the change to it.

    Without a usable previous price (no id, under 2 rows, price null or not
    > 0) the previous price is null and the change 0.0. ``two`` is
    ``last_two(history)`` when the caller already has it.
    """
    two = two if two is not None else last_two(history)
    prev = two.select("product_id", F.col("prev.precio").alias("_p"))
    joined = latest.join(prev, "product_id", "left")
    usable = F.col("_p").isNotNull() & (F.col("_p") > 0)
    return joined.select(
        *latest.columns,
        F.when(usable, F.col("_p")).alias("previous_price"),
        F.when(usable, pct("_p", F.col("precio").cast("double"))).otherwise(F.lit(0.0)).alias("change_pct"),
    )


# The same results stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
PRODUCT_HISTORY_SQL = """
WITH h AS (SELECT id, product_id, CAST(fecha_extraccion AS DATE) AS snapshot_date, CAST(precio AS DOUBLE) AS precio,
                  nombre FROM shelf_rows
           WHERE fecha_extraccion IS NOT NULL AND product_id IS NOT NULL AND product_id <> '')
SELECT id, product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date, id) AS INTEGER) AS pos,
       snapshot_date, precio, nombre, count(*) OVER (PARTITION BY product_id) AS n_rows
FROM h
"""

PRICE_DELTAS_SQL = f"""
WITH ph AS ({PRODUCT_HISTORY_SQL})
SELECT id, product_id, pos,
       precio - lag(precio) OVER w AS diff,
       CASE WHEN lag(precio) OVER w = 0 THEN NULL ELSE (precio - lag(precio) OVER w) / lag(precio) OVER w * 100 END AS change_pct
FROM ph WHERE n_rows >= 2 WINDOW w AS (PARTITION BY product_id ORDER BY pos)
"""

LATEST_DELTA_SQL = f"""
WITH pd AS ({PRICE_DELTAS_SQL})
SELECT product_id, id, diff, change_pct,
       CASE WHEN diff > 0 THEN 'up' WHEN diff < 0 THEN 'down' ELSE 'flat' END AS trend,
       CASE WHEN change_pct IS NULL THEN NULL ELSE printf('%+.1f', change_pct) || '%' END AS trend_label
FROM pd QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos DESC) = 1
"""
