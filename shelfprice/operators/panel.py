"""The price panel: product-table rows with their snapshot date and match key.

Three product identities are kept apart on purpose: ``(name, category,
subcategory)`` deduplicates a snapshot, ``product_id`` carries the catalog
history, and ``name_key`` matches products across dates for inflation figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.dates import utc_date, utc_wallclock
from shelfprice.functions.text import WHITESPACE_CLASS, name_key

# Records per snapshot file never reach this bound, so file-row sequence numbers stay unique.
FILE_SEQ_STRIDE = 1_000_000_000


def price_panel(shelf_rows: DataFrame) -> DataFrame:
    """Narrow panel of the product table used by the inflation measures.

    Columns: id, snapshot_date (UTC date of the extraction time, null when
    undated), name_key, nombre, precio (double), categoria, marca, tienda, and
    the raw fecha_extraccion, kept so that date filters can reach the scan as
    range predicates.
    """
    return shelf_rows.select(
        "id",
        utc_date("fecha_extraccion").alias("snapshot_date"),
        name_key("nombre").alias("name_key"),
        "nombre",
        F.col("precio").cast("double").alias("precio"),
        "categoria",
        "marca",
        "tienda",
        "fecha_extraccion",
    )


def on_days(df: DataFrame, days) -> Column:
    """Rows whose snapshot date is one of ``days`` (Python dates).

    On the raw extraction time this is a set of half-open timestamp ranges
    with literal bounds, which Parquet min/max statistics can use to skip row
    groups; without that column it falls back to the derived date.
    """
    days = [d for d in days if d is not None]
    if not days:
        return F.lit(False)
    if "fecha_extraccion" not in df.columns:
        return F.col("snapshot_date").isin(list(days))
    ts = F.col("fecha_extraccion")
    cond = None
    for d in sorted(set(days)):
        start = F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        c = (ts >= start) & (ts < end)
        cond = c if cond is None else cond | c
    return cond


def bounds_of(panel: DataFrame) -> tuple:
    """(first date, last date, number of dates) of the dated panel, computed by one small aggregate."""
    row = period_bounds(panel).first()
    return row["first_date"], row["last_date"], row["n_dates"]


def dated(panel: DataFrame) -> DataFrame:
    """Rows that carry a snapshot date."""
    return panel.where(F.col("snapshot_date").isNotNull())


def normalize_observations(shelf_rows: DataFrame) -> DataFrame:
    """Each product-table row with its snapshot date and normalised name key."""
    return shelf_rows.select(
        "id",
        utc_date("fecha_extraccion").alias("snapshot_date"),
        name_key("nombre").alias("name_key"),
    )


def snapshot_calendar(panel: DataFrame) -> DataFrame:
    """Sorted dates that have dated rows, numbered 1.. without gaps, with the period length.

    The distinct dates are a small per-date aggregate, so numbering them with a
    single ordered window is cheap at any table size.
    """
    dates = dated(panel).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy("snapshot_date")
    whole = Window.partitionBy()
    return dates.select(
        "snapshot_date",
        F.row_number().over(ordered).cast("int").alias("snapshot_no"),
        F.count(F.lit(1)).over(whole).alias("n_dates"),
    )


def period_bounds(panel: DataFrame) -> DataFrame:
    """One row: first date, last date and number of dates of the dated panel."""
    return dated(panel).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("n_dates"),
    )


def dedup_snapshot(shelf_rows: DataFrame) -> DataFrame:
    """First row (lowest id) per store, UTC day, name, category and subcategory.

    Grouping treats nulls as equal and compares text exactly, like the snapshot
    writer's duplicate removal. ``min(id)`` combines map-side, so a hot group
    never lands whole in one task.
    """
    keys = [
        "tienda",
        utc_date("fecha_extraccion").alias("snapshot_date"),
        "nombre",
        "categoria",
        "subcategoria",
    ]
    return shelf_rows.groupBy(*keys).agg(F.min("id").alias("id")).select(
        "id", "tienda", "snapshot_date", "nombre", "categoria", "subcategoria"
    )


def load_panel(shelf_rows: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """All price observations in one schema, from the product table or else the snapshot files.

    ``snapshot_rows`` is the output of ``read_snapshot_files``. The table is asked
    for one row first, so no file is parsed while it has any.
    """
    table = shelf_rows.select(
        F.col("id").alias("seq"),
        utc_date("fecha_extraccion").alias("snapshot_date"),
        F.col("tienda").alias("store"),
        "product_id",
        F.col("nombre").alias("name"),
        name_key("nombre").alias("name_key"),
        F.col("marca").alias("brand"),
        F.col("categoria").alias("category"),
        F.col("subcategoria").alias("subcategory"),
        F.col("precio").cast("double").alias("price"),
        F.col("imagen").alias("image_url"),
        "url",
        F.col("fecha_extraccion").alias("extracted_at"),
    )
    if not shelf_rows.isEmpty():
        return table
    # Unique sequence for file rows: the file's place among all file paths (a
    # small per-file aggregate) times a per-file bound, plus the record position.
    file_no = snapshot_rows.select("path").distinct().select(
        "path", F.row_number().over(Window.orderBy("path")).cast("long").alias("_file_no")
    )
    files = snapshot_rows.join(file_no, "path").select(
        (F.col("_file_no") * F.lit(FILE_SEQ_STRIDE) + F.col("pos")).alias("seq"),
        "snapshot_date",
        F.col("tienda").alias("store"),
        "product_id",
        F.col("nombre").alias("name"),
        name_key("nombre").alias("name_key"),
        F.col("marca").alias("brand"),
        F.col("categoria").alias("category"),
        F.col("subcategoria").alias("subcategory"),
        F.col("precio").alias("price"),
        F.col("imagen").alias("image_url"),
        "url",
        utc_wallclock("fecha_extraccion").alias("extracted_at"),
    )
    return table.unionByName(files)


# The same results stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
NORMALIZE_OBSERVATIONS_SQL = f"""
SELECT id, CAST(fecha_extraccion AS DATE) AS snapshot_date,
       regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS name_key
FROM shelf_rows
"""

DEDUP_SNAPSHOT_SQL = """
SELECT min(id) AS id, tienda, CAST(fecha_extraccion AS DATE) AS snapshot_date, nombre, categoria, subcategoria
FROM shelf_rows GROUP BY tienda, CAST(fecha_extraccion AS DATE), nombre, categoria, subcategoria
"""

# Product-table branch: the table has rows in every stored data set.
LOAD_PANEL_SQL = f"""
SELECT id AS seq, CAST(fecha_extraccion AS DATE) AS snapshot_date, tienda AS store, product_id, nombre AS name,
       regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS name_key,
       marca AS brand, categoria AS category, subcategoria AS subcategory, CAST(precio AS DOUBLE) AS price,
       imagen AS image_url, url, fecha_extraccion AS extracted_at
FROM shelf_rows
"""
