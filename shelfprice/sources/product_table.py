"""The product table as a Parquet table partitioned by store and UTC snapshot date.

Partitioning by ``(tienda, snapshot_date)`` makes a store-day the unit of
replacement: a rerun of a refresh overwrites exactly its own partition with
dynamic partition overwrite and leaves every other store-day untouched, and
date filters prune partitions instead of scanning the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.functions.dates import utc_date, utc_wallclock
from shelfprice.session import materialize, path_exists

TABLE_COLUMNS = [
    "id",
    "product_id",
    "nombre",
    "marca",
    "categoria",
    "subcategoria",
    "tienda",
    "precio",
    "precio_por_unidad",
    "unidad_medida",
    "iva",
    "stock",
    "disponible",
    "imagen",
    "clusters",
    "fecha_extraccion",
    "url",
    "created_at",
]
PARTITION_COLUMNS = ["tienda", "snapshot_date"]


def backfill_extracted_at(shelf_rows: DataFrame) -> DataFrame:
    """Rows with a missing extraction time filled from the insert time's UTC wall-clock time."""
    filled = F.coalesce(F.col("fecha_extraccion"), utc_wallclock("created_at"))
    return shelf_rows.withColumn("fecha_extraccion", filled)


def write_table(rows: DataFrame, path: str, day: Column | None = None) -> None:
    """Write product-table rows as a new partitioned table at ``path`` (which must not exist yet).

    Rows are clustered by (store, date) first, so a store-day becomes a few files;
    Spark splits large store-days over several tasks. ``day`` is a row's date, by default its UTC date.
    """
    keyed = rows.select(*TABLE_COLUMNS).withColumn("snapshot_date", utc_date("fecha_extraccion") if day is None else day)
    keyed.hint("rebalance", *PARTITION_COLUMNS).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_product_table(spark: SparkSession, path: str, more: Sequence[str] = ()) -> DataFrame:
    """The product table at ``path`` in its column order; partition values keep their declared types.

    ``more`` names further columns to return: ``snapshot_date``, and ``run_id``, the
    refresh run that a row comes from (null for rows from elsewhere).
    """
    added = [T.StructField("run_id", T.LongType()), T.StructField("snapshot_date", T.DateType())]
    schema = T.StructType(EMPTY_TABLE_SCHEMA.fields + added)
    return spark.read.schema(schema).parquet(path).select(*TABLE_COLUMNS, *more)


ID_MARKER = "_next_id"


def next_id(spark: SparkSession, path: str) -> int:
    """The first free id of the table at ``path``.

    Appends made here record it in a small marker folder inside the table
    (ignored by table reads, as its name starts with '_'), so a large table is
    not scanned for each append; a table without the marker is scanned once
    for its greatest id.
    """
    marker = f"{path}/{ID_MARKER}"
    if path_exists(spark, marker):
        marked = spark.read.schema("next_id long").parquet(marker).agg(F.max("next_id")).first()[0]
        if marked is not None:
            return marked
    if not path_exists(spark, path):
        return 1
    return (spark.read.schema("id long").parquet(path).agg(F.max("id")).first()[0] or 0) + 1


def _with_ids(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """New rows with unique, increasing ids above the table's current ones, fixed before writing.

    The numbered rows are written once as their own table (a batch, not the
    product table), so a retried task cannot renumber them, and the marker
    records the next free id for the following append.
    """
    base = next_id(spark, path)
    numbered = rows.withColumn("id", F.monotonically_increasing_id() + F.lit(base)).withColumn(
        "created_at", F.current_timestamp()
    )
    staged = materialize(numbered, "product-rows")
    top = staged.agg(F.max("id")).first()[0]
    if top is not None:
        spark.createDataFrame([(top + 1,)], "next_id long").write.mode("append").parquet(f"{path}/{ID_MARKER}")
    return staged


def append_products(rows: DataFrame, path: str) -> None:
    """Append rows in the product-table layout (without id and created_at); empty input writes nothing.

    Rows are filed under their ``snapshot_date``, as replacing a store-day files them.
    """
    spark = rows.sparkSession
    new = _with_ids(spark, rows, path).select(*TABLE_COLUMNS, "snapshot_date")
    new.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def replace_store_day(rows: DataFrame, path: str, store: str, day) -> None:
    """Replace the (store, day) partition of the table with the new rows of that store-day.

    ``rows`` carry their snapshot's ``snapshot_date``; rows of other
    store-days are ignored. Dynamic partition overwrite rewrites only the
    partitions present in the new rows, so empty new rows leave the table
    unchanged and replacing twice equals replacing once.
    """
    spark = rows.sparkSession
    day_lit = F.lit(str(day)).cast("date")
    mine = rows.where((F.col("tienda") == F.lit(store)) & (F.col("snapshot_date") == day_lit))
    new = _with_ids(spark, mine, path).select(*TABLE_COLUMNS).withColumn("snapshot_date", day_lit)
    (
        new.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def replace_store_days(rows: DataFrame, path: str, more: Sequence[str] = ()) -> None:
    """Replace every (store, day) partition present in ``rows`` (which carry ``snapshot_date``) at once; ``more`` names further columns to store."""
    spark = rows.sparkSession
    new = _with_ids(spark, rows, path).select(*TABLE_COLUMNS, *more, "snapshot_date")
    (
        new.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


EMPTY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("marca", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("subcategoria", T.StringType()),
        T.StructField("tienda", T.StringType()),
        T.StructField("precio", T.DecimalType(10, 2)),
        T.StructField("precio_por_unidad", T.DecimalType(10, 2)),
        T.StructField("unidad_medida", T.StringType()),
        T.StructField("iva", T.DecimalType(5, 2)),
        T.StructField("stock", T.IntegerType()),
        T.StructField("disponible", T.BooleanType()),
        T.StructField("imagen", T.StringType()),
        T.StructField("clusters", T.StringType()),
        T.StructField("fecha_extraccion", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


# The same results stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
BACKFILL_SQL = """
SELECT id, coalesce(fecha_extraccion, CAST(timezone('UTC', created_at) AS TIMESTAMP)) AS fecha_extraccion
FROM shelf_rows
"""
