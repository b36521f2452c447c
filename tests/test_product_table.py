"""Product-table sinks: append, store-day replacement and extraction-time backfill."""

import datetime as dt

from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.sources import product_table as ptable
from tests.compare import assert_same, duck


def test_replace_store_day_touches_one_partition(spark, sf0001, tmp_path):
    table = str(tmp_path / "productos")
    shelf = spark.read.parquet(f"{sf0001}/shelf_rows.parquet")
    ptable.write_table(shelf, table)
    day = dt.date(2024, 1, 5)
    made_up = shelf.where((F.col("tienda") == "suc-0001") & (F.to_date("fecha_extraccion") == F.lit(day))).limit(3)
    new_rows = made_up.drop("id", "created_at").withColumn("snapshot_date", F.lit(day)).withColumn("nombre", F.lit("nuevo"))
    for _ in range(2):
        ptable.replace_store_day(new_rows, table, "suc-0001", day)
    after = ptable.read_product_table(spark, table)
    on_day = after.where((F.col("tienda") == "suc-0001") & (F.to_date("fecha_extraccion") == F.lit(day)))
    assert on_day.count() == new_rows.count()
    assert {r.nombre for r in on_day.collect()} <= {"nuevo"}
    others = shelf.where(~((F.col("tienda") == "suc-0001") & (F.to_date("fecha_extraccion") == F.lit(day))) | F.col("tienda").isNull() | F.col("fecha_extraccion").isNull())
    assert after.count() == others.count() + new_rows.count()
    ptable.replace_store_day(new_rows.limit(0), table, "suc-0001", day)
    assert ptable.read_product_table(spark, table).count() == after.count()


def test_backfill_extraction_time(spark, odd_dir, tmp_path):
    out = jobs.backfill_extraction_time(spark, odd_dir, str(tmp_path / "t"))
    sql = "SELECT id, coalesce(fecha_extraccion, CAST(timezone('UTC', created_at) AS TIMESTAMP)) AS fecha_extraccion FROM shelf_rows"
    assert_same(out, duck(odd_dir), sql, key=["id"])
    assert dict(out.dtypes)["fecha_extraccion"] == "timestamp_ntz"
