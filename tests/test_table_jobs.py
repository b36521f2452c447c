"""Jobs that clean, refresh and fill a stored product table, and the drivers of price changes."""

import json

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.functions.dates import local_date
from shelfprice.operators.cleaning import CLEAN_PRODUCT_TABLE_SQL
from shelfprice.operators.drivers import PRICE_CHANGE_DRIVERS_SQL, price_change_drivers
from shelfprice.operators.panel import price_panel
from shelfprice.plans import product_table, refresh
from shelfprice.sources import product_table as ptable
from tests.compare import assert_same, duck


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_clean_product_table(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    out = str(tmp_path / "clean")
    found = jobs.clean_product_table(spark, folder, out)
    assert_same(found, duck(folder), CLEAN_PRODUCT_TABLE_SQL, key=["id"])
    kept, aside = (spark.read.parquet(f"{out}/{name}") for name in ("productos", "quarantine"))
    assert kept.count() + aside.count() == found.count() and aside.where("reason is null").isEmpty()
    key = [F.lower(F.trim("nombre")), "tienda", local_date("fecha_extraccion")]
    assert kept.groupBy(*key).count().where("count > 1").isEmpty()


def test_price_change_drivers(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(jobs.price_change_drivers(spark, folder), duck(folder), PRICE_CHANGE_DRIVERS_SQL, key=["snapshot_date"])
    # Made up: a goes from 100 to 110, b is new at 400, and on the last day only c is left.
    rows = [(1, "a", "100", "2024-01-01"), (2, "a", "110", "2024-01-02"), (3, "b", "400", "2024-01-02"), (4, "c", "7", "2024-01-05")]
    shelf = spark.createDataFrame(rows, "id long, nombre string, precio string, d string").select(
        "id", "nombre", F.col("precio").cast("decimal(10,2)").alias("precio"), F.col("d").cast("timestamp_ntz").alias("fecha_extraccion"),
        *(F.lit(None).cast("string").alias(c) for c in ("tienda", "categoria", "marca")),
    )
    found = [tuple(r)[1:] for r in price_change_drivers(price_panel(shelf)).orderBy("snapshot_date").collect()]
    assert found == [(155.0, 10.0, 145.0, 0.0, 1, 10.0), (-248.0, None, None, None, 0, None)]


def _stored(spark, folder, path):
    ptable.write_table(spark.read.parquet(f"{folder}/shelf_rows.parquet"), path, local_date("fecha_extraccion"))


def test_import_snapshot_folder(spark, sf0001, tmp_path):
    table = str(tmp_path / "productos")
    _stored(spark, sf0001, table)
    before = ptable.read_product_table(spark, table)
    day = before.where("tienda is not null and fecha_extraccion is not null").select("tienda", local_date("fecha_extraccion").alias("d")).first()
    record = {"nombre": "Pan", "categoria": "c", "subcategoria": None, "precio": 5}
    # Made-up files: each outcome once, and an object without products.
    files = {
        "output/nueva/productos_2024-01-02.json": json.dumps({"tienda": "x", "productos": [record, record, {**record, "categoria": "d"}]}),
        "legacy/output/nueva/productos_2024-01-02.json": json.dumps([record]),
        "legacy/output/nueva/productos_2024-01-03.json": '[{"nombre": "Sal", "precio": NaN}]',
        "output/nueva/productos_2024-01-04.json": '{"productos": [{"nombre": "a"',
        "output/nueva/productos_2024-01-05.json": "",
        "output/nueva/productos_2024-01-06.json": "[]",
        "output/nueva/productos_2024-01-07.json": '{"tienda": "x"}',
        "output/nueva/productos_2024-01-08.json": '"text"',
        f"output/{day.tienda}/productos_{day.d}.json": json.dumps([record]),
        "output/nueva/productos_2024-13-01.json": "[]",
        "other/nueva/productos_2024-01-02.json": "[]",
    }
    for path, body in files.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / path).write_text(body)
    count = before.count()
    found = [(r.status, r.n_rows) for r in product_table.import_snapshot_folder(spark, str(tmp_path / "files"), table).orderBy("path").collect()]
    expected = [("shadowed", 0), ("imported", 1), ("imported", 2), ("corrupt", 0), ("corrupt", 0), ("empty", 0), ("empty", 0), ("corrupt", 0), ("present", 0)]
    assert found == expected
    assert ptable.read_product_table(spark, table).count() == count + 3
    again = product_table.import_snapshot_folder(spark, str(tmp_path / "files"), table)
    assert {r.status for r in again.where("n_rows = 0").collect()} == {"shadowed", "corrupt", "empty", "present"} and again.count() == 9
    assert ptable.read_product_table(spark, table).count() == count + 3
