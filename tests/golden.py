"""A small hand-checkable price panel in the product-table layout (made up for the tests)."""

import datetime as dt
from decimal import Decimal

SHELF_SCHEMA = (
    "id long, product_id string, nombre string, marca string, categoria string, subcategoria string, tienda string, "
    "precio decimal(10,2), precio_por_unidad decimal(10,2), unidad_medida string, iva decimal(5,2), stock int, "
    "disponible boolean, imagen string, clusters string, fecha_extraccion timestamp_ntz, url string, created_at timestamp"
)

DATES = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
# name, category, price on each date (None: no row that day)
PANEL = [
    ("Leche", "Lacteos", [100, 110, 121]),
    ("Arroz", "Almacen", [200, 200, 180]),
    ("Sal", "Almacen", [1000, None, 1001]),
    ("Pan", "", [0, 50, 50]),
    ("Vino", "Bebidas", [700, 700, None]),
    ("Jabon", "Limpieza", [None, None, 848]),
]


def golden_rows():
    rows, next_id = [], 1
    for d_i, day in enumerate(DATES):
        for name, category, prices in PANEL:
            price = prices[d_i]
            if price is None:
                continue
            shown = " LECHE " if (name == "Leche" and d_i == 2) else name
            ts = dt.datetime.combine(day, dt.time(12, 0))
            rows.append((next_id, name.lower(), shown, "marca", category, "", "main", Decimal(price), None, None, None, 1,
                         True, None, "[]", ts, None, ts.replace(tzinfo=dt.timezone.utc)))
            next_id += 1
    return rows


def golden_shelf(spark):
    return spark.createDataFrame(golden_rows(), SHELF_SCHEMA)
