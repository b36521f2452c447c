"""Price periods, cuts, shelf spells, monthly inflation and percentiles."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import percentiles, price_paths
from shelfprice.operators.monthly import MONTHLY_INFLATION_SQL, monthly_inflation
from shelfprice.operators.spells import SHELF_SPELLS_SQL, shelf_spells
from tests.compare import assert_same, duck

CASES = {
    "price_periods": (price_paths.PRICE_PERIODS_SQL, ["tienda", "name_key", "valid_from"]),
    "price_cuts": (price_paths.PRICE_CUTS_SQL, ["tienda", "name_key", "cut_date"]),
    "shelf_spells": (SHELF_SPELLS_SQL, ["tienda", "name_key", "first_date"]),
    "monthly_inflation": (MONTHLY_INFLATION_SQL, ["month"]),
}


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", CASES)
def test_equals_sql(spark, request, name, data):
    folder = request.getfixturevalue(data)
    sql, key = CASES[name]
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql, key=key)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n - 1)


def kept(spark, rows):
    """Made-up screened rows of one store from (name, date, price)."""
    return spark.createDataFrame([("s", n, d, float(p)) for n, d, p in rows], "tienda string, name_key string, local_date date, precio double")


def test_cuts_by_hand(spark):
    rows = [("a", day(i), p) for i, p in enumerate((100, 130, 100, 130), 1)]
    # The price before b's cut is 40 days old and returns only after a further cut.
    rows += [("b", day(1), 50), ("b", day(41), 40), ("b", day(42), 30), ("b", day(43), 45), ("b", day(44), 60)]
    found = [tuple(r)[1:] for r in price_paths.price_cuts(kept(spark, rows)).orderBy("name_key", "cut_date").collect()]
    assert found == [
        ("a", day(3), 130.0, 100.0, 100.0, 0.0, day(4)),
        ("b", day(41), 50.0, 40.0, None, None, day(44)),
        ("b", day(42), 40.0, 30.0, 40.0, 25.0, day(43)),
    ]


def test_price_on_any_day(spark, sf0001):
    periods = jobs.price_periods(spark, sf0001)
    rows = periods.collect()
    products = sorted({(r.tienda, r.name_key) for r in rows})[:40] + [("nowhere", "x"), (None, "x")]
    first = min(r.valid_from for r in rows)
    asked = [(i, *p, d) for i, p in enumerate(products) for d in [None, *(first + dt.timedelta(n) for n in range(-1, 40))] for _ in range(2)]
    found = price_paths.prices_on(periods, spark.createDataFrame(asked, "price long, tienda string, name_key string, day date")).collect()
    by_product = defaultdict(list)
    for r in rows:
        by_product[r.tienda, r.name_key].append(r)

    def valid(product, on):
        hits = [r.price for r in by_product[product] if on and r.valid_from <= on and (r.valid_to is None or on < r.valid_to)]
        assert len(hits) <= 1
        return hits[0] if hits else None

    expected = [(i, s, k, d, valid((s, k), d)) for i, s, k, d in asked]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert any(e[-1] for e in expected) and any(e[-1] is None for e in expected)


def test_spells_by_hand(spark):
    # Made up: the store has dates 1, 2, 5 and 6, and milk is missing on the 5th.
    rows = [(n, f"2024-01-0{d} 12:00:00") for n, days in ((" Milk", (1, 2, 2, 6)), ("tea", (1, 2, 5, 6))) for d in days]
    shelf = spark.createDataFrame(rows, "nombre string, t string").select("nombre", F.lit("s").alias("tienda"), F.col("t").cast("timestamp_ntz").alias("fecha_extraccion"))
    found = [tuple(r)[1:] for r in shelf_spells(shelf).orderBy("name_key", "first_date").collect()]
    assert found == [("milk", day(1), day(2), 2, 1, False), ("milk", day(6), day(6), 1, None, True), ("tea", day(1), day(6), 4, None, True)]


def test_monthly_inflation_by_hand(spark):
    months = [dt.date(2024, m, 5) for m in (1, 2, 3)]
    rows = [*zip("aaa", months, (100, 110, 121)), ("b", months[0], 50), ("b", months[2], 50)]
    found = monthly_inflation(kept(spark, rows)).orderBy("month").collect()
    assert [r.price_index for r in found] == [100.0, 106.5602, 113.5508] and [r.n_items for r in found] == [2, 1, 2]
    # Nothing links the second month to the first.
    alone = monthly_inflation(kept(spark, [("a", months[0], 3), ("b", months[1], 4)])).orderBy("month").collect()
    assert [(r.price_index, r.monthly_pct) for r in alone] == [(100.0, None), (None, None)]
    # Unchanged prices give exactly 100, whatever comes and goes.
    same = monthly_inflation(kept(spark, [("a", months[0], 3.1), ("a", months[1], 3.1), ("b", months[1], 7.7), ("b", months[2], 7.7)]))
    assert {r.price_index for r in same.collect()} == {100.0}


def test_percentiles_of_any_period(spark, sf001, tmp_path):
    shelf = spark.read.parquet(f"{sf001}/shelf_rows.parquet")
    dates = [r[0] for r in shelf.where("fecha_extraccion is not null").select(F.to_date("fecha_extraccion")).distinct().collect()]
    middle = sorted(dates)[len(dates) // 2]
    path = str(tmp_path / "summaries")
    early = percentiles.add_summaries(spark, shelf.where(F.to_date("fecha_extraccion") < F.lit(middle)), path).count()
    table = percentiles.add_summaries(spark, shelf, path)
    assert 0 < early < table.count() == percentiles.daily_summaries(shelf).count()
    assert percentiles.add_summaries(spark, shelf, path).count() == table.count()

    rows = shelf.where("precio > 0 and categoria != '' and fecha_extraccion is not null")
    rows = rows.select("categoria", F.col("precio").cast("double"), F.to_date("fecha_extraccion")).collect()
    for first, last in ((None, None), (middle, None), (middle, middle)):
        prices = defaultdict(list)
        for category, price, on in rows:
            if (first is None or on >= first) and (last is None or on <= last):
                prices[category].append(price)
        found = percentiles.price_percentiles(table, first, last).collect()
        assert {r.categoria: r.n_prices for r in found} == {c: len(p) for c, p in prices.items()}
        for r in found:
            ordered = sorted(prices[r.categoria])
            assert r.p10 <= r.p50 <= r.p90
            for rank, value in ((10, r.p10), (50, r.p50), (90, r.p90)):
                assert 100 * bisect_left(ordered, value) <= (rank + 2) * len(ordered)
                assert 100 * bisect_right(ordered, value) >= (rank - 2) * len(ordered)
