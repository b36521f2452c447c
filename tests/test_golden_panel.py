"""Inflation measures on a hand-checkable panel: every expected value can be worked out by hand."""

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import inflation as infl
from shelfprice.operators import panel as pnl
from tests.golden import golden_shelf


@pytest.fixture(scope="module")
def panel(spark):
    return pnl.price_panel(golden_shelf(spark))


def approx(x):
    return pytest.approx(x, rel=1e-4)


def test_price_index(panel):
    rows = infl.price_index(panel).orderBy("snapshot_date").collect()
    assert [r.mean_price for r in rows] == [400, 265, 440]
    assert [r.price_index for r in rows] == [100, approx(66.25), approx(110)]
    assert rows[0].price_index == 100.0
    assert [r.n_rows for r in rows] == [5, 4, 5]
    assert rows[0].daily_change_pct == 0.0 and rows[2].daily_change_pct == pytest.approx(66.0377, abs=1e-4)


def test_kpis(panel):
    k = infl.inflation_kpis(panel).first()
    assert k.daily_change_pct == pytest.approx(66.0377, abs=1e-4)
    assert k.weekly_change_pct == 0.0 and k.monthly_change_pct == 0.0
    assert k.cumulative_change_pct == approx(10) and k.index_base_100 == approx(110)
    assert (k.current_mean, k.previous_mean, k.n_rows, k.n_dates) == (440, 265, 5, 3)


def test_endpoint_changes_and_distribution(panel):
    ch = {r.name_key: r.change_pct for r in infl.endpoint_changes(panel).collect()}
    assert ch == {"leche": approx(21), "arroz": approx(-10), "sal": approx(0.1)}
    d = infl.movement_distribution(infl.endpoint_changes(panel)).first()
    assert (d.n_up, d.n_down, d.n_flat, d.n_total) == (1, 1, 1, 3)


def test_category_variation(panel):
    v = {r.categoria: r.change_pct for r in infl.category_variation(panel).collect()}
    assert v == {"Lacteos": approx(21), "Almacen": pytest.approx(-1.5833, abs=1e-4), "Bebidas": None}
    ranks = [r.categoria for r in infl.category_variation(panel).orderBy("rank_no").collect()]
    assert ranks == ["Lacteos", "Almacen", "Bebidas"]


def test_change_events(panel):
    ev = sorted((str(r.snapshot_date), r.name_key) for r in infl.price_change_events(panel).collect())
    assert ev == [("2024-01-02", "leche"), ("2024-01-02", "pan"), ("2024-01-05", "arroz"), ("2024-01-05", "leche")]
    per_day = {str(r.snapshot_date): r.n_changes for r in infl.changes_per_day(infl.price_change_events(panel), pnl.snapshot_calendar(panel)).collect()}
    assert per_day == {"2024-01-02": 2, "2024-01-05": 2}
    top = [(r.name_key, r.n_changes) for r in infl.most_changed_products(infl.price_change_events(panel)).orderBy("rank_no").collect()]
    assert top == [("leche", 2), ("pan", 1), ("arroz", 1)]
    cats = [(r.categoria, r.n_changes) for r in infl.most_changed_categories(infl.price_change_events(panel)).orderBy("rank_no").collect()]
    assert cats == [("Lacteos", 2), ("Almacen", 1)]


def test_basket(panel):
    members = ["leche", "arroz", "sal"]
    series = infl.basket_series(infl.basket_rows(panel, members))
    assert [r.total for r in series.orderBy("snapshot_date").collect()] == [1300, 310, 1302]
    k = infl.basket_kpis(series, len(members)).first()
    assert k.prev_change_pct == approx(320) and k.cumulative_change_pct == pytest.approx(0.1538, abs=1e-4) and k.n_members == 3


def test_category_stats(panel):
    s = {r.categoria: r for r in infl.category_stats(panel).collect()}
    assert s["Limpieza"].mean_price == 848 and s["Limpieza"].std_price is None
    assert s["Bebidas"].mean_price == 700 and s["Bebidas"].std_price == 0
    assert s["Almacen"].mean_price == approx(516.2) and s["Almacen"].n_prices == 5
    assert s["Lacteos"].mean_price == pytest.approx(110.3333, abs=1e-4)
    assert s["Lacteos"].std_price == pytest.approx(10.5040, abs=1e-4)
    assert "" not in s


def test_scaling_prices_keeps_index(spark, panel):
    scaled = panel.withColumn("precio", F.col("precio") * 3)
    a = [r.price_index for r in infl.price_index(panel).orderBy("snapshot_date").collect()]
    b = [r.price_index for r in infl.price_index(scaled).orderBy("snapshot_date").collect()]
    assert a == pytest.approx(b)


def test_results_survive_repartitioning(panel):
    base = sorted(tuple(r) for r in infl.price_change_events(panel).collect())
    shuffled = sorted(tuple(r) for r in infl.price_change_events(panel.repartition(7, "id")).collect())
    assert base == shuffled


@pytest.mark.parametrize("n_dates,weekly_set,monthly_set", [(6, False, False), (7, True, False), (29, True, False), (30, True, True)])
def test_weekly_and_monthly_need_7_and_30_snapshots(spark, n_dates, weekly_set, monthly_set):
    import datetime as dt
    from decimal import Decimal

    from tests.golden import SHELF_SCHEMA

    # made-up panel: one product whose price rises by 1 on every snapshot date
    rows = []
    for i in range(n_dates):
        ts = dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=2 * i)
        rows.append((i + 1, "p", "p", "", "", "", "main", Decimal(100 + i), None, None, None, 1, True, None, "[]", ts,
                     None, ts.replace(tzinfo=dt.timezone.utc)))
    k = infl.inflation_kpis(pnl.price_panel(spark.createDataFrame(rows, SHELF_SCHEMA))).first()
    last = 100 + n_dates - 1
    assert (k.weekly_change_pct != 0.0) == weekly_set
    assert (k.monthly_change_pct != 0.0) == monthly_set
    if weekly_set:
        assert k.weekly_change_pct == approx((last - (last - 6)) / (last - 6) * 100)
    if monthly_set:
        assert k.monthly_change_pct == approx((last - (last - 29)) / (last - 29) * 100)


def test_histogram_edges_example(spark):
    from shelfprice.operators.catalog import price_histogram

    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0)], "id long, precio double")
    rows = price_histogram(df, 2).orderBy("bin_no").collect()
    assert [(r.bin_low, r.bin_high, r.n) for r in rows] == [(-0.01, 5.0, 2), (5.0, 10.0, 1)]
    assert [r.label for r in rows] == ["$0-$5", "$5-$10"]


def test_store_coverage(panel):
    rows = [(str(r.snapshot_date), r.n_listed, r.n_new, r.n_delisted)
            for r in infl.store_coverage(panel).orderBy("snapshot_date").collect()]
    assert rows == [("2024-01-01", 5, None, None), ("2024-01-02", 4, 0, 1), ("2024-01-05", 5, 2, 1)]


def test_price_volatility(panel):
    got = {r.name_key: (r.n_changes, r.mean_abs_change_pct) for r in infl.price_volatility(infl.price_change_events(panel)).collect()}
    assert got == {"leche": (2, approx(10.0)), "pan": (1, None), "arroz": (1, approx(10.0))}
