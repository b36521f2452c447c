"""Inflation measures against the same results stated in SQL over the sf0.01 tables."""

import pytest

from shelfprice import jobs
from shelfprice.operators import inflation as infl
from tests.compare import assert_same, duck

CASES = [
    ("price_index", jobs.price_index, infl.PRICE_INDEX_SQL, ["snapshot_date"]),
    ("store_price_index", jobs.store_price_index, infl.STORE_PRICE_INDEX_SQL, ["tienda", "snapshot_date"]),
    ("category_price_index", jobs.category_price_index, infl.CATEGORY_PRICE_INDEX_SQL, ["categoria", "snapshot_date"]),
    ("store_price_gap", jobs.store_price_gap, infl.STORE_PRICE_GAP_SQL, ["snapshot_date", "name_key"]),
    ("store_coverage", jobs.store_coverage, infl.STORE_COVERAGE_SQL, ["tienda", "snapshot_date"]),
    ("price_volatility", jobs.price_volatility, infl.PRICE_VOLATILITY_SQL, ["name_key"]),
    ("snapshot_calendar", jobs.snapshot_calendar, infl.SNAPSHOT_CALENDAR_SQL, ["snapshot_date"]),
    ("inflation_kpis", jobs.inflation_kpis, infl.INFLATION_KPIS_SQL, None),
    ("endpoint_changes", jobs.endpoint_changes, infl.ENDPOINT_CHANGES_SQL, ["name_key"]),
    ("movement_distribution", jobs.movement_distribution, infl.MOVEMENT_DISTRIBUTION_SQL, None),
    ("price_change_events", jobs.price_change_events, infl.PRICE_CHANGE_EVENTS_SQL, ["snapshot_date", "name_key"]),
    ("changes_per_day", jobs.changes_per_day, infl.CHANGES_PER_DAY_SQL, ["snapshot_date"]),
    ("most_changed_products", jobs.most_changed_products, infl.MOST_CHANGED_PRODUCTS_SQL, ["rank_no"]),
    ("most_changed_categories", jobs.most_changed_categories, infl.MOST_CHANGED_CATEGORIES_SQL, ["rank_no"]),
    ("category_variation", jobs.category_variation, infl.CATEGORY_VARIATION_SQL, ["categoria"]),
    ("category_leaders", jobs.category_leaders, infl.CATEGORY_LEADERS_SQL, ["list_name", "rank_no"]),
    ("category_stats", jobs.category_stats, infl.CATEGORY_STATS_SQL, ["categoria"]),
    ("default_basket", jobs.default_basket, infl.DEFAULT_BASKET_SQL, ["rank_no"]),
    ("basket_rows", jobs.basket_rows, infl.BASKET_ROWS_SQL, ["id"]),
    ("basket_series", jobs.basket_series, infl.BASKET_SERIES_SQL, ["snapshot_date"]),
    ("basket_kpis", jobs.basket_kpis, infl.BASKET_KPIS_SQL, None),
    ("top_movers", jobs.top_movers, infl.TOP_MOVERS_SQL, ["side", "rank_no"]),
    ("change_histogram", jobs.change_histogram, infl.CHANGE_HISTOGRAM_SQL, ["bin_start"]),
    ("search_history", jobs.search_history, infl.SEARCH_HISTORY_SQL, ["id"]),
    ("first_n_series", jobs.first_n_series, infl.FIRST_N_SERIES_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), duck(sf001), sql, key=key)


def test_search_with_a_pattern(spark, sf001):
    from shelfprice.operators.inflation import PANEL_SQL

    sql = f"""
    WITH {PANEL_SQL}
    SELECT id, snapshot_date, nombre, precio, categoria, marca FROM dpanel
    WHERE regexp_matches(name_key, 'leche|caf[eé]')
    """
    assert_same(jobs.search_history(spark, sf001, pattern="  LECHE|Caf[eé] "), duck(sf001), sql, key=["id"])
    first = f"""
    WITH h AS ({sql}),
    f AS (SELECT nombre, min(snapshot_date) AS d0 FROM h GROUP BY nombre),
    f2 AS (SELECT f.nombre, f.d0, (SELECT min(id) FROM h WHERE h.nombre = f.nombre AND h.snapshot_date = f.d0) AS i0 FROM f),
    r AS (SELECT nombre, CAST(row_number() OVER (ORDER BY d0, i0) AS INTEGER) AS name_rank FROM f2)
    SELECT h.id, h.snapshot_date, h.nombre, h.precio, r.name_rank FROM h JOIN r USING (nombre) WHERE r.name_rank <= 5
    """
    got = jobs.first_n_series(spark, sf001, pattern="leche|caf[eé]", n=5)
    assert_same(got, duck(sf001), first, key=["id"])
