"""Catalog and history views against the same results stated in SQL over the sf0.01 tables."""

import pytest

from shelfprice import jobs
from shelfprice.operators import catalog as cat
from shelfprice.operators import history as hist
from tests.compare import assert_same, duck

CASES = [
    ("latest_snapshot", jobs.latest_snapshot, cat.LATEST_SNAPSHOT_SQL, ["id"]),
    ("catalog_table", jobs.catalog_table, cat.CATALOG_TABLE_SQL, ["id"]),
    ("scan_products", jobs.scan_products, cat.SCAN_PRODUCTS_SQL, ["id"]),
    ("scope_store", jobs.scope_store, cat.SCOPE_STORE_SQL, ["id"]),
    ("search_products", jobs.search_products, cat.SEARCH_PRODUCTS_SQL, ["id"]),
    ("filter_facets", jobs.filter_facets, cat.FILTER_FACETS_SQL, ["id"]),
    ("filter_price_range", jobs.filter_price_range, cat.FILTER_PRICE_RANGE_SQL, ["id"]),
    ("with_previous_price", jobs.with_previous_price, cat.WITH_PREVIOUS_PRICE_SQL, ["id"]),
    ("filter_movement", jobs.filter_movement, cat.FILTER_MOVEMENT_SQL, ["id"]),
    ("product_history", jobs.product_history, hist.PRODUCT_HISTORY_SQL, ["id"]),
    ("price_deltas", jobs.price_deltas, hist.PRICE_DELTAS_SQL, ["id"]),
    ("latest_delta", jobs.latest_delta, hist.LATEST_DELTA_SQL, ["product_id"]),
    ("catalog_browse", jobs.catalog_browse, cat.CATALOG_BROWSE_SQL, ["id"]),
    ("price_summary", jobs.price_summary, cat.PRICE_SUMMARY_SQL, None),
    ("price_histogram", jobs.price_histogram, cat.PRICE_HISTOGRAM_SQL, ["bin_no"]),
    ("most_expensive", jobs.most_expensive, cat.MOST_EXPENSIVE_SQL, ["rank_no"]),
    ("facet_values", jobs.facet_values, cat.FACET_VALUES_SQL, ["pos"]),
    ("derive_product_ids", jobs.derive_product_ids, cat.DERIVE_PRODUCT_IDS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), duck(sf001), sql, key=key)


def test_filters_with_parameters(spark, sf001):
    con = duck(sf001)
    day = con.sql("SELECT CAST(max(fecha_extraccion) AS DATE) FROM shelf_rows").fetchall()[0][0]
    store = con.sql("SELECT min(tienda) FROM shelf_rows").fetchall()[0][0]
    assert_same(jobs.scan_products(spark, sf001, store=store, day=str(day)), con,
                f"SELECT * FROM shelf_rows WHERE tienda = '{store}' AND CAST(fecha_extraccion AS DATE) = DATE '{day}'",
                key=["id"])
    assert_same(jobs.scope_store(spark, sf001, store=store), con,
                f"SELECT id, tienda FROM shelf_rows WHERE tienda = '{store}'", key=["id"])
    assert_same(jobs.scope_store(spark, sf001, store="no-such-store"), con, "SELECT id, tienda FROM shelf_rows", key=["id"])
    brand = con.sql("SELECT min(marca) FROM shelf_rows WHERE marca <> ''").fetchall()[0][0]
    assert_same(jobs.filter_facets(spark, sf001, brand=brand, category=""), con,
                f"SELECT id, marca, categoria FROM shelf_rows WHERE marca = '{brand}' AND categoria = ''", key=["id"])
    assert_same(jobs.search_products(spark, sf001, pattern="LECHE"), con,
                "SELECT id, nombre FROM shelf_rows WHERE regexp_matches(lower(nombre), 'leche')", key=["id"])
    assert_same(jobs.filter_price_range(spark, sf001, lo=100.0, hi=1000.0), con,
                "SELECT id, CAST(precio AS DOUBLE) AS precio FROM shelf_rows WHERE precio BETWEEN 100 AND 1000", key=["id"])


def test_category_facets_with_limit(spark, odd_dir):
    sql = f"""
    WITH {cat.LATEST_SQL}
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS pos, v AS facet_value
    FROM (SELECT DISTINCT categoria AS v FROM latest WHERE categoria IS NOT NULL) ORDER BY v LIMIT 49
    """
    assert_same(jobs.facet_values(spark, odd_dir, column="categoria", limit=49), duck(odd_dir), sql, key=["pos"])
