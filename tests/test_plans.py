"""Plan checks: Python only where markup needs it, and no unpartitioned window over raw rows."""

import re

import pytest

from shelfprice import jobs
from shelfprice.operators.cleaning import screen_rows
from shelfprice.operators.identity import with_product_key

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose plans may run Python: the walkers of listing cards and of category trees, which nest to any depth.
PYTHON_ALLOWED = {"extract_listings", "parse_price_text", "flatten_categories"}

PLAN_JOBS = [
    "price_index", "store_price_index", "category_price_index", "store_price_gap", "store_coverage",
    "price_volatility", "inflation_kpis",
    "endpoint_changes", "movement_distribution", "price_change_events", "changes_per_day", "most_changed_products",
    "most_changed_categories", "category_variation", "category_leaders", "category_stats", "default_basket",
    "basket_rows", "basket_series", "basket_kpis", "top_movers", "change_histogram", "search_history",
    "first_n_series", "latest_snapshot", "catalog_table", "with_previous_price", "filter_movement", "price_deltas",
    "latest_delta", "catalog_browse", "price_summary", "price_histogram", "most_expensive", "facet_values",
    "sitemap_urls", "product_frontier", "names_from_urls", "product_keys", "extract_offers", "resolve_images",
    "enrich_category", "extract_details", "extract_listings", "parse_price_text", "flatten_categories",
    "read_snapshot_files", "conform_products", "merge_catalog", "load_panel", "run_kpis", "run_counts",
    "price_cuts", "shelf_spells",
]

AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject", "GlobalLimit",
              "LocalTableScan", "Window [sum", "Subquery")


def _tree(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows_over_raw_rows(tree: str):
    """Window nodes without partition keys whose subtree reaches a scan before any aggregate."""
    lines = tree.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if not line.lstrip(" :+-").startswith("Window ["):
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first = spec.split(",", 1)[0]
        # a partitioned window lists its partition keys first; an order key or the frame means none
        if not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first):
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            d = len(below) - len(below.lstrip(" :+-"))
            if d <= depth:
                break
            if any(a in below for a in AGGREGATES):
                break
            if "Scan" in below:
                bad.append(line.strip())
                break
    return bad


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_shape(spark, sf0001, name):
    tree = _tree(getattr(jobs, name)(spark, sf0001))
    if name not in PYTHON_ALLOWED:
        assert not [n for n in PYTHON_NODES if n in tree], tree
    assert not _unpartitioned_windows_over_raw_rows(tree), tree


def test_latest_day_filter_reaches_the_scan(spark, sf0001):
    tree = _tree(jobs.latest_snapshot(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(fecha_extraccion", tree), tree


def test_panel_scan_reads_only_needed_columns(spark, sf0001):
    tree = _tree(jobs.price_index(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", tree)
    assert schemas and all("imagen" not in s and "url" not in s for s in schemas), schemas


def test_detector_flags_a_window_over_raw_rows(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf0001}/shelf_rows.parquet").select(F.row_number().over(Window.orderBy("id")).alias("r"))
    assert _unpartitioned_windows_over_raw_rows(_tree(raw))


def test_screening_leaves_whole_rows_in_place(spark, sf001):
    tree = _tree(screen_rows(spark.read.parquet(f"{sf001}/shelf_rows.parquet")))
    assert "BroadcastHashJoin" in tree and "hashpartitioning" not in tree, tree


def test_cuts_sort_each_product_once(spark, sf0001):
    tree = _tree(jobs.price_cuts(spark, sf0001))
    assert len(re.findall(r"\bSort \[tienda", tree)) == 1, tree


def test_only_rows_without_a_number_meet_other_names(spark, sf0001):
    plan = with_product_key(spark.read.parquet(f"{sf0001}/shelf_rows.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Join LeftOuter"), plan
