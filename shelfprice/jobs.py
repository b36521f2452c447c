"""Ready-to-run jobs: each reads the stored tables from a folder and returns one result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet`` (see ``shelfprice.sources.tables``), and returns a lazy
DataFrame. Parameters that a page or a run would choose are keyword arguments
with the defaults the application uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import catalog as cat
from shelfprice.operators import categories, cleaning, drivers, fill, identity, monthly, offers, percentiles, price_paths, spells
from shelfprice.operators import extract as ext
from shelfprice.operators import history as hist
from shelfprice.operators import inflation as infl
from shelfprice.operators import panel as pnl
from shelfprice.operators import runs
from shelfprice.plans import product_table, refresh, reports
from shelfprice.session import new_output_dir
from shelfprice.streaming import alerts, ingest
from shelfprice.sources import documents as docs
from shelfprice.sources import product_table as ptable
from shelfprice.sources import run_log as run_log_io
from shelfprice.sources import snapshot_files as snap
from shelfprice.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.price_panel(read_table(spark, data_dir, "shelf_rows"))


# --- panel -----------------------------------------------------------------


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot date and match key of every product-table row."""
    return pnl.normalize_observations(read_table(spark, data_dir, "shelf_rows"))


def dedup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per store-day, name, category and subcategory."""
    return pnl.dedup_snapshot(read_table(spark, data_dir, "shelf_rows"))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered snapshot dates."""
    return pnl.snapshot_calendar(_panel(spark, data_dir))


# --- inflation -------------------------------------------------------------


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date mean price, base-100 index, daily change and row count."""
    return infl.price_index(_panel(spark, data_dir))


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily mean price and base-100 index."""
    return infl.store_price_index(_panel(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category daily mean price and base-100 index."""
    return infl.category_price_index(_panel(spark, data_dir))


def store_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and dearest store per name and date, and the price gap between them."""
    return infl.store_price_gap(_panel(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and date, names listed, newly listed and delisted."""
    return infl.store_coverage(_panel(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Per name, the number and mean size of adjacent-date price changes."""
    return infl.price_volatility(infl.price_change_events(_panel(spark, data_dir)), n)


def inflation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline inflation figures."""
    return infl.inflation_kpis(_panel(spark, data_dir))


def endpoint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last price change of every name present on both dates."""
    return infl.endpoint_changes(_panel(spark, data_dir))


def movement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many names rose, fell or stayed flat."""
    return infl.movement_distribution(infl.endpoint_changes(_panel(spark, data_dir)))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent-date price change events."""
    return infl.price_change_events(_panel(spark, data_dir))


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per date after the first."""
    panel = _panel(spark, data_dir)
    return infl.changes_per_day(infl.price_change_events(panel), pnl.snapshot_calendar(panel))


def most_changed_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Names with the most change events."""
    return infl.most_changed_products(infl.price_change_events(_panel(spark, data_dir)), n)


def most_changed_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Categories with the most change events."""
    return infl.most_changed_categories(infl.price_change_events(_panel(spark, data_dir)), n)


def category_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last change of each category's mean price."""
    return infl.category_variation(_panel(spark, data_dir))


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading and trailing categories."""
    return infl.category_leaders(infl.category_variation(_panel(spark, data_dir)))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per category."""
    return infl.category_stats(_panel(spark, data_dir))


def default_basket(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most observed names."""
    return infl.default_basket(_panel(spark, data_dir), n)


def basket_rows(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None) -> DataFrame:
    """Rows of the basket's products."""
    return infl.basket_rows(_panel(spark, data_dir), members)


def basket_series(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None) -> DataFrame:
    """Basket total, mean and count per date."""
    return infl.basket_series(infl.basket_rows(_panel(spark, data_dir), members))


def basket_kpis(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None) -> DataFrame:
    """Basket headline figures."""
    panel = _panel(spark, data_dir)
    listed = infl.basket_member_list(panel, members)
    series = infl.basket_series(infl.basket_rows(panel, listed))
    return infl.basket_kpis(series, len(members) if members is not None else len(listed))


def top_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Largest and smallest first-to-last changes."""
    return infl.top_movers(infl.endpoint_changes(_panel(spark, data_dir)), n)


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of first-to-last changes."""
    return infl.change_histogram(infl.endpoint_changes(_panel(spark, data_dir)))


def search_history(spark: SparkSession, data_dir: str, pattern: str = "", literal: bool = False) -> DataFrame:
    """Dated rows whose name matches a pattern (all dated rows for an empty pattern)."""
    return infl.search_history(_panel(spark, data_dir), pattern, literal)


def first_n_series(spark: SparkSession, data_dir: str, pattern: str = "", n: int = 3) -> DataFrame:
    """History series of the first few names found."""
    return infl.first_n_series(infl.search_history(_panel(spark, data_dir), pattern), n)


# --- catalog and history -----------------------------------------------------



def _shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_rows")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the most recent snapshot date."""
    return cat.latest_snapshot(_shelf(spark, data_dir))


def scan_products(spark: SparkSession, data_dir: str, store: str | None = None, day: str | None = None) -> DataFrame:
    """Product-table rows of a store and/or a UTC day."""
    return cat.scan_products(_shelf(spark, data_dir), store, day)


def catalog_table(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Tabular view of the latest snapshot."""
    return cat.catalog_table(cat.latest_rows(_shelf(spark, data_dir)), n)


def scope_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A preferred store's rows, or all rows when it has none."""
    return cat.scope_store(_shelf(spark, data_dir), store).select("id", "tienda")


def search_products(spark: SparkSession, data_dir: str, pattern: str = "", literal: bool = False) -> DataFrame:
    """Rows whose name matches a pattern."""
    return cat.search_products(_shelf(spark, data_dir), pattern, literal).select("id", "nombre")


def filter_facets(spark: SparkSession, data_dir: str, brand: str | None = None, category: str | None = None) -> DataFrame:
    """Rows of a brand and/or a category."""
    return cat.filter_facets(_shelf(spark, data_dir), brand, category).select("id", "marca", "categoria")


def filter_price_range(spark: SparkSession, data_dir: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows priced within a range."""
    rows = _shelf(spark, data_dir).select("id", F.col("precio").cast("double").alias("precio"))
    return cat.filter_price_range(rows, lo, hi)


def with_previous_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rows with their product's previous price."""
    shelf = _shelf(spark, data_dir)
    latest = cat.latest_rows(shelf).select("id", "product_id", "precio")
    return hist.with_previous_price(latest, hist.history_rows(shelf))


def filter_movement(spark: SparkSession, data_dir: str, direction: str = "flat") -> DataFrame:
    """Latest rows moving up, down or flat."""
    return cat.filter_movement(with_previous_price(spark, data_dir), direction).select("id", "change_pct")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered history of every product id."""
    return hist.product_history(_shelf(spark, data_dir))


def price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous history row."""
    return hist.price_deltas(hist.product_history(_shelf(spark, data_dir)))


def latest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change of every product id with a trend label."""
    return hist.latest_delta(hist.history_rows(_shelf(spark, data_dir)))


def catalog_browse(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    pattern: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    direction: str | None = None,
    n: int = 52,
) -> DataFrame:
    """Cards of the catalog page."""
    return cat.catalog_cards(_shelf(spark, data_dir), store, pattern, brand, category, direction, n)


def _dashboard_rows(spark, data_dir, store=None, pattern=None, brand=None, category=None, lo=None, hi=None):
    rows = cat.latest_rows(_shelf(spark, data_dir))
    rows = cat.filter_facets(cat.search_products(cat.scope_store(rows, store), pattern), brand, category)
    if lo is not None or hi is not None:
        rows = cat.filter_price_range(rows, lo, hi)
    return rows


def price_summary(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Row count and price range of the (filtered) latest snapshot."""
    return cat.price_summary(_dashboard_rows(spark, data_dir, **filters))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 20, **filters) -> DataFrame:
    """Price histogram of the (filtered) latest snapshot."""
    return cat.price_histogram(_dashboard_rows(spark, data_dir, **filters), bins)


def most_expensive(spark: SparkSession, data_dir: str, n: int = 10, **filters) -> DataFrame:
    """Most expensive rows of the (filtered) latest snapshot."""
    return cat.most_expensive(_dashboard_rows(spark, data_dir, **filters), n)


def facet_values(spark: SparkSession, data_dir: str, column: str = "marca", limit: int | None = None) -> DataFrame:
    """Sorted distinct values of a filter list (latest-snapshot brands or categories, or run-log columns)."""
    if column in ("marca", "categoria"):
        source = cat.latest_rows(_shelf(spark, data_dir))
    else:
        source = read_table(spark, data_dir, "run_log")
    return cat.facet_values(source, column, limit)


def derive_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-style and listing-style ids of every row."""
    return cat.derive_product_ids(_shelf(spark, data_dir))


# --- run log -------------------------------------------------------------------


def _run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log headline over all lines."""
    return runs.run_kpis(_run_log(spark, data_dir))


def filter_runs(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Run-log lines by type, status, date and product count (dates default to the 7 latest)."""
    return runs.filter_runs(_run_log(spark, data_dir), **filters)


def run_counts(spark: SparkSession, data_dir: str, by: str = "tipo_ejecucion", **filters) -> DataFrame:
    """Filtered lines counted by run type or status."""
    return runs.run_counts(runs.filter_runs(_run_log(spark, data_dir), **filters), by)


def recent_runs(spark: SparkSession, data_dir: str, n: int | None = 100, **filters) -> DataFrame:
    """Most recent filtered lines."""
    return runs.recent_runs(runs.filter_runs(_run_log(spark, data_dir), **filters), n)


def run_series(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Per-run product count and duration."""
    return runs.run_series(runs.filter_runs(_run_log(spark, data_dir), **filters))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log line of each refresh run measured from its fetches."""
    return runs.run_metrics(runs.run_records_from_responses(read_table(spark, data_dir, "responses")))


def append_run_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the run-log lines to a CSV log (a new one by default) and read the log back."""
    target = log_dir or f"{new_output_dir(spark, 'run-log')}/logs"
    run_log_io.append_runs(_run_log(spark, data_dir), target)
    return run_log_io.read_log_lines(spark, target)


# --- snapshot files and the product table -----------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated observation rows of every readable snapshot file."""
    return snap.read_snapshot_files(_files(spark, data_dir))


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-file records in the typed observation schema."""
    return snap.conform_products(_files(spark, data_dir))


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per product id over all snapshot files."""
    return snap.merge_catalog(snap.read_snapshot_files(_files(spark, data_dir)))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observations from the product table, or from the snapshot files when it is empty."""
    return pnl.load_panel(_shelf(spark, data_dir), snap.read_snapshot_files(_files(spark, data_dir)))


def write_snapshot_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every store-day of the product table as a JSON envelope file; returns what was written."""
    target = out_dir or new_output_dir(spark, "snapshots")
    envelopes = snap.snapshot_envelopes(_shelf(spark, data_dir), f"{target}/output")
    written = docs.write_lists(envelopes, f"{target}/_manifest")
    return written.select("tienda", "snapshot_date", "path", "total_productos")


def append_products(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the snapshot-file observations to a product table (a new one by default); returns the appended rows."""
    target = table_dir or f"{new_output_dir(spark, 'product-table')}/productos"
    before = ptable.next_id(spark, target)
    ptable.append_products(snap.snapshot_rows_for_table(_files(spark, data_dir)).drop("path", "pos"), target)
    return ptable.read_product_table(spark, target).where(F.col("id") >= F.lit(before))


def clean_product_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one credible price per store, day and product; returns every row's reason for being set aside, if any."""
    return product_table.clean_product_table(_shelf(spark, data_dir), out_dir or new_output_dir(spark, "clean-table"))


def price_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each product's periods of unchanged price as a price history table and read it back."""
    target = out_dir or new_output_dir(spark, "price-history")
    periods = price_paths.price_periods(cleaning.kept_prices(_shelf(spark, data_dir)))
    periods.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price cut, what it is worth against the 30 days before, and when the old price returned."""
    return price_paths.price_cuts(cleaning.kept_prices(_shelf(spark, data_dir)))


def shelf_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken spells of each product on each store's shelf."""
    return spells.shelf_spells(_shelf(spark, data_dir))


def monthly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of like-for-like products."""
    return monthly.monthly_inflation(cleaning.kept_prices(_shelf(spark, data_dir)))


def price_percentiles(spark: SparkSession, data_dir: str, first_date=None, last_date=None, summary_dir: str | None = None) -> DataFrame:
    """Low, typical and high price per category in a period, from daily summaries kept in ``summary_dir``."""
    summaries = percentiles.add_summaries(spark, _shelf(spark, data_dir), summary_dir or new_output_dir(spark, "price-summaries"))
    return percentiles.price_percentiles(summaries, first_date, last_date)


def stable_product_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product table with a key that tells products apart; returns every row's id and key."""
    target = f"{out_dir or new_output_dir(spark, 'keyed-table')}/productos"
    identity.with_product_key(_shelf(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("id", "product_key")


def fill_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product table with blank categories filled from product names; returns the rows that had a blank."""
    target = f"{out_dir or new_output_dir(spark, 'filled-table')}/productos"
    fill.fill_categories(_shelf(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).where("category_filled").select("id", "categoria", "subcategoria")


def backfill_extraction_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing extraction times from the insert time and write the whole table to a new location."""
    target = out_dir or f"{new_output_dir(spark, 'backfill')}/productos"
    ptable.backfill_extracted_at(_shelf(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("id", "fecha_extraccion")


# --- comparisons between stores and dates ------------------------------------


def cheaper_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product on the shelf now, the cheapest offer of the same product in another store."""
    return offers.cheaper_elsewhere(cat.latest_snapshot(_shelf(spark, data_dir)))


def price_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each move of the mean price comes from prices, and how much from the catalog."""
    return drivers.price_change_drivers(_panel(spark, data_dir))


# --- extraction from fetched documents --------------------------------------


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def sitemap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations of the fetched product sitemaps."""
    return ext.sitemap_urls(_responses(spark, data_dir))


def product_frontier(spark: SparkSession, data_dir: str, cap: int | None = ext.PRODUCT_CAP) -> DataFrame:
    """Per run, the product pages to fetch."""
    return ext.product_frontier(ext.sitemap_urls(_responses(spark, data_dir)), cap)


def names_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of the frontier's product URLs."""
    return ext.names_from_urls(product_frontier(spark, data_dir))


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU and slug of the frontier's product URLs."""
    return ext.product_keys(product_frontier(spark, data_dir))


def extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price observation per fetched product page."""
    return ext.extract_offers(_responses(spark, data_dir))


def resolve_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image URL of every fetched product page."""
    return ext.resolve_images(_responses(spark, data_dir))


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department of every fetched product page from the category lookups."""
    return ext.enrich_category(_responses(spark, data_dir), read_table(spark, data_dir, "category_lookups"))


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-page observations with looked-up categories."""
    return ext.extract_details(_responses(spark, data_dir), read_table(spark, data_dir, "category_lookups"))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the listing pages' gallery cards."""
    return ext.extract_listings(ext.gallery_cards(_responses(spark, data_dir)))


def parse_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of the listing cards' price texts."""
    return ext.parse_price_text(ext.gallery_cards(_responses(spark, data_dir)))


# --- refresh runs and categories ---------------------------------------------


def latest_run(responses: DataFrame) -> int:
    """The run with the latest first fetch (ties: the greater run id)."""
    top = refresh.run_info(responses).orderBy(F.col("first_fetch").desc(), F.col("run_id").desc()).select("run_id").first()
    if top is None:
        raise ValueError("no refresh runs in the responses")
    return top["run_id"]


def refresh_products(spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Refresh one run (the latest by default) into its store-day snapshot, the product table and the log."""
    responses = _responses(spark, data_dir)
    run = run_id if run_id is not None else latest_run(responses)
    targets = refresh.RefreshTargets.under(out_dir or new_output_dir(spark, "refresh"))
    return refresh.run_refresh_products(responses, run, targets)


def full_refresh(spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Full refresh of one run (the latest by default): categories, products and one log line."""
    responses = _responses(spark, data_dir)
    run = run_id if run_id is not None else latest_run(responses)
    targets = refresh.RefreshTargets.under(out_dir or new_output_dir(spark, "refresh"))
    line = refresh.run_full_refresh(responses, read_table(spark, data_dir, "category_trees"), run, targets)
    return line.select(
        F.col("fecha").alias("run_date"),
        F.col("hora").alias("run_time"),
        F.col("tipo_ejecucion").alias("run_type"),
        F.col("cantidad_productos").alias("n_products"),
        F.col("productos_unicos").alias("n_unique"),
        F.col("categorias_procesadas").alias("n_categories"),
        F.col("paginas_procesadas").alias("n_pages"),
        F.col("duracion_segundos").alias("duration_s"),
        F.col("estado").alias("status"),
        "error",
    )


def refresh_all_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every store-day from all stored responses in one pass; returns the written snapshots."""
    targets = refresh.RefreshTargets.under(out_dir or new_output_dir(spark, "refresh"))
    return refresh.run_all_refreshes(_responses(spark, data_dir), targets)


def refresh_categories(spark: SparkSession, data_dir: str, at: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Categories-only run: the leaf list of the tree valid at ``at`` (default: the latest tree)."""
    targets = refresh.RefreshTargets.under(out_dir or new_output_dir(spark, "refresh"))
    return refresh.run_refresh_categories(read_table(spark, data_dir, "category_trees"), targets, at)


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of every fetched category tree."""
    return categories.flatten_categories(read_table(spark, data_dir, "category_trees"))


def write_category_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest good tree's leaves as one JSON document and read it back."""
    target = out_dir or new_output_dir(spark, "categories")
    leaves = categories.category_list(read_table(spark, data_dir, "category_trees"))
    return refresh.write_category_list(leaves, f"{target}/categorias.json")


# --- continuous ingest -------------------------------------------------------


def stream_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored responses through the continuous ingest and return the current store-day snapshots."""
    state = ingest.IngestState(state_dir or new_output_dir(spark, "ingest"))
    return ingest.run_to_completion(spark, data_dir, state, glob="responses.parquet")


def price_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored responses through the price watch and return every alert: price drops and prices long unconfirmed."""
    state = state_dir or new_output_dir(spark, "alerts")
    query = alerts.start(ingest.read_responses(spark, data_dir, "responses.parquet"), state)
    query.awaitTermination()
    return alerts.read_alerts(spark, state)


# --- page reports --------------------------------------------------------------


def inflation_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The whole inflation analysis as one long table of sections."""
    return reports.as_long_table(reports.inflation_sections(_shelf(spark, data_dir), **options))


def dashboard_report(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """The dashboard over the latest snapshot as one long table of sections."""
    return reports.as_long_table(reports.dashboard_sections(_shelf(spark, data_dir), **filters))


def run_log_report(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """The run-log page as one long table of sections."""
    return reports.as_long_table(reports.run_log_sections(_run_log(spark, data_dir), **filters))
