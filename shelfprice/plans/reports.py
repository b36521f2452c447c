"""Page reports: the inflation analysis, the dashboard and the run-log page.

Each report is a set of named sections (DataFrames) built from shared
intermediates, so one price panel, one set of endpoint changes and one set of
change events feed every section that needs them. ``as_long_table`` stacks
the sections into one tidy DataFrame (section, row, metric, value, text) for
storage or display.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.operators import catalog as cat
from shelfprice.operators import inflation as infl
from shelfprice.operators import panel as pnl
from shelfprice.operators import runs
from shelfprice.session import materialize

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def inflation_sections(
    shelf_rows: DataFrame, members: Sequence[str] | None = None, pattern: str = "", series_names: int = 3, top_n: int = 10
) -> dict[str, DataFrame]:
    """Every section of the inflation page over the pooled price panel.

    The page has a dozen sections over one panel; the panel is written once as
    a narrow Parquet table (sorted by extraction time within files, so the
    first/last-date filters can skip row groups) and every section reads that
    instead of deriving it from the raw table again. So are the changes between
    the first and last date and the single price changes, which several sections share.
    """
    panel = materialize(pnl.price_panel(shelf_rows).sortWithinPartitions("fecha_extraccion"), "inflation-panel")
    changes = materialize(infl.endpoint_changes(panel), "endpoint-changes")
    events = materialize(infl.price_change_events(panel), "change-events")
    calendar = pnl.snapshot_calendar(panel)
    variation = infl.category_variation(panel)
    listed = infl.basket_member_list(panel, members)
    series = infl.basket_series(infl.basket_rows(panel, listed))
    n_members = len(members) if members is not None else len(listed)
    history = infl.search_history(panel, pattern)
    return {
        "kpis": infl.inflation_kpis(panel),
        "price_index": infl.price_index(panel),
        "basket_series": series,
        "basket_kpis": infl.basket_kpis(series, n_members),
        "category_leaders": infl.category_leaders(variation),
        "top_movers": infl.top_movers(changes, top_n),
        "movement_distribution": infl.movement_distribution(changes),
        "change_histogram": infl.change_histogram(changes),
        "category_stats": infl.category_stats(panel),
        "changes_per_day": infl.changes_per_day(events, calendar),
        "most_changed_products": infl.most_changed_products(events, top_n),
        "most_changed_categories": infl.most_changed_categories(events, top_n),
        "history_series": infl.first_n_series(history, series_names),
    }


def dashboard_sections(
    shelf_rows: DataFrame,
    store: str | None = None,
    pattern: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    lo: float | None = None,
    hi: float | None = None,
    bins: int = 20,
) -> dict[str, DataFrame]:
    """Every section of the dashboard over the (filtered) latest snapshot."""
    latest = cat.latest_rows(shelf_rows)
    rows = cat.filter_facets(cat.search_products(cat.scope_store(latest, store), pattern), brand, category)
    if lo is not None or hi is not None:
        rows = cat.filter_price_range(rows, lo, hi)
    return {
        "price_summary": cat.price_summary(rows),
        "price_histogram": cat.price_histogram(rows, bins),
        "most_expensive": cat.most_expensive(rows),
        "first_rows": rows.orderBy("id").limit(100).select("id", "nombre", "precio", "marca"),
        "brands": cat.facet_values(latest, "marca", 49),
        "categories": cat.facet_values(latest, "categoria", 49),
    }


def run_log_sections(run_log: DataFrame, **filters) -> dict[str, DataFrame]:
    """Every section of the run-log page: headline over all lines, the rest over the filtered lines."""
    filtered = runs.filter_runs(run_log, **filters)
    return {
        "run_kpis": runs.run_kpis(run_log),
        "by_type": runs.run_counts(filtered, "tipo_ejecucion"),
        "by_status": runs.run_counts(filtered, "estado"),
        "recent_runs": runs.recent_runs(filtered, 100),
        "run_series": runs.run_series(filtered),
    }


def as_long_table(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack report sections into (section, row, metric, value, text).

    Every column of every row is one metric, with numeric values in ``value`` and
    all values in ``text``. ``row`` tells a section's rows apart and grows in
    their order, with gaps, so each section can be rebuilt from the table.
    """
    parts = []
    for name, df in sections.items():
        cells = [
            F.struct(
                F.lit(f.name).alias("metric"),
                (F.col(f.name) if isinstance(f.dataType, _NUMERIC) else F.lit(None)).cast("double").alias("value"),
                F.col(f.name).cast("string").alias("text"),
            )
            for f in df.schema.fields
        ]
        rows = df.select(F.monotonically_increasing_id().alias("row"), F.array(*cells).alias("cells"))
        parts.append(rows.select(F.lit(name).alias("section"), "row", F.inline("cells")))
    return reduce(DataFrame.unionByName, parts)
