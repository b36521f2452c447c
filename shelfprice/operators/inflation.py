"""Inflation measures over the price panel.

Every measure is built from three shared shapes: per-date means (a small
aggregate), the first/last-date match by ``name_key`` (one combinable
aggregate per key) and adjacent-date change events (per key and date first,
then a window over at most one row per date). None of them windows raw rows,
so a name that holds a large share of all rows never lands whole in one task.

Stores are pooled; callers filter by store first when they want one.
``pct(a, b)`` is ((b - a) / a) * 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import exact_mean, exact_sum
from shelfprice.functions.text import WHITESPACE_CHARS, WHITESPACE_CLASS, pct
from shelfprice.operators.panel import bounds_of, dated, on_days, snapshot_calendar

MOVE_THRESHOLD_PCT = 0.1
# A given basket list is broadcast up to this many names; a longer one is joined by shuffle.


def daily_means(panel: DataFrame) -> DataFrame:
    """Per snapshot date: mean of non-null prices (all rows, repeats and zeros included) and row count."""
    return dated(panel).groupBy("snapshot_date").agg(
        exact_mean("precio").alias("mean_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def price_index(panel: DataFrame) -> DataFrame:
    """Per date: mean price, base-100 index against the first date, change from the previous date, rows."""
    w = Window.orderBy("snapshot_date")
    first_mean = F.first("mean_price").over(w)
    prev_mean = F.lag("mean_price").over(w)
    is_first = F.row_number().over(w) == 1
    return daily_means(panel).select(
        "snapshot_date",
        "mean_price",
        F.when(first_mean.isNull() | (first_mean == 0), F.lit(None).cast("double"))
        .otherwise(F.col("mean_price") / first_mean * F.lit(100.0))
        .alias("price_index"),
        F.when(is_first, F.lit(0.0)).otherwise(pct(prev_mean, "mean_price")).alias("daily_change_pct"),
        "n_rows",
    )


def store_price_index(panel: DataFrame) -> DataFrame:
    """Per store and date: mean price, base-100 index against the store's first date, change, rows.

    The pooled index mixes stores whose catalogs differ; this one follows each
    store on its own. The window runs over the per-(store, date) aggregate, at
    most one row per date for each store.
    """
    means = dated(panel).groupBy("tienda", "snapshot_date").agg(
        exact_mean("precio").alias("mean_price"), F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("tienda").orderBy("snapshot_date")
    first_mean = F.first("mean_price").over(w)
    return means.select(
        "tienda",
        "snapshot_date",
        "mean_price",
        F.when(first_mean.isNull() | (first_mean == 0), F.lit(None).cast("double"))
        .otherwise(F.col("mean_price") / first_mean * F.lit(100.0))
        .alias("price_index"),
        F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(pct(F.lag("mean_price").over(w), "mean_price")).alias(
            "daily_change_pct"
        ),
        "n_rows",
    )


def category_price_index(panel: DataFrame) -> DataFrame:
    """Per non-empty category and date: mean price, base-100 index against the category's first date, rows.

    Follows category inflation over time; the window runs over the
    per-(category, date) aggregate, at most one row per date per category.
    """
    rows = dated(panel).where(F.col("categoria").isNotNull() & (F.col("categoria") != ""))
    means = rows.groupBy("categoria", "snapshot_date").agg(
        exact_mean("precio").alias("mean_price"), F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("categoria").orderBy("snapshot_date")
    first_mean = F.first("mean_price").over(w)
    return means.select(
        "categoria",
        "snapshot_date",
        "mean_price",
        F.when(first_mean.isNull() | (first_mean == 0), F.lit(None).cast("double"))
        .otherwise(F.col("mean_price") / first_mean * F.lit(100.0))
        .alias("price_index"),
        "n_rows",
    )


def store_price_gap(panel: DataFrame) -> DataFrame:
    """Per date and name key seen priced in two or more stores: cheapest and dearest store and the gap.

    Each store counts with its lowest-id row of the day (a combinable
    aggregate); ties for the cheapest go to the lower store code, for the
    dearest to the higher one. gap_pct = pct(min_price, max_price).
    """
    per_store = (
        dated(panel)
        .where(F.col("tienda").isNotNull())
        .groupBy("snapshot_date", "name_key", "tienda")
        .agg(F.min(F.struct("id", "precio")).getField("precio").alias("precio"))
        .where(F.col("precio").isNotNull())
    )
    per_key = per_store.groupBy("snapshot_date", "name_key").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.min(F.struct("precio", "tienda")).alias("lo"),
        F.max(F.struct("precio", "tienda")).alias("hi"),
    )
    return per_key.where(F.col("n_stores") >= 2).select(
        "snapshot_date",
        "name_key",
        "n_stores",
        F.col("lo.tienda").alias("cheapest_store"),
        F.col("lo.precio").alias("min_price"),
        F.col("hi.tienda").alias("dearest_store"),
        F.col("hi.precio").alias("max_price"),
        pct("lo.precio", "hi.precio").alias("gap_pct"),
    )


def store_coverage(panel: DataFrame) -> DataFrame:
    """Per store and snapshot date: names listed, newly listed and delisted since the store's previous date.

    Tells price changes from catalog changes. Presence is one row per (store,
    name, date) from a combinable aggregate; each store's dates are numbered on
    the per-(store, date) aggregate; the lag/lead window then runs per (store,
    name) over at most one row per date.
    """
    rows = dated(panel).where(F.col("tienda").isNotNull())
    present = rows.groupBy("tienda", "name_key", "snapshot_date").agg(F.count(F.lit(1)).alias("_rows"))
    store_days = rows.groupBy("tienda", "snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
    numbered_days = store_days.withColumn(
        "day_no", F.row_number().over(Window.partitionBy("tienda").orderBy("snapshot_date"))
    )
    seen = present.join(numbered_days.select("tienda", "snapshot_date", "day_no"), ["tienda", "snapshot_date"])
    w = Window.partitionBy("tienda", "name_key").orderBy("day_no")
    flagged = seen.select(
        "tienda",
        "snapshot_date",
        "day_no",
        (F.coalesce(F.lag("day_no").over(w), F.lit(-1)) != F.col("day_no") - 1).alias("_new"),
        (F.coalesce(F.lead("day_no").over(w), F.lit(-1)) != F.col("day_no") + 1).alias("_leaves"),
    )
    listed = flagged.groupBy("tienda", "snapshot_date", "day_no").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count_if("_new").alias("n_new")
    )
    # A name that leaves after day k is counted as delisted on the store's day k + 1.
    leaving = flagged.where("_leaves").groupBy("tienda", (F.col("day_no") + 1).alias("day_no")).agg(
        F.count(F.lit(1)).alias("n_delisted")
    )
    out = listed.join(leaving, ["tienda", "day_no"], "left").join(
        numbered_days.select("tienda", "snapshot_date", "n_rows"), ["tienda", "snapshot_date"]
    )
    first_day = F.col("day_no") == 1
    return out.select(
        "tienda",
        "snapshot_date",
        "n_rows",
        "n_listed",
        F.when(first_day, F.lit(None).cast("long")).otherwise(F.col("n_new")).alias("n_new"),
        F.when(first_day, F.lit(None).cast("long")).otherwise(F.coalesce("n_delisted", F.lit(0)).cast("long")).alias(
            "n_delisted"
        ),
    )


def price_volatility(events: DataFrame, n: int | None = None) -> DataFrame:
    """Per name key with change events: their number and mean absolute percent change, most changes first.

    Percent changes with a zero or null base are left out of the mean. With
    ``n`` only the first ``n`` names are kept (ties by greater mean, then key).
    """
    change = F.abs(pct("prev_price", "price"))
    per_key = events.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_changes"), F.avg(change).alias("mean_abs_change_pct")
    )
    ordering = [F.col("n_changes").desc(), F.col("mean_abs_change_pct").desc_nulls_last(), F.col("name_key")]
    ranked = per_key.orderBy(*ordering)
    return ranked.limit(n) if n is not None else ranked


def inflation_kpis(panel: DataFrame, week_lag: int = 6, month_lag: int = 29) -> DataFrame:
    """One row of headline figures from the per-date means M1..Mn.

    Weekly and monthly changes look back ``week_lag`` and ``month_lag``
    snapshots (not days). A change applies only when its base is > 0; otherwise
    it keeps its default (0.0, index 100.0).
    """
    means = daily_means(panel)
    desc = Window.orderBy(F.col("snapshot_date").desc())
    ranked = means.withColumn("_back", F.row_number().over(desc) - 1)

    def at(back: int, col: str = "mean_price"):
        return F.max(F.when(F.col("_back") == back, F.col(col)))

    agg = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        at(0).alias("m_last"),
        at(1).alias("m_prev"),
        at(week_lag).alias("m_week"),
        at(month_lag).alias("m_month"),
        F.min_by("mean_price", "snapshot_date").alias("m_first"),
        at(0, "n_rows").alias("rows_last"),
    )
    n = F.col("n")

    def change(base: str, need: int):
        return F.when((n >= need) & (F.col(base) > 0), pct(base, "m_last")).otherwise(F.lit(0.0))

    return agg.select(
        change("m_prev", 2).alias("daily_change_pct"),
        change("m_week", week_lag + 1).alias("weekly_change_pct"),
        change("m_month", month_lag + 1).alias("monthly_change_pct"),
        change("m_first", 2).alias("cumulative_change_pct"),
        F.when((n >= 2) & (F.col("m_first") > 0), F.col("m_last") / F.col("m_first") * F.lit(100.0))
        .otherwise(F.lit(100.0))
        .alias("index_base_100"),
        F.when(n >= 1, F.col("m_last")).otherwise(F.lit(0.0)).alias("current_mean"),
        F.when(n >= 2, F.col("m_prev")).otherwise(F.lit(0.0)).alias("previous_mean"),
        F.coalesce(F.col("rows_last"), F.lit(0)).cast("long").alias("n_rows"),
        n.cast("long").alias("n_dates"),
    )


def endpoint_changes(panel: DataFrame) -> DataFrame:
    """Names present on both the first and the last date (lowest id per date), start price > 0.

    One ``groupBy(name_key)`` with two conditional ``min(struct)`` aggregates
    replaces the start/end self-join; it combines map-side, so hot names are
    reduced before the shuffle. The period bounds come from one small
    aggregate first, so the two dates reach the scan as literal ranges.
    """
    first, last, n_dates = bounds_of(panel)
    d = F.col("snapshot_date")
    ends = dated(panel).where(on_days(panel, [first, last] if n_dates >= 2 else []))
    per_key = ends.groupBy("name_key").agg(
        F.min(F.when(d == first, F.struct("id", "nombre", "precio"))).alias("s"),
        F.min(F.when(d == last, F.struct("id", "precio"))).alias("e"),
    )
    return per_key.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s.precio") > 0)).select(
        "name_key",
        F.col("s.id").alias("start_id"),
        F.col("s.nombre").alias("nombre"),
        F.col("s.precio").alias("start_price"),
        F.col("e.precio").alias("end_price"),
        pct("s.precio", "e.precio").alias("change_pct"),
        (F.col("e.precio") - F.col("s.precio")).alias("change_abs"),
    )


def movement_distribution(changes: DataFrame, threshold: float = MOVE_THRESHOLD_PCT) -> DataFrame:
    """Counts and shares of endpoint changes up (> threshold %), down (< -threshold %) and flat."""
    c = F.col("change_pct")
    agg = changes.agg(
        F.count_if(c > threshold).alias("n_up"),
        F.count_if(c < -threshold).alias("n_down"),
        F.count(F.lit(1)).alias("n_total"),
    )
    flat = F.col("n_total") - F.col("n_up") - F.col("n_down")

    def share(count):
        return F.try_divide(count.cast("double"), F.col("n_total").cast("double")) * F.lit(100.0)

    return agg.select(
        "n_up",
        "n_down",
        flat.alias("n_flat"),
        "n_total",
        share(F.col("n_up")).alias("share_up"),
        share(F.col("n_down")).alias("share_down"),
        share(flat).alias("share_flat"),
    )


def price_change_events(panel: DataFrame) -> DataFrame:
    """Price changes per name between adjacent snapshot dates (no event across a gap).

    The lowest-id row per (name_key, date) is found with a combinable
    aggregate; the calendar (one row per date, so bounded) is broadcast; the
    ``lag`` window then sees at most one row per date for each name.
    """
    calendar = snapshot_calendar(panel).select("snapshot_date", "snapshot_no")
    # min_by keeps the aggregation buffers small and flat (faster than min over a struct).
    per_day = dated(panel).groupBy("name_key", "snapshot_date").agg(
        F.struct(
            F.min("id").alias("id"),
            F.min_by("precio", "id").alias("precio"),
            F.min_by("categoria", "id").alias("categoria"),
        ).alias("r")
    )
    numbered = per_day.join(F.broadcast(calendar), "snapshot_date")
    w = Window.partitionBy("name_key").orderBy("snapshot_no")
    prev = F.lag(F.struct("snapshot_no", "r")).over(w)
    with_prev = numbered.select("snapshot_date", "name_key", "snapshot_no", "r", prev.alias("p"))
    same_price = F.col("p.r.precio").isNotNull() & F.col("r.precio").isNotNull() & (F.col("p.r.precio") == F.col("r.precio"))
    return with_prev.where((F.col("p.snapshot_no") == F.col("snapshot_no") - 1) & ~same_price).select(
        "snapshot_date",
        "name_key",
        F.col("p.r.precio").alias("prev_price"),
        F.col("r.precio").alias("price"),
        F.col("p.r.categoria").alias("categoria"),
        F.col("p.r.id").alias("prev_id"),
        F.col("r.id").alias("id"),
    )


def changes_per_day(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Event count for every calendar date after the first, zeros included."""
    counts = events.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_changes"))
    later = calendar.where(F.col("snapshot_no") > 1).select("snapshot_date")
    return later.join(counts, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("n_changes", F.lit(0)).cast("long").alias("n_changes")
    )


def _most_changed(events: DataFrame, key: str, n: int) -> DataFrame:
    counts = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min(F.struct("snapshot_date", "prev_id")).alias("_seen"),
    )
    top = counts.orderBy(F.col("n_changes").desc(), F.col("_seen")).limit(n)
    w = Window.orderBy(F.col("n_changes").desc(), F.col("_seen"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), key, "n_changes")


def most_changed_products(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with the most change events; ties go to the name seen first."""
    return _most_changed(events, "name_key", n)


def most_changed_categories(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories (earlier row's, non-empty) with the most change events."""
    kept = events.where(F.col("categoria").isNotNull() & (F.col("categoria") != ""))
    return _most_changed(kept, "categoria", n)


def category_variation(panel: DataFrame) -> DataFrame:
    """Per category: mean and rows on the first and last dates, and the change of the means.

    Logically two aggregates joined on category; done as one ``groupBy`` with
    conditional aggregates. Categories with a null or zero start mean are left
    out; the ranking puts null changes last.
    """
    first, last, n_dates = bounds_of(panel)
    d = F.col("snapshot_date")
    rows = dated(panel).where(on_days(panel, [first, last] if n_dates >= 2 else []) & F.col("categoria").isNotNull())
    per_cat = rows.groupBy("categoria").agg(
        exact_mean(F.when(d == first, F.col("precio"))).alias("start_mean"),
        exact_mean(F.when(d == last, F.col("precio"))).alias("end_mean"),
        F.count_if(d == first).alias("start_count"),
        F.count_if(d == last).alias("end_count"),
    )
    kept = per_cat.where(F.col("start_mean").isNotNull() & (F.col("start_mean") != 0))
    change = pct("start_mean", "end_mean")
    w = Window.orderBy(F.col("change_pct").desc_nulls_last(), F.col("categoria"))
    return kept.select(
        "categoria", "start_mean", "end_mean", change.alias("change_pct"), "start_count", "end_count"
    ).withColumn("rank_no", F.row_number().over(w).cast("int"))


def category_leaders(variation: DataFrame, top: int = 5, bottom: int = 5, everything: int = 15) -> DataFrame:
    """First ``top``, last ``bottom`` and first ``everything`` rows of the category ranking.

    The ranking has one row per category, so counting it with a window over
    the whole (small) result is cheap and avoids computing it twice.
    """
    cols = ["rank_no", "categoria", "change_pct", "start_mean", "end_mean"]
    counted = variation.select(*cols, F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    r = F.col("rank_no")
    lists = F.array(
        F.when(r <= top, F.lit("top")),
        F.when(r > F.col("_n") - bottom, F.lit("bottom")),
        F.when(r <= everything, F.lit("all")),
    )
    exploded = counted.select(F.explode(F.filter(lists, lambda v: v.isNotNull())).alias("list_name"), *cols)
    return exploded.select("list_name", *cols)


def category_stats(panel: DataFrame) -> DataFrame:
    """Per non-empty category over all rows (undated too): mean, min, max, sample std, count, range, CV."""
    p = F.col("precio")
    stats = (
        panel.where(F.col("categoria").isNotNull() & (F.col("categoria") != ""))
        .groupBy("categoria")
        .agg(
            exact_mean(p).alias("mean_price"),
            F.min(p).alias("min_price"),
            F.max(p).alias("max_price"),
            F.stddev_samp(p).alias("std_price"),
            F.count(p).alias("n_prices"),
        )
    )
    w = Window.orderBy(F.col("mean_price").desc_nulls_last(), F.col("categoria"))
    return stats.select(
        "categoria",
        "mean_price",
        "min_price",
        "max_price",
        "std_price",
        "n_prices",
        (F.col("max_price") - F.col("min_price")).alias("price_range"),
        (F.try_divide(F.col("std_price"), F.col("mean_price")) * F.lit(100.0)).alias("cv_pct"),
    ).withColumn("rank_no", F.row_number().over(w).cast("int"))


def default_basket(panel: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` name keys with the most rows over all rows (undated too); ties by key."""
    counts = panel.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("name_key")).limit(n)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("name_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "name_key", "n_rows")


def basket_member_list(panel: DataFrame, members: Sequence[str] | None = None, n: int = 20) -> list[str]:
    """The basket as a list: the given members as written (repeats once), else the default basket's keys.

    The default basket has at most ``n`` keys, so fetching them is bounded.
    """
    if members is not None:
        return list(dict.fromkeys(members))
    return [r.name_key for r in default_basket(panel, n).select("name_key").collect()]


def basket_members(panel: DataFrame, members: Sequence[str] | None = None) -> DataFrame:
    """Basket keys as a one-column DataFrame: the given list as written, else the default basket."""
    keys = basket_member_list(panel, members)
    return panel.sparkSession.createDataFrame([(m,) for m in keys], "name_key string")


def basket_rows(panel: DataFrame, members: Sequence[str] | None = None) -> DataFrame:
    """Every row (dated or not) whose key is a basket member.

    The members are a short list; Spark broadcasts them by their size.
    """
    listed = basket_member_list(panel, members)
    keys = panel.sparkSession.createDataFrame([(m,) for m in listed], "name_key string")
    return panel.join(keys, "name_key", "left_semi").select("id", "snapshot_date", "name_key", "precio")


def basket_series(rows: DataFrame) -> DataFrame:
    """Per date with dated basket rows: total (0 when all prices are null), mean and row count."""
    return dated(rows).groupBy("snapshot_date").agg(
        F.coalesce(exact_sum("precio"), F.lit(0.0)).alias("total"),
        exact_mean("precio").alias("mean_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def basket_kpis(series: DataFrame, n_members: int) -> DataFrame:
    """Latest basket total, change from the previous and the first basket date, index; none when empty.

    ``n_members`` is the length of the member list (that of the default basket when none was given).
    """
    desc = Window.orderBy(F.col("snapshot_date").desc())
    ranked = series.withColumn("_back", F.row_number().over(desc) - 1)
    agg = ranked.agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.when(F.col("_back") == 0, F.col("total"))).alias("t_last"),
        F.max(F.when(F.col("_back") == 1, F.col("total"))).alias("t_prev"),
        F.min_by("total", "snapshot_date").alias("t_first"),
    )
    k = F.col("k")
    members = F.lit(n_members)
    return agg.where(k >= 1).select(
        F.col("t_last").alias("current_total"),
        F.when((k >= 2) & (F.col("t_prev") > 0), pct("t_prev", "t_last")).alias("prev_change_pct"),
        F.when((k >= 2) & (F.col("t_first") > 0), pct("t_first", "t_last")).alias("cumulative_change_pct"),
        F.when((k >= 2) & (F.col("t_first") > 0), F.col("t_last") / F.col("t_first") * F.lit(100.0)).alias(
            "index_base_100"
        ),
        members.cast("long").alias("n_members"),
    )


def top_movers(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` greatest ('up') and ``n`` least ('down') endpoint changes; lists may overlap."""
    valid = changes.where(F.col("change_pct").isNotNull())
    cols = ["name_key", "nombre", "start_price", "end_price", "change_pct", "change_abs"]
    out = None
    for side, order in (("up", F.col("change_pct").desc()), ("down", F.col("change_pct").asc())):
        ordering = [order, F.col("start_id").asc()]
        top = valid.orderBy(*ordering).limit(n)
        ranked = top.select(
            F.lit(side).alias("side"), F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank_no"), *cols
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def histogram_step(lo, hi, max_bins: int = 30):
    """Smallest 1, 2 or 5 x 10^k step giving at most ``max_bins`` bins between lo and hi (1 when equal)."""
    span = hi - lo
    k0 = F.floor(F.log10(span / F.lit(float(max_bins - 1))))
    candidates = F.flatten(
        F.transform(
            F.sequence(k0 - 2, k0 + 2),
            lambda k: F.array(
                F.pow(F.lit(10.0), k) * F.lit(1.0), F.pow(F.lit(10.0), k) * F.lit(2.0), F.pow(F.lit(10.0), k) * F.lit(5.0)
            ),
        )
    )
    fitting = F.filter(candidates, lambda s: F.floor(hi / s) - F.floor(lo / s) + 1 <= max_bins)
    return F.when(lo == hi, F.lit(1.0)).otherwise(F.array_min(fitting))


def change_histogram(changes: DataFrame, max_bins: int = 30) -> DataFrame:
    """Counts of endpoint percent changes in at most ``max_bins`` round-width bins; empty bins omitted."""
    values = changes.where(F.col("change_pct").isNotNull()).select(F.col("change_pct").alias("x"))
    step = values.agg(histogram_step(F.min("x"), F.max("x"), max_bins).alias("s")).select("s").scalar()
    binned = values.groupBy(F.floor(F.col("x") / step).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    return binned.select(
        (F.col("b") * step).alias("bin_start"), (F.col("b") * step + step).alias("bin_end"), "n"
    )


def normalized_pattern(pattern: str | None, literal: bool = False) -> str:
    """A search text lower-cased and trimmed like the match key; quoted when meant literally."""
    q = (pattern or "").lower().strip(WHITESPACE_CHARS)
    if literal and q:
        q = "\\Q" + q.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return q


def search_history(panel: DataFrame, pattern: str | None = "", literal: bool = False) -> DataFrame:
    """Every dated row whose name key contains a match of the pattern (a Java regex, or literal text)."""
    q = normalized_pattern(pattern, literal)
    rows = dated(panel)
    if q:
        rows = rows.where(F.col("name_key").rlike(q))
    return rows.select("id", "snapshot_date", "nombre", "precio", "categoria", "marca").orderBy("snapshot_date", "id")


def first_n_series(history: DataFrame, n: int = 3) -> DataFrame:
    """History rows of the first ``n`` distinct names by first appearance (date, id), ranked 1..n."""
    firsts = history.groupBy("nombre").agg(F.min(F.struct("snapshot_date", "id")).alias("_first"))
    chosen = firsts.orderBy("_first").limit(n)
    ranked = chosen.select("nombre", F.row_number().over(Window.orderBy("_first")).cast("int").alias("name_rank"))
    return history.join(F.broadcast(ranked), "nombre").select("id", "snapshot_date", "nombre", "precio", "name_rank")


# ---------------------------------------------------------------------------
# The same measures stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
# ---------------------------------------------------------------------------

PANEL_SQL = f"""
panel AS (
  SELECT id, CAST(fecha_extraccion AS DATE) AS snapshot_date,
         regexp_replace(lower(nombre), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS name_key,
         nombre, CAST(precio AS DOUBLE) AS precio, precio AS precio_dec, categoria, marca, tienda
  FROM shelf_rows),
dpanel AS (SELECT * FROM panel WHERE snapshot_date IS NOT NULL),
bounds AS (SELECT min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
                  count(DISTINCT snapshot_date) AS n_dates FROM dpanel),
means AS (SELECT snapshot_date, avg(precio_dec)::DOUBLE AS mean_price, count(*) AS n_rows
          FROM dpanel GROUP BY snapshot_date)
"""

PRICE_INDEX_SQL = f"""
WITH {PANEL_SQL}
SELECT snapshot_date, mean_price,
  CASE WHEN first_value(mean_price) OVER w IS NULL OR first_value(mean_price) OVER w = 0 THEN NULL
       ELSE mean_price / first_value(mean_price) OVER w * 100 END AS price_index,
  CASE WHEN row_number() OVER w = 1 THEN 0.0
       WHEN lag(mean_price) OVER w = 0 THEN NULL
       ELSE (mean_price - lag(mean_price) OVER w) / lag(mean_price) OVER w * 100 END AS daily_change_pct,
  n_rows
FROM means WINDOW w AS (ORDER BY snapshot_date)
"""

SNAPSHOT_CALENDAR_SQL = f"""
WITH {PANEL_SQL}
SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) AS INTEGER) AS snapshot_no,
       count(*) OVER () AS n_dates
FROM (SELECT DISTINCT snapshot_date FROM dpanel)
"""

INFLATION_KPIS_SQL = f"""
WITH {PANEL_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY snapshot_date DESC) - 1 AS back,
             row_number() OVER (ORDER BY snapshot_date) AS fwd FROM means),
a AS (SELECT count(*) AS n,
        max(CASE WHEN back = 0 THEN mean_price END) AS m_last,
        max(CASE WHEN back = 1 THEN mean_price END) AS m_prev,
        max(CASE WHEN back = 6 THEN mean_price END) AS m_week,
        max(CASE WHEN back = 29 THEN mean_price END) AS m_month,
        max(CASE WHEN fwd = 1 THEN mean_price END) AS m_first,
        max(CASE WHEN back = 0 THEN n_rows END) AS rows_last FROM r)
SELECT
  CASE WHEN n >= 2 AND m_prev > 0 THEN (m_last - m_prev) / m_prev * 100 ELSE 0.0 END AS daily_change_pct,
  CASE WHEN n >= 7 AND m_week > 0 THEN (m_last - m_week) / m_week * 100 ELSE 0.0 END AS weekly_change_pct,
  CASE WHEN n >= 30 AND m_month > 0 THEN (m_last - m_month) / m_month * 100 ELSE 0.0 END AS monthly_change_pct,
  CASE WHEN n >= 2 AND m_first > 0 THEN (m_last - m_first) / m_first * 100 ELSE 0.0 END AS cumulative_change_pct,
  CASE WHEN n >= 2 AND m_first > 0 THEN m_last / m_first * 100 ELSE 100.0 END AS index_base_100,
  CASE WHEN n >= 1 THEN m_last ELSE 0.0 END AS current_mean,
  CASE WHEN n >= 2 THEN m_prev ELSE 0.0 END AS previous_mean,
  coalesce(rows_last, 0) AS n_rows, n AS n_dates
FROM a
"""

ENDPOINT_CHANGES_SQL = f"""
WITH {PANEL_SQL},
firsts AS (SELECT name_key, snapshot_date, id, nombre, precio
           FROM dpanel, bounds WHERE n_dates >= 2 AND snapshot_date IN (first_date, last_date)
           QUALIFY row_number() OVER (PARTITION BY name_key, snapshot_date ORDER BY id) = 1),
s AS (SELECT f.* FROM firsts f, bounds WHERE f.snapshot_date = first_date),
e AS (SELECT f.* FROM firsts f, bounds WHERE f.snapshot_date = last_date)
SELECT s.name_key, s.id AS start_id, s.nombre, s.precio AS start_price, e.precio AS end_price,
       (e.precio - s.precio) / s.precio * 100 AS change_pct, e.precio - s.precio AS change_abs
FROM s JOIN e USING (name_key) WHERE s.precio > 0
"""

MOVEMENT_DISTRIBUTION_SQL = f"""
WITH ec AS ({ENDPOINT_CHANGES_SQL}),
c AS (SELECT count(*) FILTER (WHERE change_pct > 0.1) AS n_up, count(*) FILTER (WHERE change_pct < -0.1) AS n_down,
             count(*) AS n_total FROM ec)
SELECT n_up, n_down, n_total - n_up - n_down AS n_flat, n_total,
       CASE WHEN n_total = 0 THEN NULL ELSE n_up / n_total * 100 END AS share_up,
       CASE WHEN n_total = 0 THEN NULL ELSE n_down / n_total * 100 END AS share_down,
       CASE WHEN n_total = 0 THEN NULL ELSE (n_total - n_up - n_down) / n_total * 100 END AS share_flat
FROM c
"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH {PANEL_SQL},
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS no FROM (SELECT DISTINCT snapshot_date FROM dpanel)),
f AS (SELECT name_key, snapshot_date, id, precio, categoria FROM dpanel
      QUALIFY row_number() OVER (PARTITION BY name_key, snapshot_date ORDER BY id) = 1),
fc AS (SELECT f.*, cal.no FROM f JOIN cal USING (snapshot_date))
SELECT b.snapshot_date, b.name_key, a.precio AS prev_price, b.precio AS price, a.categoria, a.id AS prev_id, b.id
FROM fc a JOIN fc b ON a.name_key = b.name_key AND b.no = a.no + 1
WHERE a.precio IS NULL OR b.precio IS NULL OR a.precio <> b.precio
"""

CHANGES_PER_DAY_SQL = f"""
WITH ev AS ({PRICE_CHANGE_EVENTS_SQL}),
cal AS (SELECT DISTINCT CAST(fecha_extraccion AS DATE) AS snapshot_date FROM shelf_rows WHERE fecha_extraccion IS NOT NULL)
SELECT c.snapshot_date, (SELECT count(*) FROM ev WHERE ev.snapshot_date = c.snapshot_date) AS n_changes
FROM cal c WHERE c.snapshot_date > (SELECT min(snapshot_date) FROM cal)
"""

MOST_CHANGED_PRODUCTS_SQL = f"""
WITH ev AS ({PRICE_CHANGE_EVENTS_SQL}),
g AS (SELECT name_key, count(*) AS n_changes, min(snapshot_date) AS d0 FROM ev GROUP BY name_key),
g2 AS (SELECT g.*, (SELECT min(prev_id) FROM ev WHERE ev.name_key = g.name_key AND ev.snapshot_date = g.d0) AS p0 FROM g)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, d0, p0) AS INTEGER) AS rank_no, name_key, n_changes
FROM g2 ORDER BY rank_no LIMIT 10
"""

MOST_CHANGED_CATEGORIES_SQL = f"""
WITH ev AS (SELECT * FROM ({PRICE_CHANGE_EVENTS_SQL}) WHERE categoria IS NOT NULL AND categoria <> ''),
g AS (SELECT categoria, count(*) AS n_changes, min(snapshot_date) AS d0 FROM ev GROUP BY categoria),
g2 AS (SELECT g.*, (SELECT min(prev_id) FROM ev WHERE ev.categoria = g.categoria AND ev.snapshot_date = g.d0) AS p0 FROM g)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, d0, p0) AS INTEGER) AS rank_no, categoria, n_changes
FROM g2 ORDER BY rank_no LIMIT 10
"""

CATEGORY_VARIATION_SQL = f"""
WITH {PANEL_SQL},
g AS (SELECT categoria,
        avg(CASE WHEN snapshot_date = first_date THEN precio_dec END)::DOUBLE AS start_mean,
        avg(CASE WHEN snapshot_date = last_date THEN precio_dec END)::DOUBLE AS end_mean,
        count(*) FILTER (WHERE snapshot_date = first_date) AS start_count,
        count(*) FILTER (WHERE snapshot_date = last_date) AS end_count
      FROM dpanel, bounds
      WHERE n_dates >= 2 AND snapshot_date IN (first_date, last_date) AND categoria IS NOT NULL
      GROUP BY categoria)
SELECT categoria, start_mean, end_mean, (end_mean - start_mean) / start_mean * 100 AS change_pct,
       start_count, end_count,
       CAST(row_number() OVER (ORDER BY (end_mean - start_mean) / start_mean * 100 DESC NULLS LAST, categoria) AS INTEGER) AS rank_no
FROM g WHERE start_mean IS NOT NULL AND start_mean <> 0
"""

CATEGORY_LEADERS_SQL = f"""
WITH v AS ({CATEGORY_VARIATION_SQL}), n AS (SELECT count(*) AS n FROM v)
SELECT 'top' AS list_name, rank_no, categoria, change_pct, start_mean, end_mean FROM v WHERE rank_no <= 5
UNION ALL
SELECT 'bottom', rank_no, categoria, change_pct, start_mean, end_mean FROM v, n WHERE rank_no > n.n - 5
UNION ALL
SELECT 'all', rank_no, categoria, change_pct, start_mean, end_mean FROM v WHERE rank_no <= 15
"""

CATEGORY_STATS_SQL = f"""
WITH {PANEL_SQL},
g AS (SELECT categoria, avg(precio_dec)::DOUBLE AS mean_price, min(precio) AS min_price, max(precio) AS max_price,
             stddev_samp(precio) AS std_price, count(precio) AS n_prices
      FROM panel WHERE categoria IS NOT NULL AND categoria <> '' GROUP BY categoria)
SELECT categoria, mean_price, min_price, max_price, std_price, n_prices, max_price - min_price AS price_range,
       CASE WHEN mean_price = 0 THEN NULL ELSE std_price / mean_price * 100 END AS cv_pct,
       CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, categoria) AS INTEGER) AS rank_no
FROM g
"""

DEFAULT_BASKET_SQL = f"""
WITH {PANEL_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name_key) AS INTEGER) AS rank_no, name_key, count(*) AS n_rows
FROM panel GROUP BY name_key ORDER BY rank_no LIMIT 20
"""

BASKET_ROWS_SQL = f"""
WITH {PANEL_SQL}, b AS ({DEFAULT_BASKET_SQL})
SELECT id, snapshot_date, name_key, precio FROM panel WHERE name_key IN (SELECT name_key FROM b)
"""

BASKET_SERIES_SQL = f"""
WITH br AS ({BASKET_ROWS_SQL}),
j AS (SELECT br.*, s.precio AS precio_dec FROM br JOIN shelf_rows s USING (id))
SELECT snapshot_date, coalesce(sum(precio_dec)::DOUBLE, 0.0) AS total, avg(precio_dec)::DOUBLE AS mean_price,
       count(*) AS n_rows
FROM j WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""

BASKET_KPIS_SQL = f"""
WITH s AS ({BASKET_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY snapshot_date DESC) - 1 AS back,
             row_number() OVER (ORDER BY snapshot_date) AS fwd FROM s),
a AS (SELECT count(*) AS k, max(CASE WHEN back = 0 THEN total END) AS t_last,
             max(CASE WHEN back = 1 THEN total END) AS t_prev, max(CASE WHEN fwd = 1 THEN total END) AS t_first FROM r),
m AS (SELECT count(*) AS n_members FROM ({DEFAULT_BASKET_SQL}))
SELECT t_last AS current_total,
  CASE WHEN k >= 2 AND t_prev > 0 THEN (t_last - t_prev) / t_prev * 100 END AS prev_change_pct,
  CASE WHEN k >= 2 AND t_first > 0 THEN (t_last - t_first) / t_first * 100 END AS cumulative_change_pct,
  CASE WHEN k >= 2 AND t_first > 0 THEN t_last / t_first * 100 END AS index_base_100,
  m.n_members
FROM a, m WHERE k >= 1
"""

TOP_MOVERS_SQL = f"""
WITH ec AS (SELECT * FROM ({ENDPOINT_CHANGES_SQL}) WHERE change_pct IS NOT NULL),
u AS (SELECT 'up' AS side, CAST(row_number() OVER (ORDER BY change_pct DESC, start_id) AS INTEGER) AS rank_no, * FROM ec),
d AS (SELECT 'down' AS side, CAST(row_number() OVER (ORDER BY change_pct ASC, start_id) AS INTEGER) AS rank_no, * FROM ec)
SELECT side, rank_no, name_key, nombre, start_price, end_price, change_pct, change_abs FROM u WHERE rank_no <= 10
UNION ALL
SELECT side, rank_no, name_key, nombre, start_price, end_price, change_pct, change_abs FROM d WHERE rank_no <= 10
"""

CHANGE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT change_pct AS x FROM ({ENDPOINT_CHANGES_SQL}) WHERE change_pct IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT lo, hi, m * pow(10.0, k) AS s FROM b,
        (SELECT unnest(range(-12, 16)) AS k), (SELECT unnest([1.0, 2.0, 5.0]) AS m)),
st AS (SELECT CASE WHEN min(lo) = min(hi) THEN 1.0 ELSE
          min(s) FILTER (WHERE floor(hi / s) - floor(lo / s) + 1 <= 30) END AS s FROM c)
SELECT floor(x / s) * s AS bin_start, floor(x / s) * s + s AS bin_end, count(*) AS n
FROM v, st GROUP BY floor(x / s), s
"""

SEARCH_HISTORY_SQL = f"""
WITH {PANEL_SQL}
SELECT id, snapshot_date, nombre, precio, categoria, marca FROM dpanel ORDER BY snapshot_date, id
"""

FIRST_N_SERIES_SQL = f"""
WITH {PANEL_SQL},
h AS (SELECT id, snapshot_date, nombre, precio FROM dpanel),
f AS (SELECT nombre, min(snapshot_date) AS d0 FROM h GROUP BY nombre),
f2 AS (SELECT f.nombre, f.d0, (SELECT min(id) FROM h WHERE h.nombre = f.nombre AND h.snapshot_date = f.d0) AS i0 FROM f),
r AS (SELECT nombre, CAST(row_number() OVER (ORDER BY d0, i0) AS INTEGER) AS name_rank FROM f2)
SELECT h.id, h.snapshot_date, h.nombre, h.precio, r.name_rank FROM h JOIN r USING (nombre) WHERE r.name_rank <= 3
"""

STORE_PRICE_INDEX_SQL = f"""
WITH {PANEL_SQL},
sm AS (SELECT tienda, snapshot_date, avg(precio_dec)::DOUBLE AS mean_price, count(*) AS n_rows
       FROM dpanel GROUP BY tienda, snapshot_date)
SELECT tienda, snapshot_date, mean_price,
  CASE WHEN first_value(mean_price) OVER w IS NULL OR first_value(mean_price) OVER w = 0 THEN NULL
       ELSE mean_price / first_value(mean_price) OVER w * 100 END AS price_index,
  CASE WHEN row_number() OVER w = 1 THEN 0.0
       WHEN lag(mean_price) OVER w = 0 THEN NULL
       ELSE (mean_price - lag(mean_price) OVER w) / lag(mean_price) OVER w * 100 END AS daily_change_pct,
  n_rows
FROM sm WINDOW w AS (PARTITION BY tienda ORDER BY snapshot_date)
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH {PANEL_SQL},
cm AS (SELECT categoria, snapshot_date, avg(precio_dec)::DOUBLE AS mean_price, count(*) AS n_rows
       FROM dpanel WHERE categoria IS NOT NULL AND categoria <> '' GROUP BY categoria, snapshot_date)
SELECT categoria, snapshot_date, mean_price,
  CASE WHEN first_value(mean_price) OVER w IS NULL OR first_value(mean_price) OVER w = 0 THEN NULL
       ELSE mean_price / first_value(mean_price) OVER w * 100 END AS price_index,
  n_rows
FROM cm WINDOW w AS (PARTITION BY categoria ORDER BY snapshot_date)
"""

STORE_PRICE_GAP_SQL = f"""
WITH {PANEL_SQL},
ps AS (SELECT snapshot_date, name_key, tienda, precio FROM dpanel WHERE tienda IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY snapshot_date, name_key, tienda ORDER BY id) = 1),
pp AS (SELECT * FROM ps WHERE precio IS NOT NULL),
g AS (SELECT snapshot_date, name_key, count(*) AS n_stores, min(precio) AS min_price, max(precio) AS max_price
      FROM pp GROUP BY snapshot_date, name_key HAVING count(*) >= 2)
SELECT g.snapshot_date, g.name_key, g.n_stores,
       (SELECT min(tienda) FROM pp WHERE pp.snapshot_date = g.snapshot_date AND pp.name_key = g.name_key
          AND pp.precio = g.min_price) AS cheapest_store,
       g.min_price,
       (SELECT max(tienda) FROM pp WHERE pp.snapshot_date = g.snapshot_date AND pp.name_key = g.name_key
          AND pp.precio = g.max_price) AS dearest_store,
       g.max_price,
       CASE WHEN g.min_price = 0 THEN NULL ELSE (g.max_price - g.min_price) / g.min_price * 100 END AS gap_pct
FROM g
"""

STORE_COVERAGE_SQL = f"""
WITH {PANEL_SQL},
p AS (SELECT DISTINCT tienda, name_key, snapshot_date FROM dpanel WHERE tienda IS NOT NULL),
d AS (SELECT tienda, snapshot_date, count(*) AS n_rows,
             row_number() OVER (PARTITION BY tienda ORDER BY snapshot_date) AS day_no
      FROM dpanel WHERE tienda IS NOT NULL GROUP BY tienda, snapshot_date),
s AS (SELECT p.tienda, p.name_key, d.snapshot_date, d.day_no FROM p JOIN d USING (tienda, snapshot_date))
SELECT d.tienda, d.snapshot_date, d.n_rows,
       (SELECT count(*) FROM s WHERE s.tienda = d.tienda AND s.day_no = d.day_no) AS n_listed,
       CASE WHEN d.day_no = 1 THEN NULL ELSE
         (SELECT count(*) FROM s WHERE s.tienda = d.tienda AND s.day_no = d.day_no
            AND NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.tienda = s.tienda AND s2.name_key = s.name_key
                            AND s2.day_no = s.day_no - 1)) END AS n_new,
       CASE WHEN d.day_no = 1 THEN NULL ELSE
         (SELECT count(*) FROM s WHERE s.tienda = d.tienda AND s.day_no = d.day_no - 1
            AND NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.tienda = s.tienda AND s2.name_key = s.name_key
                            AND s2.day_no = s.day_no + 1)) END AS n_delisted
FROM d
"""

PRICE_VOLATILITY_SQL = f"""
WITH ev AS ({PRICE_CHANGE_EVENTS_SQL})
SELECT name_key, count(*) AS n_changes,
       avg(CASE WHEN prev_price = 0 THEN NULL ELSE abs((price - prev_price) / prev_price * 100) END) AS mean_abs_change_pct
FROM ev GROUP BY name_key
"""
