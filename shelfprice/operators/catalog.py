"""Catalog views over the latest snapshot: filters, cards, tables, summaries and facets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import exact_mean
from shelfprice.functions.dates import utc_date
from shelfprice.functions.text import pesos_text, product_id_from_name, listing_product_id, short_name
from shelfprice.operators import history as hist
from shelfprice.operators.inflation import MOVE_THRESHOLD_PCT
from shelfprice.operators.panel import on_days

LATEST_COLUMNS = ["id", "tienda", "product_id", "nombre", "marca", "categoria", "precio", "imagen", "fecha_extraccion"]


def latest_rows(shelf_rows: DataFrame) -> DataFrame:
    """All product-table columns of the rows on the greatest UTC extraction date (all stores).

    The latest date comes from one global ``max`` over the extraction time
    (a one-column scan); the rows are then picked with a literal time range,
    which Parquet statistics can use to skip row groups of other days.
    """
    latest_day = shelf_rows.select(F.max(utc_date("fecha_extraccion"))).first()[0]
    return shelf_rows.where(on_days(shelf_rows, [latest_day])).withColumn("precio", F.col("precio").cast("double"))


def latest_snapshot(shelf_rows: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot date, repeats included, with the listing columns."""
    return latest_rows(shelf_rows).select(*LATEST_COLUMNS)


def scan_products(shelf_rows: DataFrame, store: str | None = None, day: dt.date | str | None = None) -> DataFrame:
    """Product-table rows of one store and/or one UTC day; unset filters keep everything.

    The day filter is a half-open range on the extraction time, so it reaches
    the Parquet scan as pushed-down min/max filters.
    """
    out = shelf_rows
    if store is not None:
        out = out.where(F.col("tienda") == F.lit(store))
    if day is not None:
        out = out.where(on_days(out, [dt.date.fromisoformat(str(day))]))
    return out


def scope_store(df: DataFrame, store: str | None) -> DataFrame:
    """The preferred store's rows if it has any, else all rows (null stores included)."""
    if store is None:
        return df
    mine = F.col("tienda") == F.lit(store)
    has_store = df.where(mine).select(F.lit(1)).exists()
    return df.where(F.when(has_store, mine).otherwise(F.lit(True)))


def search_products(df: DataFrame, pattern: str | None, literal: bool = False) -> DataFrame:
    """Rows whose lower-cased name contains a match of the lower-cased pattern (Java regex or plain text)."""
    if not pattern:
        return df
    q = pattern.lower()
    if literal:
        q = "\\Q" + q.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return df.where(F.lower(F.col("nombre")).rlike(q))


def filter_facets(df: DataFrame, brand: str | None = None, category: str | None = None) -> DataFrame:
    """Exact brand and category matches for the set filters, ANDed; '' is a value, null never matches."""
    if brand is not None:
        df = df.where(F.col("marca") == F.lit(brand))
    if category is not None:
        df = df.where(F.col("categoria") == F.lit(category))
    return df


def filter_price_range(df: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows with lo <= precio <= hi; the bounds default to the input's own least and greatest price."""
    p = F.col("precio")
    lo_c = F.lit(lo) if lo is not None else df.select(F.min(p)).scalar()
    hi_c = F.lit(hi) if hi is not None else df.select(F.max(p)).scalar()
    return df.where((p >= lo_c) & (p <= hi_c))


def filter_movement(df: DataFrame, direction: str, threshold: float = MOVE_THRESHOLD_PCT) -> DataFrame:
    """Rows whose change_pct is up (> threshold), down (< -threshold) or flat (within, inclusive)."""
    c = F.col("change_pct")
    conditions = {"up": c > threshold, "down": c < -threshold, "flat": (c >= -threshold) & (c <= threshold)}
    if direction not in conditions:
        raise ValueError(f"direction must be one of {sorted(conditions)}")
    return df.where(conditions[direction])


def catalog_table(latest: DataFrame, n: int | None = None) -> DataFrame:
    """Name, brand, category, formatted price, unit price and stock; all rows or the first n by id."""
    out = latest.select(
        "id",
        "nombre",
        "marca",
        "categoria",
        pesos_text("precio").alias("price_text"),
        "precio_por_unidad",
        "stock",
    )
    return out.orderBy("id").limit(n) if n is not None else out


def catalog_cards(
    shelf_rows: DataFrame,
    store: str | None = None,
    pattern: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    direction: str | None = None,
    n: int = 52,
) -> DataFrame:
    """Cards of the catalog page: first ``n`` filtered latest rows with previous price and trend.

    Without a movement filter the first ``n`` rows are chosen before any
    history work, and the history is narrowed to their ids by a broadcast semi
    join (at most ``n`` ids). With a movement filter every candidate row needs
    its change first.
    """
    rows = latest_rows(shelf_rows)
    rows = filter_facets(search_products(scope_store(rows, store), pattern), brand, category)
    rows = rows.select("id", "product_id", "nombre", "precio", "imagen")
    history = hist.history_rows(shelf_rows)
    if direction is None:
        rows = rows.orderBy("id").limit(n)
        ids = rows.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        two = hist.last_two(history.join(F.broadcast(ids), "product_id", "left_semi"))
        cards = hist.with_previous_price(rows, history, two)
    else:
        cards = filter_movement(hist.with_previous_price(rows, history), direction).orderBy("id").limit(n)
        ids = cards.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        two = hist.last_two(history.join(F.broadcast(ids), "product_id", "left_semi"))
    # The last two history rows of the shown ids give both the previous price and the trend.
    deltas = hist.latest_delta(history, two).select("product_id", "trend", "trend_label")
    img = F.col("imagen")
    good_image = img.startswith("http") & ~F.lower(img).contains("footer") & ~F.lower(img).contains("logo")
    price = F.col("precio")
    return cards.join(deltas, "product_id", "left").select(
        "id",
        "product_id",
        short_name("nombre").alias("name_short"),
        F.when(price.isNull() | (price == 0), F.lit("$0")).otherwise(pesos_text(price)).alias("price_text"),
        F.when(good_image, img).alias("image_url"),
        "change_pct",
        "previous_price",
        "trend",
        "trend_label",
    )


def price_summary(df: DataFrame) -> DataFrame:
    """Rows, and least, greatest and mean non-null price, also truncated to whole pesos."""
    p = F.col("precio")
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        exact_mean(p).alias("mean_price"),
    )
    return agg.select(
        "n_rows",
        "min_price",
        "max_price",
        "mean_price",
        F.col("min_price").cast("long").alias("min_int"),
        F.col("max_price").cast("long").alias("max_int"),
        F.col("mean_price").cast("long").alias("mean_int"),
    )


HISTOGRAM_SCHEMA = "bin_no int, bin_low double, bin_high double, n long, label string"


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Cut edges for prices in [lo, hi]: equal bounds move apart by 0.1% (0.001 at zero), ``bins`` equal
    steps from the bounds. With different bounds the first edge is lowered by 0.1% of the range, so the least price falls in bin 1."""
    equal = lo == hi
    if equal:
        lo, hi = lo - (0.001 if lo == 0 else abs(lo) * 0.001), hi + (0.001 if hi == 0 else abs(hi) * 0.001)
    step = (hi - lo) / bins
    edges = [i * step + lo for i in range(bins)] + [hi]
    if not equal:
        edges[0] = edges[0] - (hi - lo) * 0.001
    return edges


def edge_labels(edges: list[float]) -> list[str]:
    """Each bin's label: whole pesos of its edges, rounded first to three decimals, or more where two would coincide."""
    digits = 3
    while digits < 15 and len({round(e, digits) for e in edges}) < len(edges):
        digits += 1
    whole = [int(round(e, digits)) for e in edges]
    return [f"${low:,}-${high}" for low, high in zip(whole[:-1], whole[1:])]


def price_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width, right-closed price histogram with ``bins`` bins (the page offers 5 to 50), empty bins kept.

    One small aggregate gives the least and greatest price; the edges are then
    literals, and each price finds its bin by arithmetic checked against its
    neighbouring edges inside the scan, so bins match the edges exactly.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = df.sparkSession
    prices = df.where(F.col("precio").isNotNull()).select(F.col("precio").cast("double").alias("x"))
    lo, hi = prices.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    edges = histogram_edges(lo, hi, bins)
    start = edges[1] - (edges[2] - edges[1]) if bins > 1 else edges[0]
    step = (edges[-1] - start) / bins if bins > 1 else edges[1] - edges[0]
    edge_array = F.array(*[F.lit(e) for e in edges])

    def edge(i):
        return F.element_at(edge_array, i + 1)

    x = F.col("x")
    guess = F.least(F.greatest(F.ceil((x - F.lit(start)) / F.lit(step)), F.lit(1)), F.lit(bins)).cast("int")
    bin_no = (
        F.when((guess > 1) & (x <= edge(guess - 1)), guess - 1)
        .when((guess < bins) & (x > edge(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = prices.groupBy(bin_no.alias("bin_no")).agg(F.count(F.lit(1)).alias("n"))
    labels = edge_labels(edges)
    all_bins = spark.createDataFrame(
        [(i + 1, edges[i], edges[i + 1], labels[i]) for i in range(bins)], "bin_no int, bin_low double, bin_high double, label string"
    )
    return all_bins.join(counts, "bin_no", "left").select(
        "bin_no",
        "bin_low",
        "bin_high",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "label",
    )


def most_expensive(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-priced rows (ties to the lower id) with name and formatted price."""
    ordering = [F.col("precio").desc(), F.col("id").asc()]
    top = df.where(F.col("precio").isNotNull()).orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank_no"),
        "id",
        "nombre",
        F.col("precio").cast("double").alias("precio"),
        pesos_text(F.col("precio").cast("double")).alias("price_text"),
    )


def facet_values(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Sorted distinct non-null values of a column as text (dates as YYYY-MM-DD), numbered."""
    values = df.select(F.col(column).cast("string").alias("facet_value")).where(F.col("facet_value").isNotNull()).distinct()
    if limit is not None:
        values = values.orderBy("facet_value").limit(limit)
    return values.select(F.row_number().over(Window.orderBy("facet_value")).cast("int").alias("pos"), "facet_value")


def derive_product_ids(shelf_rows: DataFrame) -> DataFrame:
    """Both name-derived ids of every row: page style (30 characters) and listing style (20 + '_' + category)."""
    return shelf_rows.select(
        "id",
        product_id_from_name("nombre").alias("page_id"),
        listing_product_id("nombre", "categoria").alias("listing_id"),
    )


# The same results stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
LATEST_SQL = """
latest AS (SELECT * REPLACE (CAST(precio AS DOUBLE) AS precio) FROM shelf_rows
           WHERE CAST(fecha_extraccion AS DATE) = (SELECT max(CAST(fecha_extraccion AS DATE)) FROM shelf_rows))
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {LATEST_SQL}
SELECT id, tienda, product_id, nombre, marca, categoria, precio, imagen, fecha_extraccion FROM latest
"""


def _pesos_sql(expr: str) -> str:
    return f"'$' || replace(format('{{:,}}', CAST(trunc({expr}) AS BIGINT)), ',', '.')"


CATALOG_TABLE_SQL = f"""
WITH {LATEST_SQL}
SELECT id, nombre, marca, categoria, coalesce({_pesos_sql('precio')}, '$0') AS price_text, precio_por_unidad, stock
FROM latest
"""

SCAN_PRODUCTS_SQL = "SELECT * FROM shelf_rows"

SEARCH_PRODUCTS_SQL = "SELECT id, nombre FROM shelf_rows"

FILTER_FACETS_SQL = "SELECT id, marca, categoria FROM shelf_rows"

SCOPE_STORE_SQL = "SELECT id, tienda FROM shelf_rows"

FILTER_PRICE_RANGE_SQL = """
SELECT id, CAST(precio AS DOUBLE) AS precio FROM shelf_rows
WHERE precio BETWEEN (SELECT min(precio) FROM shelf_rows) AND (SELECT max(precio) FROM shelf_rows)
"""

PRICE_SUMMARY_SQL = f"""
WITH {LATEST_SQL}
SELECT count(*) AS n_rows, min(precio) AS min_price, max(precio) AS max_price,
       avg(CAST(precio AS DECIMAL(18,2)))::DOUBLE AS mean_price,
       CAST(trunc(min(precio)) AS BIGINT) AS min_int, CAST(trunc(max(precio)) AS BIGINT) AS max_int,
       CAST(trunc(avg(CAST(precio AS DECIMAL(18,2)))::DOUBLE) AS BIGINT) AS mean_int
FROM latest
"""

MOST_EXPENSIVE_SQL = f"""
WITH {LATEST_SQL}
SELECT CAST(row_number() OVER (ORDER BY precio DESC, id) AS INTEGER) AS rank_no, id, nombre, precio,
       {_pesos_sql('precio')} AS price_text
FROM latest WHERE precio IS NOT NULL ORDER BY rank_no LIMIT 10
"""

FACET_VALUES_SQL = f"""
WITH {LATEST_SQL}
SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS pos, v AS facet_value
FROM (SELECT DISTINCT marca AS v FROM latest WHERE marca IS NOT NULL)
"""

DERIVE_PRODUCT_IDS_SQL = """
SELECT id, substring(replace(lower(nombre), ' ', '-'), 1, 30) AS page_id,
       substring(replace(lower(nombre), ' ', '-'), 1, 20) || '_' || categoria AS listing_id
FROM shelf_rows
"""

WITH_PREVIOUS_PRICE_SQL = f"""
WITH {LATEST_SQL},
h AS (SELECT product_id, CAST(precio AS DOUBLE) AS precio,
             row_number() OVER (PARTITION BY product_id ORDER BY CAST(fecha_extraccion AS DATE) DESC, id DESC) AS back
      FROM shelf_rows WHERE fecha_extraccion IS NOT NULL AND product_id IS NOT NULL AND product_id <> ''),
p AS (SELECT product_id, precio AS p FROM h WHERE back = 2)
SELECT l.id, l.product_id, l.precio,
       CASE WHEN p.p > 0 THEN p.p END AS previous_price,
       CASE WHEN p.p > 0 THEN (l.precio - p.p) / p.p * 100 ELSE 0.0 END AS change_pct
FROM latest l LEFT JOIN p USING (product_id)
"""

FILTER_MOVEMENT_SQL = f"""
SELECT id, change_pct FROM ({WITH_PREVIOUS_PRICE_SQL}) WHERE change_pct BETWEEN -0.1 AND 0.1
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {LATEST_SQL},
v AS (SELECT precio AS x FROM latest WHERE precio IS NOT NULL),
s0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
s AS (SELECT CASE WHEN lo = hi THEN lo - CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + CASE WHEN hi = 0 THEN 0.001 ELSE abs(hi) * 0.001 END ELSE hi END AS hi,
             CASE WHEN lo = hi THEN 0 ELSE 0.001 END AS drop_by
      FROM s0 WHERE lo IS NOT NULL),
e AS (SELECT i, CASE WHEN i = 20 THEN hi WHEN i = 0 THEN lo - (hi - lo) * drop_by
                     ELSE CAST(i AS DOUBLE) * ((hi - lo) / 20.0) + lo END AS edge
      FROM s, range(0, 21) t(i)),
b AS (SELECT CAST(a.i + 1 AS INTEGER) AS bin_no, a.edge AS bin_low, c.edge AS bin_high
      FROM e a JOIN e c ON c.i = a.i + 1)
SELECT bin_no, bin_low, bin_high,
       (SELECT count(*) FROM v WHERE (bin_no = 1 OR v.x > bin_low) AND (bin_no = 20 OR v.x <= bin_high)) AS n,
       '$' || format('{{:,}}', CAST(trunc(round(bin_low, 3)) AS BIGINT)) || '-$' || CAST(CAST(trunc(round(bin_high, 3)) AS BIGINT) AS VARCHAR) AS label
FROM b
"""

CATALOG_BROWSE_SQL = f"""
WITH {LATEST_SQL},
h AS (SELECT product_id, CAST(precio AS DOUBLE) AS precio, id,
             row_number() OVER (PARTITION BY product_id ORDER BY CAST(fecha_extraccion AS DATE) DESC, id DESC) AS back
      FROM shelf_rows WHERE fecha_extraccion IS NOT NULL AND product_id IS NOT NULL AND product_id <> ''),
p AS (SELECT product_id, precio AS p FROM h WHERE back = 2),
lst AS (SELECT product_id, precio AS p1 FROM h WHERE back = 1),
c AS (SELECT l.*, CASE WHEN p.p > 0 THEN p.p END AS previous_price,
             CASE WHEN p.p > 0 THEN (l.precio - p.p) / p.p * 100 ELSE 0.0 END AS change_pct,
             lst.p1 - p.p AS d, CASE WHEN p.p = 0 THEN NULL ELSE (lst.p1 - p.p) / p.p * 100 END AS dp,
             p.product_id IS NOT NULL AS has_delta
      FROM latest l LEFT JOIN p USING (product_id) LEFT JOIN lst USING (product_id)
      ORDER BY l.id LIMIT 52)
SELECT id, product_id,
       CASE WHEN length(nombre) <= 40 THEN nombre ELSE substring(nombre, 1, 40) || '...' END AS name_short,
       CASE WHEN precio IS NULL OR precio = 0 THEN '$0' ELSE {_pesos_sql('precio')} END AS price_text,
       CASE WHEN starts_with(imagen, 'http') AND NOT contains(lower(imagen), 'footer')
                 AND NOT contains(lower(imagen), 'logo') THEN imagen END AS image_url,
       change_pct, previous_price,
       CASE WHEN NOT has_delta THEN NULL WHEN d > 0 THEN 'up' WHEN d < 0 THEN 'down' ELSE 'flat' END AS trend,
       CASE WHEN NOT has_delta OR dp IS NULL THEN NULL ELSE printf('%+.1f', dp) || '%' END AS trend_label
FROM c
"""
