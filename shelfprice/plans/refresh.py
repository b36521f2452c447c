"""Refresh runs: fetched documents -> deduplicated store-day snapshot -> product table and run log.

A refresh run fetched up to six product sitemaps and then the product pages
they list. ``run_observations`` turns the responses of any number of runs into
their observations in one distributed job (everything is keyed by
``run_id``); a refresh then

1. writes the run's store-day snapshot as its own partition of the snapshot
   table, replacing an earlier snapshot of that store-day,
2. replaces the same store-day in the product table, and
3. appends one line to the run log.

Reruns are idempotent for the data: partitions are replaced, never appended.
"""

from __future__ import annotations

import time
import traceback
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.dates import local_wallclock, utc_wallclock
from shelfprice.functions.text import product_id_from_name
from shelfprice.operators import categories as cats
from shelfprice.operators import extract as ext
from shelfprice.operators.runs import LOCAL_UTC_OFFSET_HOURS, RUN_LOG_COLUMNS
from shelfprice.sources import documents
from shelfprice.sources import product_table as ptable
from shelfprice.sources import run_log as run_log_io
from shelfprice.session import materialize, path_exists

SNAPSHOT_COLUMNS = ["tienda", "snapshot_date", "product_id", "nombre", "precio", "imagen", "url"]
_SNAPSHOT_SCHEMA = (
    "tienda string, snapshot_date date, product_id string, nombre string, precio double, imagen string, url string"
)


@dataclass(frozen=True)
class RefreshTargets:
    """Where a refresh writes: snapshot table, product table, run log and category list folders."""

    snapshots: str
    products: str
    run_log: str
    categories: str

    @classmethod
    def under(cls, base: str) -> RefreshTargets:
        base = base.rstrip("/")
        return cls(f"{base}/snapshots", f"{base}/productos", f"{base}/logs", f"{base}/categorias")


def run_info(responses: DataFrame) -> DataFrame:
    """Per run: store, first and last fetch, and its store-day (local date of the first fetch)."""
    agg = responses.groupBy("run_id").agg(
        F.min("store").alias("tienda"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return agg.withColumn(
        "snapshot_date", F.to_date(local_wallclock("first_fetch", LOCAL_UTC_OFFSET_HOURS))
    )


def run_observations(
    responses: DataFrame, profile: ext.SiteProfile = ext.DEFAULT_PROFILE, cap: int | None = ext.PRODUCT_CAP
) -> DataFrame:
    """Observations of every run before deduplication: one per status-200 frontier page.

    Columns: run_id, seq, url, fetched_at, product_id, nombre, precio, imagen.
    """
    frontier = ext.product_frontier(ext.sitemap_urls(responses), cap).select("run_id", "url").distinct()
    pages = ext.ok_pages(responses).join(frontier, ["run_id", "url"], "left_semi")
    name = ext.name_from_url(F.col("url"))
    return pages.select(
        "run_id",
        "seq",
        "url",
        "fetched_at",
        product_id_from_name(name).alias("product_id"),
        name.alias("nombre"),
        ext.page_price(F.col("body")).alias("precio"),
        ext.page_image(F.col("body"), profile).alias("imagen"),
    )


def dedup_by_name(observations: DataFrame) -> DataFrame:
    """One observation per (run, name): the lowest-seq page's. A combinable aggregate per key."""
    first = observations.groupBy("run_id", "nombre").agg(
        F.min(F.struct("seq", "url", "fetched_at", "product_id", "precio", "imagen")).alias("o")
    )
    return first.select("run_id", "nombre", "o.*")


def run_snapshots(
    responses: DataFrame, profile: ext.SiteProfile = ext.DEFAULT_PROFILE, cap: int | None = ext.PRODUCT_CAP
) -> DataFrame:
    """Deduplicated snapshot rows of every run, with its store and store-day."""
    rows = dedup_by_name(run_observations(responses, profile, cap))
    info = run_info(responses).select("run_id", "tienda", "snapshot_date", "first_fetch")
    return rows.join(info, "run_id")


def refresh_products(
    responses: DataFrame,
    run_id: int,
    store: str | None = None,
    day=None,
    profile: ext.SiteProfile = ext.DEFAULT_PROFILE,
) -> DataFrame:
    """Snapshot rows of one run: tienda, snapshot_date, product_id, nombre, precio, imagen, url.

    Store and day default to the run's store and the local date of its first
    fetch. The run filter reaches the scan, so only that run's responses are read.
    """
    mine = responses.where(F.col("run_id") == F.lit(run_id))
    rows = run_snapshots(mine, profile)
    if store is not None:
        rows = rows.withColumn("tienda", F.lit(store))
    if day is not None:
        rows = rows.withColumn("snapshot_date", F.lit(str(day)).cast("date"))
    return rows.select(*SNAPSHOT_COLUMNS, "fetched_at", "seq")


def table_rows(snapshot: DataFrame, *more: str) -> DataFrame:
    """Snapshot rows in the layout of the product table, with their date and the columns ``more``."""
    return snapshot.select(
        "product_id",
        "nombre",
        F.lit("").alias("marca"),
        F.lit("").alias("categoria"),
        F.lit("").alias("subcategoria"),
        "tienda",
        F.col("precio").try_cast("decimal(10,2)").alias("precio"),
        F.lit(None).cast("decimal(10,2)").alias("precio_por_unidad"),
        F.lit(None).cast("string").alias("unidad_medida"),
        F.lit(None).cast("decimal(5,2)").alias("iva"),
        F.lit(1).alias("stock"),
        F.lit(True).alias("disponible"),
        "imagen",
        F.lit("[]").alias("clusters"),
        utc_wallclock("fetched_at").alias("fecha_extraccion"),
        "url",
        "snapshot_date",
        *more,
    )


def publish_store_day(snapshot: DataFrame, targets: RefreshTargets, store: str, day) -> DataFrame:
    """Write a store-day snapshot as its partition and replace that store-day in the product table.

    Returns the snapshot as written (read back from its partition). Empty
    input writes nothing.
    """
    spark = snapshot.sparkSession
    (
        snapshot.select(*SNAPSHOT_COLUMNS, "fetched_at", "seq")
        .hint("rebalance", "tienda", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tienda", "snapshot_date")
        .parquet(targets.snapshots)
    )
    written = read_snapshot_partition(spark, targets.snapshots, store, day)
    ptable.replace_store_day(table_rows(written), targets.products, store, day)
    return written


def read_snapshot_partition(spark: SparkSession, path: str, store: str, day) -> DataFrame:
    """One store-day of the snapshot table (no rows when it was never written)."""
    schema = (
        "product_id string, nombre string, precio double, imagen string, url string, fetched_at timestamp, "
        "seq long, tienda string, snapshot_date date"
    )
    df = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return df.where((F.col("tienda") == F.lit(store)) & (F.col("snapshot_date") == F.lit(str(day)).cast("date"))).select(
        *SNAPSHOT_COLUMNS, "fetched_at", "seq"
    )


def log_line(spark: SparkSession, run_date, run_type: str, started: float, status: str, error: str = "",
             n_products: int = 0, n_unique: int = 0, n_categories: int = 0, n_pages: int = 0) -> DataFrame:
    """One run-log line; time of day, durations and speed come from the wall clock."""
    import datetime as dt

    seconds = max(time.time() - started, 0.0)
    local_now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=LOCAL_UTC_OFFSET_HOURS)
    row = (
        run_date if run_date is not None else local_now.date(),
        local_now.strftime("%H:%M:%S"),
        run_type,
        int(n_products),
        int(n_unique),
        int(n_categories),
        int(n_pages),
        round(seconds, 1),
        round(seconds / 60.0, 2),
        round(n_products / seconds, 2) if seconds > 0 else 0.0,
        status,
        error,
    )
    return spark.createDataFrame([row], run_log_io.RUN_LOG_SCHEMA).select(*RUN_LOG_COLUMNS)


def _run_facts(responses: DataFrame, run_id: int):
    return run_info(responses.where(F.col("run_id") == F.lit(run_id))).first()


def run_refresh_products(responses: DataFrame, run_id: int, targets: RefreshTargets,
                         profile: ext.SiteProfile = ext.DEFAULT_PROFILE, run_type: str = "productos") -> DataFrame:
    """Refresh one run end to end and return its written snapshot rows.

    No rows: nothing is written and the run logs ``sin_datos``. A failure
    logs ``error`` with its message and is raised again.
    """
    spark = responses.sparkSession
    started = time.time()
    facts = _run_facts(responses, run_id)
    run_date = facts["snapshot_date"] if facts else None
    observations = None
    try:
        # One run's observations are bounded by the fetch cap, so they are kept
        # in memory for the counts and the snapshot instead of parsing twice.
        mine = responses.where(F.col("run_id") == F.lit(run_id))
        observations = run_observations(mine, profile).persist()
        counts = observations.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("nombre").alias("u")).first()
        if counts["n"] == 0:
            run_log_io.append_runs(log_line(spark, run_date, run_type, started, "sin_datos"), targets.run_log)
            return spark.createDataFrame([], _SNAPSHOT_SCHEMA)
        info = run_info(mine).select("run_id", "tienda", "snapshot_date")
        snapshot = dedup_by_name(observations).join(info, "run_id")
        written = publish_store_day(snapshot, targets, facts["tienda"], facts["snapshot_date"])
        line = log_line(spark, run_date, run_type, started, "exitoso", n_products=counts["n"],
                        n_unique=counts["u"], n_pages=counts["n"])
        run_log_io.append_runs(line, targets.run_log)
        return written.select(*SNAPSHOT_COLUMNS)
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}".strip() or traceback.format_exc()
        run_log_io.append_runs(log_line(spark, run_date, run_type, started, "error", message), targets.run_log)
        raise
    finally:
        if observations is not None:
            observations.unpersist()


def write_category_list(leaves: DataFrame, path: str) -> DataFrame:
    """Write leaves (pos, nombre, category_id, path) as one JSON array document at ``path``; return it read back."""
    spark = leaves.sparkSession
    doc = leaves.agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct("pos", F.struct("nombre", "category_id", "path").alias("e")))),
                lambda x: x.getField("e"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("body")
    ).select(F.lit(path).alias("path"), F.coalesce("body", F.lit("[]")).alias("body"))
    documents.write_documents(doc, f"{path}.manifest")
    return read_category_list(spark, path)


def read_category_list(spark: SparkSession, path: str) -> DataFrame:
    """The category list document read back, one row per element with its 1-based pos."""
    text = spark.read.text(path, wholetext=True)
    items = F.from_json("value", "array<struct<nombre: string, category_id: long, path: string>>")
    return text.select(F.posexplode(items).alias("i", "e")).select(
        (F.col("i") + 1).cast("int").alias("pos"), "e.nombre", "e.category_id", "e.path"
    )


def run_refresh_categories(trees: DataFrame, targets: RefreshTargets, at=None) -> DataFrame:
    """Categories-only run: write the leaves of the tree valid at ``at`` and log a ``categorias`` line."""
    spark = trees.sparkSession
    started = time.time()
    leaves = cats.category_list(trees, at)
    n = leaves.count()
    if n == 0 and cats.tree_at(trees, at).count() == 0:
        run_log_io.append_runs(log_line(spark, None, "categorias", started, "error", "no category tree"), targets.run_log)
        return leaves
    written = write_category_list(leaves, f"{targets.categories}/categorias.json")
    run_log_io.append_runs(log_line(spark, None, "categorias", started, "exitoso", n_categories=n), targets.run_log)
    return written


def run_full_refresh(responses: DataFrame, trees: DataFrame, run_id: int, targets: RefreshTargets,
                     profile: ext.SiteProfile = ext.DEFAULT_PROFILE) -> DataFrame:
    """Full run: category list from the tree valid at the run's start, products, one ``completo`` line.

    Returns the appended log line.
    """
    spark = responses.sparkSession
    started = time.time()
    facts = _run_facts(responses, run_id)
    run_date = facts["snapshot_date"] if facts else None
    mine = responses.where(F.col("run_id") == F.lit(run_id))
    observations = None
    try:
        if facts:
            # The tree valid at the run's first fetch, compared inside the plan (no round trip of the time).
            leaves = cats.category_list(trees, run_info(mine).select("first_fetch").scalar())
        else:
            leaves = None  # no valid tree: the list written before stays
        n_categories = write_category_list(leaves, f"{targets.categories}/categorias.json").count() if leaves and not leaves.isEmpty() else 0
        observations = run_observations(mine, profile).persist()
        counts = observations.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("nombre").alias("u")).first()
        if counts["n"] > 0:
            info = run_info(mine).select("run_id", "tienda", "snapshot_date")
            snapshot = dedup_by_name(observations).join(info, "run_id")
            publish_store_day(snapshot, targets, facts["tienda"], facts["snapshot_date"])
        status = "exitoso" if counts["u"] > 0 else "sin_datos"
        line = log_line(spark, run_date, "completo", started, status, n_products=counts["n"], n_unique=counts["u"],
                        n_categories=n_categories, n_pages=counts["n"])
    except Exception as exc:
        line = log_line(spark, run_date, "completo", started, "error", f"{type(exc).__name__}: {exc}")
    finally:
        if observations is not None:
            observations.unpersist()
    run_log_io.append_runs(line, targets.run_log)
    return line


def run_all_refreshes(responses: DataFrame, targets: RefreshTargets,
                      profile: ext.SiteProfile = ext.DEFAULT_PROFILE,
                      cap: int | None = None) -> DataFrame:
    """Rebuild every store-day from all stored responses in one distributed pass.

    Every run is refreshed at once (everything is keyed by run id, no loop over
    runs); each store-day keeps the latest run that gives rows (by first fetch,
    then run id). All those store-days are written with one dynamic overwrite
    of the snapshot table and of the product table, and one log line per run
    is appended. Returns the written snapshot rows with their run id.
    """
    spark = responses.sparkSession
    observations = run_observations(responses, profile, cap)
    per_name = observations.groupBy("run_id", "nombre").agg(
        F.min(F.struct("seq", "url", "fetched_at", "product_id", "precio", "imagen")).alias("o"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Written once: both the snapshots and the per-run counts read it.
    firsts = materialize(per_name.select("run_id", "nombre", "_n", "o.*"), "refresh-all")
    info = run_info(responses).select("run_id", "tienda", "snapshot_date", "first_fetch")
    counts = firsts.groupBy("run_id").agg(F.sum("_n").alias("n_products"), F.count(F.lit(1)).alias("n_unique"))
    runs = info.join(counts, "run_id", "left")
    winners = (
        runs.where(F.col("n_unique") > 0)
        .groupBy("tienda", "snapshot_date")
        .agg(F.max(F.struct("first_fetch", "run_id")).getField("run_id").alias("run_id"))
    )
    rows = firsts.join(winners, "run_id")
    rows = rows.select(*SNAPSHOT_COLUMNS, "fetched_at", "seq", "run_id")
    (
        rows.hint("rebalance", "tienda", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tienda", "snapshot_date")
        .parquet(targets.snapshots)
    )
    written = spark.read.schema(rows.schema).parquet(targets.snapshots).join(winners, ["tienda", "snapshot_date", "run_id"], "left_semi")
    ptable.replace_store_days(table_rows(written), targets.products)
    seconds = (F.unix_micros("last_fetch") - F.unix_micros("first_fetch")).cast("double") / F.lit(1e6)
    facts = run_info(responses).join(counts, "run_id", "left")
    local_end = local_wallclock("last_fetch", LOCAL_UTC_OFFSET_HOURS)
    n = F.coalesce("n_products", F.lit(0)).cast("long")
    lines = facts.select(
        F.col("snapshot_date").alias("fecha"),
        F.date_format(local_end, "HH:mm:ss").alias("hora"),
        F.lit("productos").alias("tipo_ejecucion"),
        n.alias("cantidad_productos"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("productos_unicos"),
        F.lit(0).cast("long").alias("categorias_procesadas"),
        n.alias("paginas_procesadas"),
        F.round(seconds, 1).alias("duracion_segundos"),
        F.round(seconds / F.lit(60.0), 2).alias("duracion_minutos"),
        F.when(seconds > 0, F.round(n / seconds, 2)).otherwise(F.lit(0.0)).alias("velocidad_productos_x_seg"),
        F.when(F.coalesce("n_unique", F.lit(0)) > 0, "exitoso").otherwise("sin_datos").alias("estado"),
        F.lit("").alias("error"),
    )
    run_log_io.append_runs(lines, targets.run_log)
    return written.select("tienda", "snapshot_date", "nombre", "run_id", "product_id", "precio", "imagen", "url")
