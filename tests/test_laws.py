"""Laws the results must keep on the odd-rows tables (nulls, repeats, repeated keys)."""

from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import catalog as cat
from shelfprice.operators import inflation as infl
from shelfprice.operators import panel as pnl


def test_histogram_counts_cover_every_price(spark, odd_dir):
    shelf = spark.read.parquet(f"{odd_dir}/shelf_rows.parquet")
    latest = cat.latest_rows(shelf)
    for bins in (5, 20, 50):
        hist = cat.price_histogram(latest, bins).collect()
        assert len(hist) == bins
        assert sum(r.n for r in hist) == latest.where(F.col("precio").isNotNull()).count()
        assert all(a.bin_high == b.bin_low for a, b in zip(sorted(hist, key=lambda r: r.bin_no), sorted(hist, key=lambda r: r.bin_no)[1:]))


def test_equal_prices_histogram(spark):
    # made-up catalog where every price is the same
    df = spark.createDataFrame([(i, 1000.0) for i in range(4)], "id long, precio double")
    hist = cat.price_histogram(df, 5).collect()
    assert sum(r.n for r in hist) == 4 and len(hist) == 5
    assert [round(r.bin_low, 6) for r in hist] + [round(hist[-1].bin_high, 6)] == [999, 999.4, 999.8, 1000.2, 1000.6, 1001]


def test_histogram_labels_use_rounded_edges(spark):
    # made-up prices 0 to 164: the edge at 123 is a little less as a binary number
    df = spark.createDataFrame([(i, float(i)) for i in range(165)], "id long, precio double")
    labels = [r.label for r in cat.price_histogram(df).orderBy("bin_no").collect()]
    assert labels[14] == "$114-$123" and labels[15].startswith("$123-")


def test_change_histogram_counts(spark, odd_dir):
    changes = jobs.endpoint_changes(spark, odd_dir)
    hist = infl.change_histogram(changes).collect()
    assert sum(r.n for r in hist) == changes.where(F.col("change_pct").isNotNull()).count()
    assert len(hist) <= 30


def test_movement_shares_add_up(spark, odd_dir):
    d = jobs.movement_distribution(spark, odd_dir).first()
    assert d.n_up + d.n_down + d.n_flat == d.n_total
    if d.n_total:
        assert abs(d.share_up + d.share_down + d.share_flat - 100.0) < 1e-9


def test_changes_per_day_sum_to_events(spark, odd_dir):
    per_day = jobs.changes_per_day(spark, odd_dir).agg(F.sum("n_changes")).first()[0]
    assert per_day == jobs.price_change_events(spark, odd_dir).count()


def test_history_positions_are_dense(spark, odd_dir):
    h = jobs.product_history(spark, odd_dir)
    bad = h.groupBy("product_id").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count(F.lit(1)).alias("n"),
                                       F.max("n_rows").alias("m")).where(
        (F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("m") != F.col("n")))
    assert bad.count() == 0


def test_history_positions_survive_fewer_partitions(spark, odd_dir):
    from shelfprice.operators.history import history_rows, number_within
    rows = history_rows(spark.read.parquet(f"{odd_dir}/shelf_rows.parquet"))
    a = {r.id: r.pos for r in number_within(rows, "product_id", ["snapshot_date", "id"], partitions=3).collect()}
    b = {r.id: r.pos for r in number_within(rows, "product_id", ["snapshot_date", "id"], partitions=17).collect()}
    assert a == b


def test_empty_table_gives_default_kpis(spark, odd_dir):
    shelf = spark.read.parquet(f"{odd_dir}/shelf_rows.parquet").limit(0)
    k = infl.inflation_kpis(pnl.price_panel(shelf)).collect()
    assert len(k) == 1 and k[0].index_base_100 == 100.0 and k[0].n_dates == 0
    assert infl.endpoint_changes(pnl.price_panel(shelf)).count() == 0
    assert cat.price_summary(shelf.withColumn("precio", F.col("precio").cast("double"))).first().n_rows == 0


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    names = ["price_index", "run_metrics", "latest_snapshot", "backfill_extraction_time", "normalize_observations"]

    def snapshot():
        out = {}
        for name in names:
            df = getattr(jobs, name)(spark, sf0001)
            # instants are compared as epoch seconds, everything else as is
            cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
            out[name] = sorted(map(tuple, df.select(*cols).collect()), key=str)
        return out

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_literal_search_treats_pattern_as_text(spark):
    from shelfprice.operators.catalog import search_products
    from shelfprice.operators.inflation import search_history
    from tests.golden import golden_shelf

    # made-up names: one with a literal dot and bracket, one that a regex dot would also match
    shelf = golden_shelf(spark).limit(2).withColumn(
        "nombre", F.when(F.col("id") == 1, F.lit("Pan 1.5 kg [x]")).otherwise(F.lit("Pan 125 kg"))
    )
    assert [r.id for r in search_products(shelf, "1.5").collect()] == [1, 2]
    assert [r.id for r in search_products(shelf, "1.5 KG [X]", literal=True).collect()] == [1]
    panel = pnl.price_panel(shelf)
    assert [r.id for r in search_history(panel, "  1.5 kg [x] ", literal=True).collect()] == [1]
    assert [r.id for r in search_history(panel, "").collect()] == [1, 2]


def test_peso_text(spark):
    from shelfprice.functions.text import pesos_text

    df = spark.createDataFrame([(1234.99,), (None,), (0.0,), (1234567.5,), (-5.5,)], "p double")
    got = [r[0] for r in df.select(pesos_text(F.col("p"))).collect()]
    assert got == ["$1.234", "$0", "$0", "$1.234.567", "$-5"]


def test_cards_with_movement_filter(spark, sf001):
    from shelfprice.operators import history as hist

    shelf = spark.read.parquet(f"{sf001}/shelf_rows.parquet")
    for direction in ("up", "down", "flat"):
        cards = cat.catalog_cards(shelf, direction=direction, n=7).collect()
        latest = cat.latest_rows(shelf).select("id", "product_id", "nombre", "precio", "imagen")
        moved = cat.filter_movement(hist.with_previous_price(latest, hist.history_rows(shelf)), direction)
        expected = [r.id for r in moved.orderBy("id").limit(7).collect()]
        assert [c.id for c in sorted(cards, key=lambda c: c.id)] == expected


def test_documents_are_dealt_out_only_on_request(spark):
    from shelfprice.sources.tables import spread

    df = spark.range(1000).coalesce(1)
    assert spread(df) is df
    spark.conf.set("spark.shelfprice.document.partitions", "5")
    try:
        assert spread(df).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.shelfprice.document.partitions")


def test_last_two_rows_leave_each_task_before_the_shuffle(spark, sf001):
    from shelfprice.operators import history
    from shelfprice.sources.tables import read_table

    plan = history.last_two(history.history_rows(read_table(spark, sf001, "shelf_rows")))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Join" not in plan


