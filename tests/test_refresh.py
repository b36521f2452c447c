"""Refresh runs end to end: snapshot partition, product table, run log, category list."""

import datetime as dt

import pytest

from shelfprice import jobs
from shelfprice.plans import refresh


RESPONSES = (
    "seq long, run_id long, store string, url string, status int, body string, fetched_at timestamp, category string, subcategory string"
)


def made_up_run(spark, run_id=5, n_filler=0):
    """A made-up refresh run: one sitemap, two pages of one name, a page that failed and one no sitemap lists."""
    pages = ["https://s.test/agua-500ml-1/p", "https://s.test/pan-2/p", "https://s.test/pan-2/p?x/p", "https://s.test/sal-3/p"]
    pages += [f"https://s.test/item-{i}/p" for i in range(100, 100 + n_filler)]
    sitemap = "<urlset>" + "".join(f"<url><loc>{u}</loc></url>" for u in pages) + "</urlset>"
    at = dt.datetime(2024, 3, 2, 1, 0, tzinfo=dt.timezone.utc)  # still the first of March in the store
    price = '<script>{"Price": %s}</script>'
    bodies = [(200, price % 10), (200, price % 20 + '<script>{"image": "//cdnprod.example/pan.jpg"}</script>'), (200, price % 99), (500, None)]
    bodies += [(200, price % 1)] * n_filler
    rows = [(1, run_id, "suc-1", "https://s.test/sitemap/product-0.xml", 200, sitemap, at, None, None)]
    rows += [(i, run_id, "suc-1", u, status, body, at, None, None) for i, (u, (status, body)) in enumerate(zip(pages, bodies), 2)]
    rows.append((len(rows) + 1, run_id, "suc-1", "https://s.test/unlisted-9/p", 200, price % 5, at, None, None))
    return spark.createDataFrame(rows, RESPONSES)


EXPECTED = {
    ("suc-1", dt.date(2024, 3, 1), "agua-500ml-1", "Agua 500ml 1", 10.0, None, "https://s.test/agua-500ml-1/p"),
    ("suc-1", dt.date(2024, 3, 1), "pan-2", "Pan 2", 20.0, "https://cdnprod.example/pan.jpg", "https://s.test/pan-2/p"),
}


def test_rebuild_of_all_runs_keeps_pages_beyond_the_fetch_cap(spark, tmp_path):
    responses = made_up_run(spark, n_filler=2001)
    assert refresh.run_all_refreshes(responses, refresh.RefreshTargets.under(str(tmp_path))).count() == 2003


def test_full_refresh_logs_one_line(spark, odd_dir, tmp_path):
    line = jobs.full_refresh(spark, odd_dir, out_dir=str(tmp_path)).collect()
    assert len(line) == 1
    row = line[0]
    assert row.run_type == "completo" and row.status in ("exitoso", "sin_datos") and row.n_categories > 0
    cats = refresh.read_category_list(spark, str(tmp_path / "categorias" / "categorias.json"))
    assert cats.count() == row.n_categories


def test_category_list_round_trip(spark, odd_dir, tmp_path):
    from shelfprice.operators import categories
    trees = spark.read.parquet(f"{odd_dir}/category_trees.parquet")
    expected = [tuple(r) for r in categories.category_list(trees).orderBy("pos").collect()]
    back = [tuple(r) for r in jobs.write_category_list(spark, odd_dir, str(tmp_path)).orderBy("pos").collect()]
    assert back == expected and expected
    with open(tmp_path / "categorias.json", encoding="utf-8") as fh:
        text = fh.read()
    # names are written as UTF-8 text, accents included, not as escapes
    assert all(name in text for _, name, _, _ in expected)
