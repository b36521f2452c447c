"""Product keys against a plain Python version."""

import re
from collections import defaultdict
from urllib.parse import unquote

import pytest

from shelfprice import jobs
from shelfprice.operators.identity import with_product_key


def plain(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def plain_keys(rows):
    spelled = defaultdict(set)
    for _, _, url in rows:
        if found := re.search(r"/([^/]+)-([0-9]+)/p$", url or ""):
            spelled[plain(unquote(found[1]))].add(found[2])
    keys = {}
    for i, name, url in rows:
        name, sku = plain(name), re.search(r"-([0-9]+)/p$", url or "")
        number, shared = re.search(r"(?:^| )([0-9]{5,})$", name), spelled.get(name, ())
        keys[i] = sku[1] if sku else number[1] if number else min(shared) if name and len(shared) == 1 else name or None
    return keys


def test_keys_by_hand(spark):
    # Made-up products; two SKUs share the name 'té', so it can't stand for either.
    shop = "https://shop.test"
    rows = [
        (1, "whatever", f"{shop}/arroz-500-gr-123456/p"), (2, "ARROZ, 500 Gr.", None), (3, "Arroz 500 g 123456", ""),
        (4, "x", f"{shop}/t%C3%A9-1/p"), (5, "x", f"{shop}/t%C3%A9-2/p"), (6, "Té", None), (7, "***", None), (8, "Sal 1234", f"{shop}/sal/p"),
    ]
    found = with_product_key(spark.createDataFrame(rows, "id long, nombre string, url string")).collect()
    assert {r.id: r.product_key for r in found} == plain_keys(rows)
    assert [r.product_key for r in sorted(found)] == ["123456"] * 3 + ["1", "2", "té", None, "sal 1234"]


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_stored_rows_keep_their_columns(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    shelf = spark.read.parquet(f"{folder}/shelf_rows.parquet")
    found = {r.id: r.product_key for r in jobs.stable_product_ids(spark, folder, str(tmp_path)).collect()}
    assert found == plain_keys([tuple(r) for r in shelf.select("id", "nombre", "url").collect()])
    written = spark.read.parquet(f"{tmp_path}/productos").drop("product_key")
    assert written.schema == shelf.schema and written.exceptAll(shelf).isEmpty() and written.count() == shelf.count()
