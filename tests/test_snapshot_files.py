"""Snapshot-file readers and writers against a brute-force Python reading of the same files."""

import datetime as dt
import json
import math
import re

import pytest

from shelfprice import jobs
from tests.compare import assert_same, duck, rows_of_spark

NAME = re.compile(r"^(?:(.*)/)?([^/]+)/productos_(\d{4}-\d{2}-\d{2})\.json$")


def brute_force_records(files):
    chosen = {}
    for path in files:
        m = NAME.match(path)
        if not m:
            continue
        try:
            day = dt.date.fromisoformat(m.group(3))
        except ValueError:
            continue
        rank = (0 if m.group(1) == "output" else 1, path)
        key = (m.group(2), day)
        if key not in chosen or rank < chosen[key][0]:
            chosen[key] = (rank, path, m.group(2))
    out = []
    for (store_folder, day), (_, path, _) in chosen.items():
        try:
            doc = json.loads(files[path])
        except ValueError:
            continue
        if isinstance(doc, list):
            recs, env_store = doc, None
        elif isinstance(doc, dict):
            recs, env_store = doc.get("productos"), doc.get("tienda")
        else:
            continue
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs, 1):
            if isinstance(rec, dict):
                out.append((path, i, day, store_folder, env_store, rec))
    return out


def _ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()


def _price(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


@pytest.fixture(scope="module")
def odd_files(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/snapshot_files.parquet")
    return {r.path: r.body for r in df.collect()}


def test_read_snapshot_files_matches_brute_force(spark, odd_dir, odd_files):
    expected = sorted(
        (path, pos, day.isoformat(), rec.get("productId"), rec.get("nombre"), rec.get("marca"), rec.get("categoria"),
         rec.get("subcategoria"), rec["tienda"] if "tienda" in rec else env, _price(rec.get("precio")),
         rec.get("imagen"), rec.get("url"), _ts(rec.get("fecha_extraccion")))
        for path, pos, day, folder, env, rec in brute_force_records(odd_files)
    )
    _, got = rows_of_spark(jobs.read_snapshot_files(spark, odd_dir))
    assert sorted(got) == expected


def test_conform_products_defaults_absent_keys(spark, odd_dir, odd_files):
    expected = {}
    for path, pos, day, folder, env, rec in brute_force_records(odd_files):
        expected[(path, pos)] = (
            rec.get("productId", ""), rec.get("nombre", ""), rec.get("tienda", folder),
            _price(rec.get("precio", 0.0)), rec.get("stock", 1), rec.get("disponible", True),
            list(rec.get("clusters", [])) if rec.get("clusters", []) is not None else None,
        )
    rows = jobs.conform_products(spark, odd_dir).select(
        "path", "pos", "product_id", "name", "store", "price", "stock", "available", "clusters").collect()
    got = {(r.path, r.pos): (r.product_id, r.name, r.store, r.price, r.stock, r.available,
                             list(r.clusters) if r.clusters is not None else None) for r in rows}
    assert got == expected


def test_merge_catalog_first_row_per_id(spark, odd_dir, odd_files):
    best = {}
    for path, pos, day, folder, env, rec in brute_force_records(odd_files):
        pid = rec.get("productId")
        if not pid:
            continue
        key = (day, path, pos)
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, rec.get("nombre"))
    got = {r.product_id: ((r.snapshot_date, r.path, r.pos), r.nombre) for r in jobs.merge_catalog(spark, odd_dir).collect()}
    assert got == best


def test_load_panel_from_table(spark, sf001):
    from shelfprice.operators.panel import LOAD_PANEL_SQL

    assert_same(jobs.load_panel(spark, sf001), duck(sf001), LOAD_PANEL_SQL, key=["seq"])
