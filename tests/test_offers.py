"""Offers of the same product in other stores against a plain comparison of all names."""

import random
import re

from shelfprice import jobs
from shelfprice.operators import catalog, offers


def plain_name(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).strip()
    return re.sub(r"(^| )[0-9]{5,}$", "", words)


def match(a, b):
    if a == b:
        return True
    numbers = [{w for w in x.split(" ") if re.fullmatch("[0-9]+", w)} for x in (a, b)]
    x, y = ({n[i : i + 3] for i in range(len(n) - 2)} for n in (a, b))
    return numbers[0] == numbers[1] and bool(x | y) and 100 * len(x & y) >= 80 * len(x | y)


def plain_offers(rows):
    """(id, best id) of each product with an offer elsewhere, by comparing all pairs of names."""
    rows = [(i, s, plain_name(n), p) for i, s, n, p in rows if s is not None and p is not None and p > 0 and plain_name(n)]
    names = {r[2] for r in rows}
    near = {a: {b for b in names if match(a, b)} for a in names}
    best = {}
    for i, store, name, _ in rows:
        others = [(p, j) for j, s, n, p in rows if s != store and n in near[name]]
        if others:
            best[i] = min(others)[1]
    return best


def test_cheaper_elsewhere_equals_plain_comparison(spark):
    # Made-up names that differ by typing errors, word order, numbers and SKUs.
    draw = random.Random(1)
    base = ["Aceite de girasol cocinero botella 900 ml", "Yerba mate suave sin palo paquete 500 g", "Arroz largo fino", "Té", "Pan lactal blanco familiar 12345"]
    rows = []
    for i in range(160):
        name = draw.choice(base)
        if draw.random() < 0.6:
            at = draw.randrange(len(name))
            name = name[:at] + draw.choice(["", "x", " ", "-", "9", name[at : at + 1] * 2]) + name[at + 1 :]
        rows.append((i, draw.choice(["a", "b", "c", None]), draw.choice([name, name.upper(), name + " 7790001"]), draw.choice([0.0, 5.5, 7.0, 9.0, None])))
    rows += [(900, "a", "***", 1.0), (901, "b", "***", 1.0), (902, "a", "12345", 1.0), (903, "b", "ab", 2.0), (904, "a", "AB!", 3.0)]
    found = offers.cheaper_elsewhere(spark.createDataFrame(rows, "id long, tienda string, nombre string, precio double")).collect()
    assert {r.id: r.best_id for r in found} == plain_offers(rows)
    [one] = [r for r in found if r.id == 904]
    assert (one.name, one.best_name, one.best_tienda, one.best_price) == ("ab", "ab", "b", 2.0) and abs(one.saving_pct - 100 / 3) < 1e-9


def test_cheaper_elsewhere_on_stored_rows(spark, sf0001):
    latest = catalog.latest_snapshot(spark.read.parquet(f"{sf0001}/shelf_rows.parquet"))
    rows = [(r.id, r.tienda, r.nombre, r.precio) for r in latest.collect()]
    found = jobs.cheaper_elsewhere(spark, sf0001).collect()
    assert {r.id: r.best_id for r in found} == plain_offers(rows) and found
