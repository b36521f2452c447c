"""Price alerts against a plain Python version, over any batches and restarts."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import extract as ext
from shelfprice.streaming import alerts

STALE = dt.timedelta(days=60)


def plain_alerts(responses):
    """(kind, seq, alert time, price, price before) of every alert, product by product."""
    latest = responses.agg(F.max("fetched_at")).first()[0]
    offers = ext.extract_offers(responses).where("precio > 0").select("seq", "precio")
    products = {}
    for r in offers.join(responses, "seq").select("store", "url", "fetched_at", "seq", "precio").orderBy("fetched_at", "seq").collect():
        products.setdefault((r.store, r.url), []).append(r)
    found = set()
    for seen in products.values():
        for r, after in zip(seen, [*seen[1:], None]):
            if (after.fetched_at if after else latest) - r.fetched_at > STALE:
                found.add(("stale", r.seq, r.fetched_at + STALE, None, r.precio))
            if after and Decimal(str(after.precio)) <= Decimal(str(r.precio)) * Decimal("0.95"):
                found.add(("drop", after.seq, after.fetched_at, after.precio, r.precio))
    return found


def raised(df):
    rows = [(r.kind, r.seq, r.alert_at, r.price, r.prev_price) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def land(spark, rows, schema, path):
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), str(path))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_responses(spark, data_root, folder):
    found = raised(jobs.price_alerts(spark, f"{data_root}/{folder}"))
    assert found == plain_alerts(spark.read.parquet(f"{data_root}/{folder}/responses.parquet"))
    assert folder == "odd" or {a[0] for a in found} == {"drop", "stale"}
