"""Price alerts: watch fetched product pages as a stream.

Each product (a store and a page) alerts when its price drops, and when no page has confirmed
its price for a while. Spark's state store keeps each product's last price, and a timer
on the stream's own time raises the second kind without a new page of the product. The
checkpoint covers state, timers and written alerts, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shelfprice.operators import extract as ext
from shelfprice.session import path_exists

DROP_PERCENT = 95
STALE_DAYS = 60
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ALERT_SCHEMA = "kind string, seq long, store string, url string, alert_at timestamp, price double, prev_price double"
_RAISED = "kind string, seq long, store string, url string, alert_micros long, price double, prev_price double"


class PriceWatch(StatefulProcessor):
    """Keeps one product's last priced page and raises its alerts.

    Pages arrive in order of time from batch to batch and in any order within one, so a batch's
    pages of one product (three numbers each) are sorted here.
    """

    def __init__(self, drop_percent: int, stale_days: int):
        self.drop_percent = drop_percent
        self.stale_micros = stale_days * 86_400_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "seq long, micros long, price double, stale boolean")

    def _due(self, micros: int) -> int:
        """The first millisecond of stream time at which a price seen at ``micros`` is stale."""
        return (micros + self.stale_micros) // 1000 + 1

    def _stale(self, key: tuple, seq: int, micros: int, price: float) -> Row:
        return Row(kind="stale", seq=seq, store=key[0], url=key[1], alert_micros=micros + self.stale_micros, price=None, prev_price=price)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen = sorted((r.micros, r.seq, r.price) for r in rows if r.price > 0)
        if not seen:
            return
        before = self.last.get() if self.last.exists() else None
        if before and not before[3]:
            self.handle.deleteTimer(self._due(before[1]))
        for micros, seq, price in seen:
            if before:
                if not before[3] and micros - before[1] > self.stale_micros:
                    yield self._stale(key, before[0], before[1], before[2])
                # Prices are compared as written: 0.95 isn't exact in binary.
                if Decimal(repr(price)) * 100 <= Decimal(repr(before[2])) * self.drop_percent:
                    yield Row(kind="drop", seq=seq, store=key[0], url=key[1], alert_micros=micros, price=price, prev_price=before[2])
            before = (seq, micros, price, False)
        self.last.update(before)
        self.handle.registerTimer(self._due(before[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        seq, micros, price, _ = self.last.get()
        self.last.update((seq, micros, price, True))
        yield self._stale(key, seq, micros, price)

    def close(self) -> None:
        pass


def price_alerts(responses: DataFrame, drop_percent: int = DROP_PERCENT, stale_days: int = STALE_DAYS) -> DataFrame:
    """Alerts of a stream of fetched responses.

    ``drop``: a page's price is at most ``drop_percent`` percent of the product's price before.
    ``stale``: the stream has moved on by more than ``stale_days`` days of 24 hours since the
    product's last priced page; ``seq`` and ``prev_price`` are that page's.
    """
    is_page = (F.col("status") == 200) & F.col("url").endswith("/p")
    # Every response moves the stream's time, so those without a price stay in (a filter would be
    # pushed below the watermark). Only these few values of each are shuffled, not the pages.
    seen = responses.withWatermark("fetched_at", "0 seconds").select(
        "store", "url", "seq", F.unix_micros("fetched_at").alias("micros"),
        F.coalesce(F.when(is_page, ext.page_price(F.col("body"))), F.lit(0.0)).alias("price"),
    )
    raised = seen.groupBy("store", "url").transformWithState(PriceWatch(drop_percent, stale_days), _RAISED, "Append", "EventTime")
    return raised.select("kind", "seq", "store", "url", F.timestamp_micros("alert_micros").alias("alert_at"), "price", "prev_price")


def start(responses: DataFrame, state_dir: str, available_now: bool = True, **options):
    """Start writing the alerts of a stream under ``state_dir``; started there again, it goes on where it stopped."""
    conf = responses.sparkSession.conf
    previous = conf.get(STATE_STORE)
    # Timers need this state store. A query keeps the settings that it was started with.
    conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = price_alerts(responses, **options).writeStream.format("parquet").outputMode("append")
        writer = writer.option("checkpointLocation", f"{state_dir}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start(f"{state_dir}/alerts")
    finally:
        conf.set(STATE_STORE, previous)


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far."""
    path = f"{state_dir}/alerts"
    return spark.read.schema(ALERT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ALERT_SCHEMA)


# Lets Python workers run the processor even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
