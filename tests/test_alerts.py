"""Price alerts while records arrive, on bars that the test makes up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from quotecast.operators.messages import MESSAGE_SCHEMA
from quotecast.plans import streams
from quotecast.sources import topic
from quotecast.sources.tables import read_table
from quotecast.streaming import alerts

KEY = ["symbol", "bar_ts"]


def record(offset: int, bar_time: str, close: float, symbol: str = "ACME"):
    """A made-up record; later offsets are published later."""
    value = {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": str(close), "5. volume": "1", "symbol": symbol}
    published = datetime(2024, 2, 5, tzinfo=timezone.utc) + timedelta(seconds=offset)
    key = f"2024-02-05 {bar_time}:00"
    return bytearray(key.encode()), bytearray(json.dumps(value).encode()), "q", 0, offset, published, 0


def test_alerts_across_stretches_and_symbols(spark, small_dir, scratch):
    """The first bars of a stretch are compared with the last ones before it, of the same symbol only."""
    rows = [record(1, "07:59", 10.0), record(2, "08:14", 11.0), record(3, "08:15", 12.0), record(4, "08:00", 50.0, "OTHER")]
    rows += [record(5, "12:00", 0.0), record(6, "12:01", 7.0)]  # no share of a price of 0
    topic.publish(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{scratch}/topics", "q")
    stream = topic.read_message_stream(spark, f"{scratch}/topics", "q")
    changes = alerts.price_alerts(stream, read_table(spark, small_dir, "tickers"))
    got = streams._latest_updates(
        changes, f"{scratch}/out", f"{scratch}/checkpoint", "t_alerts", KEY, streams.PRICE_ALERT_SCHEMA
    ).collect()
    assert sorted((f"{r.bar_ts:%H:%M}", f"{r.reference_ts:%H:%M}") for r in got) == [("08:14", "07:59"), ("08:15", "08:14")]
