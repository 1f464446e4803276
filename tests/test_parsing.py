"""Parsing topic records and payloads: hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.operators import messages as msg
from quotecast.plans import messages
from quotecast.session import OPEN_FOLDERS_CONF

UTC = dt.timezone.utc
TICKERS_SCHEMA = "symbol string, source_tz string"


def records(spark, rows):
    """Topic records made up for the test from (key text or None, value text/bytes or None)."""
    data = []
    for i, (key, value) in enumerate(rows):
        k = key.encode() if isinstance(key, str) else key
        v = value.encode() if isinstance(value, str) else value
        data.append((k, v, "bars_1min", 0, i, dt.datetime(2024, 2, 5, 15, 0, i % 60, tzinfo=UTC), 0))
    return spark.createDataFrame(data, msg.MESSAGE_SCHEMA)


def tickers(spark):
    return spark.createDataFrame(
        [("AAA", "America/New_York"), ("BBB.XLB", "Europe/London"), ("CCC.XBO", "Asia/Kolkata")], TICKERS_SCHEMA
    )


def bar_json(**extra):
    fields = {"1. open": "100.0000", "2. high": "101.0000", "3. low": "99.5000", "4. close": "100.5000", "5. volume": "1200"}
    fields.update(extra)
    return json.dumps({k: v for k, v in fields.items() if v is not None})


def test_well_formed_record(spark):
    bars = msg.parse_bars(records(spark, [("2024-01-02 09:30:00", bar_json(symbol="AAA"))]), tickers(spark)).collect()
    assert len(bars) == 1
    row = bars[0]
    assert row.symbol == "AAA"
    assert row.bar_ts == dt.datetime(2024, 1, 2, 14, 30)  # 09:30 New York is 14:30 UTC
    assert (row.open, row.high, row.low, row.close, row.volume) == (100.0, 101.0, 99.5, 100.5, 1200.0)


def test_keys_without_seconds_iso_and_bad(spark):
    rows = [
        ("2024-02-05 09:30", bar_json(symbol="CCC.XBO")),
        ("2024-02-05T09:30:00-05:00", bar_json(symbol="BBB.XLB")),
        ("n/a", bar_json(symbol="AAA")),
        (None, bar_json(symbol="AAA")),
        ("2024-02-05 09:30:00", bar_json(symbol="ZZZ")),
    ]
    got = [r.bar_ts for r in msg.parse_bars(records(spark, rows), tickers(spark)).collect()]
    assert got == [
        dt.datetime(2024, 2, 5, 4, 0),  # Kolkata is +05:30
        dt.datetime(2024, 2, 5, 14, 30),  # the key's own offset wins over the zone
        None,
        None,
        dt.datetime(2024, 2, 5, 9, 30),  # an unknown symbol reads as UTC
    ]


def test_session_zone_does_not_move_bar_times(spark):
    df = records(spark, [("2024-01-02 09:30:00", bar_json(symbol="AAA"))])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        micros = msg.parse_bars(df, tickers(spark)).select(F.unix_micros("bar_ts")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC).timestamp() * 1_000_000)


def test_bad_values_keep_their_rows(spark):
    # Malformed values made up for the test: broken JSON, empty, null, invalid UTF-8, a bare string.
    rows = [
        ("2024-01-02 09:30:00", "{bad"),
        ("2024-01-02 09:30:00", ""),
        ("2024-01-02 09:30:00", None),
        ("2024-01-02 09:30:00", b"\xff\xfe1. open"),
        ("2024-01-02 09:30:00", '"unavailable"'),
        ("2024-01-02 09:30:00", bar_json(symbol=" aaa ", **{"1. open": " 6.5 "})),
        ("2024-01-02 09:30:00", bar_json(symbol="AAA", **{"1. open": "abc"})),
        ("2024-01-02 09:30:00", bar_json(symbol="AAA", **{"1. open": "NaN"})),
        ("2024-01-02 09:30:00", bar_json(symbol="AAA", **{"4. close": None})),
        ("2024-01-02 09:30:00", json.dumps({"1. Open": "5", "2. high": "6", "symbol": "AAA"})),
    ]
    out = msg.parse_bars(records(spark, rows), tickers(spark)).collect()
    assert len(out) == len(rows)
    assert all(r.open is None for r in out[:5])
    assert out[5].symbol == "AAA" and out[5].open == 6.5
    assert out[6].open is None
    assert out[7].open != out[7].open  # NaN
    assert out[8].close is None and out[8].open == 100.0
    assert out[9].open is None and out[9].high == 6.0  # names are case-sensitive


def test_quarantine_reasons(spark):
    rows = [
        ("2024-01-02 09:30:00", None),
        ("2024-01-02 09:30:00", "{bad"),
        ("n/a", bar_json(symbol="AAA")),
        ("2024-01-02 09:30:00", bar_json()),
        ("2024-01-02 09:30:00", bar_json(symbol="AAA", **{"3. low": "abc"})),
        ("2024-01-02 09:30:00", bar_json(symbol="AAA")),
        ("2024-01-02 09:30:00", "{}"),
    ]
    got = [r.reason for r in msg.quarantine_reason(records(spark, rows), tickers(spark)).orderBy("offset").collect()]
    assert got == ["no_value", "bad_json", "no_time", "no_symbol", "bad_number", None, "no_symbol"]


def test_schema_without_bar_fields_raises_before_planning(spark):
    only_open = T.StructType([T.StructField("Open", T.DoubleType())])
    with pytest.raises(ValueError):
        msg.parse_bars(records(spark, []), tickers(spark), only_open)


def test_decode_replaces_invalid_utf8(spark):
    # The invalid byte is made up for the test.
    out = msg.decode_messages(records(spark, [("k", b"\xffok"), (None, b"")])).collect()
    assert out[0].value == "�ok"
    assert out[1].key is None and out[1].value == ""


# A payload made up for the test: three bars, 09:32 missing on purpose.
PAYLOAD = json.dumps(
    {
        "Meta Data": {"2. Symbol": "AAA"},
        "Time Series (1min)": {
            "2024-01-02 09:33:00": {"1. open": "100.2500", "2. high": "102.0000", "3. low": "100.0000", "4. close": "101.7500", "5. volume": "2500"},
            "2024-01-02 09:31:00": {"1. open": "100.5000", "2. high": "100.5000", "3. low": "100.5000", "4. close": "100.5000", "5. volume": "300"},
            "2024-01-02 09:30:00": {"1. open": "100.0000", "2. high": "101.0000", "3. low": "99.5000", "4. close": "100.5000", "5. volume": "1200"},
        },
    }
)


def payloads(spark, bodies):
    return spark.createDataFrame([(i, "AAA", b) for i, b in enumerate(bodies)], "payload_id bigint, symbol string, body string")


def test_large_symbol_tables_are_not_broadcast(spark):
    big = spark.createDataFrame([(f"S{i}", "UTC") for i in range(50)] + [("S1", "Asia/Tokyo")], TICKERS_SCHEMA)
    over_bound = msg.zone_table(big, max_broadcast_rows=10)
    within_bound = msg.zone_table(big)
    assert over_bound.count() == within_bound.count() == 50  # de-duplicated either way
    assert "broadcast" not in over_bound._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in within_bound._jdf.queryExecution().analyzed().toString().lower()


def test_records_are_split_without_sorting_them(spark, small_dir, scratch, monkeypatch):
    """Sorting would take memory for all records of a task."""
    write, open_folders = DataFrameWriter.parquet, []

    def noted(writer, path, *args, **kwargs):
        open_folders.append(int(spark.conf.get(OPEN_FOLDERS_CONF, "0")))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(OPEN_FOLDERS_CONF, None)
    messages.quarantine_bad_messages(spark, small_dir, f"{scratch}/out")
    assert open_folders == [2] and spark.conf.get(OPEN_FOLDERS_CONF, None) == before
    assert {path.name for path in Path(scratch, "out").glob("outcome=*")} == {"outcome=bars", "outcome=quarantine"}
