"""Polling rounds with responses in files, made up for the test."""

from __future__ import annotations

import json

import pytest
from quotecast.plans.polling import poll_and_score
from quotecast.streaming import scorer


def bar(**changed) -> dict:
    return {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10", "5. volume": "100"} | changed


RESPONSES = {
    "good": {"Time Series (1min)": {"2024-02-05 09:30:00": bar(), "2024-02-05 09:31:00": bar(**{"1. open": "abc"})}},
    "no_close": {"Time Series (1min)": {"2024-02-05 09:32:00": bar(**{"4. close": "?"}), "n/a": "closed"}},
    "limited": {"Note": "too many requests"},
    "empty": {"Time Series (1min)": {}},
}


def test_a_round_accounts_for_every_request(spark, scratch):
    for name, response in RESPONSES.items():
        with open(f"{scratch}/{name}.json", "w") as file:
            json.dump(response, file)
    asked = [("AAA", "good"), (" aaa", "no_close"), ("AAA", "limited"), ("BBB", "missing"), ("CCC", "empty")]
    requests = spark.createDataFrame([(s, f"file://{scratch}/{name}.json") for s, name in asked], "symbol string, url string")
    tickers = spark.createDataFrame([("AAA", "America/New_York")], "symbol string, source_tz string")

    def poll(number: int) -> list:
        folders = (f"{scratch}/{name}" for name in ("topics", f"round-{number}", "scored", "checkpoint"))
        return sorted(map(tuple, poll_and_score(spark, requests, tickers, *folders).collect()))

    want = [("AAA", 3, 0, 1, 4, 2), ("BBB", 1, 1, 0, 0, 0), ("CCC", 1, 0, 0, 0, 0)]
    assert poll(1) == want
    failed = spark.read.parquet(f"{scratch}/round-1/payloads").where("error IS NOT NULL").collect()
    assert [r.symbol for r in failed] == ["BBB"]
    quarantined = spark.read.parquet(f"{scratch}/round-1/quarantine").select("symbol", "reason").collect()
    assert sorted(map(tuple, quarantined)) == [("AAA", "rate_limited"), ("BBB", "no_response")]
    assert poll(2) == want  # the second round counts only what it added
    assert scorer.read_scored_output(spark, f"{scratch}/scored").count() == 8
    with pytest.raises(ValueError, match="another round"):
        poll(2)
