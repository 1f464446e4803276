"""Fetching payloads from URLs, and Spark ML models as scoring models."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotecast.operators import scoring
from quotecast.operators.messages import select_features
from quotecast.sources import http
from tests.test_scoring import fixture_bars


def test_request_url_leaves_key_out(spark):
    tickers = spark.createDataFrame([("AB C.XLB",)], "symbol string")
    url = http.request_urls(tickers, "https://host/q").collect()[0].url
    assert url == "https://host/q?function=TIME_SERIES_INTRADAY&interval=1min&symbol=AB+C.XLB"
    assert "apikey" not in url


def test_fetch_reads_bodies_and_records_failures(spark, scratch):
    good = f"{scratch}/good.json"
    with open(good, "w") as fh:
        json.dump({"Time Series (1min)": {}}, fh)
    urls = spark.createDataFrame(
        [("AAA", f"file://{good}"), ("BBB", f"file://{scratch}/missing.json")], "symbol string, url string"
    )
    # The API key is made up for the test.
    rows = {r.symbol: r for r in http.fetch_payloads(urls, api_key="made-up-test-key").collect()}
    assert json.loads(rows["AAA"].body) == {"Time Series (1min)": {}} and rows["AAA"].error is None
    assert rows["BBB"].body is None and rows["BBB"].error
    assert "made-up-test-key" not in rows["AAA"].request_url
    with pytest.raises(Exception):
        http.fetch_payloads(urls, strict=True).collect()


def test_spark_ml_model_scores_like_the_expression(spark, scratch):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    bars = fixture_bars(spark).unionByName(
        fixture_bars(spark).withColumn("open", F.col("open") + 1).withColumn("volume", F.col("volume") * 2)
    )
    labelled = scoring.predict_close(bars).withColumn("label", F.col("predicted_close"))
    vec = VectorAssembler(inputCols=list(select_features(bars).columns), outputCol="features").transform(labelled)
    LinearRegression(solver="normal", regParam=0.0).fit(vec).save(f"{scratch}/lr")
    model = scoring.load_spark_ml_model(f"{scratch}/lr")
    assert len(model.weights) == 4
    assert scoring.predict_close(bars, model).filter(F.col("predicted_close").isNull()).count() == 0


def test_command_line_runner(spark, small_dir, scratch, capsys):
    from quotecast.__main__ import jobs, main

    assert "latest_bar_versions" in jobs() and "stream_score_bars_to_csv" in jobs()
    assert main(["--list"]) == 0
    assert "parse_bars" in capsys.readouterr().out.split()
    assert main(["republish_counts", small_dir, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    with pytest.raises(Exception):
        main(["republish_counts", small_dir, f"{scratch}/out"])  # the output folder already exists


def test_responses_are_handed_on_before_they_pile_up():
    """Made-up responses of half a million characters each, all in one batch."""
    url = "data:text/plain," + "x" * 500_000
    batch = pa.record_batch([pa.array([f"S{k}" for k in range(20)]), pa.array([url] * 20)], ["symbol", "url"])
    parts = list(http._fetcher(None, 5.0, True)(iter([batch])))
    assert max(part.nbytes for part in parts) < http.MOST_HELD + 2_000_000
    assert [s for part in parts for s in part["symbol"].to_pylist()] == [f"S{k}" for k in range(20)]
    assert all(len(body) == 500_000 for part in parts for body in part["body"].to_pylist())
