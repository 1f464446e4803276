"""Scoring, rounding, positions, outside scorers, model selection and fitting."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.functions.model import TEST_MODEL, LinearModel, round_cents
from quotecast.operators import external, positions, reports, scoring
from quotecast.scorers import LinearFrameModel

BARS_SCHEMA = "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double"


def fixture_bars(spark):
    """Three bars made up for the test, 09:32 missing on purpose."""
    rows = [
        ("AAA", dt.datetime(2024, 1, 2, 9, 30), 100.0, 101.0, 99.5, 100.5, 1200.0),
        ("AAA", dt.datetime(2024, 1, 2, 9, 31), 100.5, 100.5, 100.5, 100.5, 300.0),
        ("AAA", dt.datetime(2024, 1, 2, 9, 33), 100.25, 102.0, 100.0, 101.75, 2500.0),
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


def odd_bars(spark):
    """Bars made up for the test: null, NaN and infinite inputs, null times and symbols."""
    nan = float("nan")
    rows = [
        ("AAA", dt.datetime(2024, 1, 2, 9, 30), None, 101.0, 99.5, 100.5, 1200.0),
        ("AAA", dt.datetime(2024, 1, 2, 9, 31), nan, 100.5, 100.5, 100.5, 300.0),
        ("AAA", None, 100.25, 102.0, 100.0, None, float("inf")),
        (None, dt.datetime(2024, 1, 2, 9, 33), 100.25, 102.0, 100.0, 101.75, 2500.0),
        (None, dt.datetime(2024, 1, 2, 9, 33), 100.25, 102.0, 100.0, 101.75, 2500.0),
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


def test_fixture_predictions_and_bins(spark):
    scored = scoring.predict_close(fixture_bars(spark)).orderBy("bar_ts")
    assert [r.predicted_close for r in scored.collect()] == [102.37, 101.58, 104.7]
    bins = reports.prediction_bins(scored).orderBy("bar_ts").collect()
    assert [(r.bin_start, r.bin_end) for r in bins] == [(102.2, 102.4), (101.4, 101.6), (104.6, 104.8)]


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.665,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_cents(F.col("x"))).collect()] == [0.12, 1.0, 2.66, 2.68]


def test_bad_inputs_give_null_predictions(spark):
    out = scoring.predict_close(odd_bars(spark)).collect()
    assert [r.predicted_close is None for r in out] == [True, True, True, False, False]


def test_bins_reject_too_few(spark):
    with pytest.raises(ValueError):
        reports.prediction_bins(scoring.predict_close(fixture_bars(spark)), max_bins=1)


def test_sample_rows_within_a_cent():
    # Published sample rows of the legacy scorer: open, high, low, predicted close.
    sample = [
        (1733.58, 1733.58, 1733.58, 1734.36),
        (1733.2177, 1734.165, 1732.7, 1734.33),
        (1737.48, 1737.48, 1735.02, 1736.34),
        (1735.65, 1737.615, 1735.65, 1737.96),
        (1738.06, 1739.57, 1738.06, 1740.02),
        (1738.85, 1738.85, 1738.85, 1739.63),
    ]
    m = TEST_MODEL
    for o, h, l, p in sample:
        est = m.intercept + m.w_open * o + m.w_high * h + m.w_low * l
        assert abs(est - p) <= 0.0100001


def test_index_rows_law_and_order(spark):
    bars = odd_bars(spark).unionByName(fixture_bars(spark)).repartition(5)
    indexed = positions.index_rows(bars).collect()
    by_symbol: dict = {}
    for r in indexed:
        by_symbol.setdefault(r.symbol, []).append(r)
    for rows in by_symbol.values():
        rows.sort(key=lambda r: r.row_idx)
        assert [r.row_idx for r in rows] == list(range(len(rows)))
    aaa = by_symbol["AAA"]
    assert aaa[0].bar_ts is None  # nulls first
    assert aaa[1].open is None and aaa[2].open == 100.0  # a null open sorts first at 09:30
    assert aaa[3].open == 100.5 and aaa[4].open != aaa[4].open  # NaN sorts last at 09:31


def test_index_rows_spans_partitions(spark):
    many = spark.range(0, 5000).select(
        F.lit("HOT").alias("symbol"),
        (F.lit(dt.datetime(2024, 1, 1)) + F.make_interval(mins=F.col("id").cast("int"))).alias("bar_ts"),
        *[F.col("id").cast("double").alias(c) for c in ["open", "high", "low", "close", "volume"]],
    ).repartition(7)
    out = positions.index_rows(many)
    assert out.filter(F.col("row_idx").cast("double") != F.col("open")).count() == 0


def test_indexing_runs_its_input_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def seen(row):
        runs.add(1)
        return row

    source = spark.createDataFrame(fixture_bars(spark).rdd.map(seen), BARS_SCHEMA)
    assert positions.index_rows(source).count() == runs.value == 3
    held = fixture_bars(spark).persist()
    assert positions.index_within_groups(held, ["symbol"], ["bar_ts"]).count() == 3
    assert held.storageLevel.useMemory  # the caller's own cache stays
    held.unpersist()


@pytest.mark.parametrize("most_starts", [positions.MAX_BROADCAST_STARTS, 0])
def test_bars_stay_in_place_while_group_starts_are_few(spark, monkeypatch, most_starts):
    monkeypatch.setattr(positions, "MAX_BROADCAST_STARTS", most_starts)
    bars = odd_bars(spark).unionByName(fixture_bars(spark))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the bars were many
    try:
        indexed = positions.index_rows(bars)
        plan = indexed._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.symbol or "", r.row_idx) for r in indexed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("Exchange hashpartitioning" in plan) == (most_starts == 0)
    assert found == [("", 0), ("", 1), *[("AAA", k) for k in range(6)]]


def test_attach_predictions_law(spark):
    bars = odd_bars(spark).unionByName(fixture_bars(spark))
    indexed = positions.index_rows(bars)
    preds = scoring.predict_close(indexed).select("symbol", "row_idx", "predicted_close")
    attached = scoring.attach_predictions(indexed, preds)
    expected = scoring.predict_close(indexed)
    cols = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "predicted_close", "row_idx"]
    assert sorted(map(repr, attached.select(*cols).collect())) == sorted(map(repr, expected.select(*cols).collect()))


def test_feature_lines_round_trip(spark):
    bars = odd_bars(spark).unionByName(fixture_bars(spark)).withColumn("volume", F.col("volume") * 1e4)
    lines = positions.format_feature_lines(bars)
    assert lines.filter(F.col("line").contains(" ")).count() == 0
    back = positions.parse_feature_lines(lines)
    want = bars.select("open", "high", "low", "volume")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))


def test_parse_feature_lines_wrong_width(spark):
    df = spark.createDataFrame([("[1,2,3]",), ("[1,,x,4]",), (None,)], "line string")
    out = positions.parse_feature_lines(df).collect()
    assert tuple(out[0]) == (None, None, None, None)
    assert tuple(out[1]) == (1.0, None, None, 4.0)


def test_command_scorer_matches_the_expression(spark):
    bars = odd_bars(spark).unionByName(fixture_bars(spark)).repartition(3)
    got = external.score_with_command(bars, external.line_scorer_command(TEST_MODEL))
    want = scoring.predict_close(bars)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_command_failures_raise(spark):
    bars = fixture_bars(spark)
    with pytest.raises(Exception, match="exited"):
        external.score_with_command(bars, [sys.executable, "-c", "import sys; sys.exit(3)"]).collect()
    with pytest.raises(Exception, match="printed"):
        external.score_with_command(bars, [sys.executable, "-c", "print(1.0); print(2.0)"]).collect()


@pytest.mark.parametrize("flush", ["True", "False"])
def test_one_process_scores_a_whole_partition(spark, flush):
    bars = fixture_bars(spark).crossJoin(spark.range(5000)).drop("id").repartition(3)
    program = f"import os, sys\nfor line in sys.stdin: print(os.getpid(), flush={flush})"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        scored = external.score_with_command(bars, [external.PYTHON_PLACEHOLDER, "-c", program])
        got = scored.groupBy("predicted_close").count().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 3 and sum(r["count"] for r in got) == bars.count()


def test_a_program_that_hangs_is_ended(spark):
    hangs = [external.PYTHON_PLACEHOLDER, "-c", "import time; time.sleep(600)"]
    with pytest.raises(Exception, match="scorer exited with -9"):
        external.score_with_command(fixture_bars(spark), hangs, timeout_seconds=1).collect()


def test_python_model_matches_the_expression(spark):
    m = TEST_MODEL
    model = LinearFrameModel(m.intercept, m.w_open, m.w_high, m.w_low, m.w_volume)
    bars = odd_bars(spark).unionByName(fixture_bars(spark))
    got = external.score_with_python_model(bars, model)
    want = scoring.predict_close(bars)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_python_model_never_sees_bad_rows(spark):
    class Strict:
        def predict(self, frame):
            assert np.isfinite(frame.to_numpy()).all()
            return np.zeros(len(frame))

    assert external.score_with_python_model(odd_bars(spark), Strict()).count() == 5


def registry(spark):
    rows = [
        (1, "a", 1, dt.datetime(2023, 1, 1), 0.0, 1.0, 0.0, 0.0, 0.0, "active"),
        (2, "b", 1, dt.datetime(2023, 6, 1), 1.0, 1.0, 0.0, 0.0, 0.0, "active"),
        (3, "c", 1, dt.datetime(2023, 6, 1), 2.0, 1.0, 0.0, 0.0, 0.0, "active"),
        (4, "d", 1, dt.datetime(2024, 1, 1), 3.0, 1.0, 0.0, 0.0, 0.0, "retired"),
    ]
    return spark.createDataFrame(
        rows,
        "model_id bigint, name string, version int, trained_at timestamp, intercept double, w_open double, "
        "w_high double, w_low double, w_volume double, status string",
    )


def test_registry_selection(spark):
    assert scoring.select_registry_model(registry(spark)).model_id == 3  # latest active, larger id on a tie
    assert scoring.select_registry_model(registry(spark), 4).intercept == 3.0
    with pytest.raises(ValueError):
        scoring.select_registry_model(registry(spark), 99)


def test_compare_models_one_pass(spark):
    out = {r.model_id: r for r in scoring.compare_models(fixture_bars(spark).withColumn("close", F.col("open")), registry(spark)).collect()}
    assert out[1].mae == 0.0 and out[4].mae == 3.0 and out[2].n == 3


def test_linear_model_from_row():
    m = LinearModel.from_row(type("R", (), {"__getitem__": lambda s, k: {"intercept": 1, "w_open": 2, "w_high": 3, "w_low": 4, "w_volume": 5, "model_id": 9}[k], "asDict": lambda s: {"model_id": 9}})())
    assert m.weights == [2.0, 3.0, 4.0, 5.0] and m.model_id == 9


def test_comparison_has_no_limit_of_models(spark):
    columns = "model_id long, name string, version int, status string, intercept double, w_open double, w_high double, w_low double, w_volume double"
    registry = spark.createDataFrame([(k, "m", 1, "active", float(k), 0.0, 0.0, 0.0, 0.0) for k in range(501)], columns)
    bars = spark.createDataFrame([(1.0, 1.0, 1.0, 10.0, 1.0)], "open double, high double, low double, close double, volume double")
    errors = {r.model_id: r.mae for r in scoring.compare_models(bars, registry).collect()}
    assert errors == {k: abs(k - 10.0) for k in range(501)}
