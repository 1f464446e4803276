"""Report tables, approximate summaries, CSV sink and scan, and plan shapes."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.operators import messages as msg
from quotecast.operators import reports, scoring
from quotecast.plans import archive, messages
from quotecast.sources import csv_files
from quotecast.sources.tables import read_table
from tests.conftest import rows_of


def test_approx_quantiles_rank_bound(spark, odd_dir):
    scored = read_table(spark, odd_dir, "scored_bars")
    got = {r.symbol: r for r in reports.error_quantiles(scored).collect()}
    pdf = scored.toPandas()
    pdf = pdf[np.isfinite(pdf["close"].astype(float)) & np.isfinite(pdf["predicted_close"].astype(float))]
    for sym, g in pdf.groupby("symbol", dropna=False):
        e = np.sort(np.abs(g["predicted_close"].to_numpy(float) - g["close"].to_numpy(float)))
        n = len(e)
        row = got[sym]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(e) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_predicted_series_is_ordered(spark, odd_dir):
    rows = archive.predicted_series(spark, odd_dir).collect()
    def key(r):
        return (r.symbol is not None, r.symbol or "", r.bar_ts is not None, r.bar_ts, r.predicted_close is not None,
                r.predicted_close if r.predicted_close is not None else 0.0)
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_features_use_nan_for_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0, 4.0)], "open double, high double, low double, volume double, close double")
    feats = reports.features_vs_close(df).collect()[0].features
    assert math.isnan(feats[0]) and feats[1:] == [1.0, 2.0, 3.0]
    vec = reports.assemble_features(df.withColumn("symbol", F.lit("A")).withColumn("bar_ts", F.current_timestamp()), as_vector=True)
    assert math.isnan(vec.collect()[0].features[0])


def test_csv_header_order_and_replace(spark, odd_dir, scratch):
    out = f"{scratch}/csv"
    os.makedirs(out)
    with open(f"{out}/old.csv", "w") as fh:
        fh.write("stale\n")
    result = archive.write_scored_csv(spark, odd_dir, out)
    assert not os.path.exists(f"{out}/old.csv")
    first = sorted(glob.glob(f"{out}/part-*.csv"))[0]
    with open(first) as fh:
        assert fh.readline().strip() == "Open,High,Low,Close,Volume,Date,Predicted Close Price,Symbol"
    scored = read_table(spark, odd_dir, "scored_bars").select(*csv_files.SCORED_CSV_COLUMNS)
    assert sorted(map(repr, result.collect())) == sorted(map(repr, scored.collect()))


def test_csv_without_symbol_column_reads_null(spark, scratch):
    path = f"{scratch}/ref"
    os.makedirs(path)
    # A seven-column file in the legacy layout, made up for the test.
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write("Open,High,Low,Close,Volume,Date,Predicted Close Price\n")
        fh.write("1733.58,1733.58,1733.58,1733.58,375.0,2020-12-24T11:13:00.000+05:30,1734.36\n")
    row = csv_files.read_scored_csv(spark, path).collect()[0]
    assert row.symbol is None and row.predicted_close == 1734.36
    assert row.bar_ts.isoformat() == "2020-12-24T05:43:00"


def test_parse_and_score_need_no_shuffle_or_python(spark, small_dir):
    scored = messages.predict_close(spark, small_dir)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    # The small symbol table is de-duplicated in one task and broadcast: no hash shuffle at all.
    assert "hashpartitioning(" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = archive.prediction_errors_by_symbol(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<close:double,predicted_close:double,symbol:string>" in plan or "written_at" not in plan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "quote_messages")
    tickers = read_table(spark, odd_dir, "tickers")
    from quotecast.operators import versions

    a = versions.latest_versions(msg.valid_records(messages_df, tickers))
    b = versions.latest_versions(msg.valid_records(messages_df.repartition(13), tickers))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_scoring_keeps_row_count(spark, odd_dir):
    bars = messages.parse_bars(spark, odd_dir)
    assert scoring.predict_close(bars).count() == read_table(spark, odd_dir, "quote_messages").count()


def test_local_dates_ignore_the_session_zone(spark, small_dir):
    base = rows_of_job(messages.missing_minutes, spark, small_dir)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        moved = rows_of_job(messages.missing_minutes, spark, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert moved == base


def test_larger_bars_ignore_the_session_zone(spark, small_dir):
    from quotecast.plans import series

    def starts() -> list:
        bars = series.rollup_bars(spark, small_dir).selectExpr("symbol", "bar_size", "unix_micros(bucket_start)", "n_bars")
        return sorted(map(tuple, bars.collect()))

    base = starts()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert starts() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def rows_of_job(job, spark, data_dir):
    return sorted((r.symbol, r.gap_start.timestamp(), r.gap_end.timestamp(), r.missing_minutes)
                  for r in job(spark, data_dir).collect())


def test_event_hours_ignore_the_session_zone(spark, small_dir):
    from quotecast.plans import event_bars

    def hours():
        return sorted(r[0] for r in event_bars.event_hourly_bars(spark, small_dir).selectExpr("unix_micros(bar_ts)").collect())

    base = hours()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        moved = hours()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert moved == base


def test_csv_dates_carry_a_numeric_offset(spark, small_dir, scratch):
    archive.write_scored_csv(spark, small_dir, f"{scratch}/csv")
    first = sorted(glob.glob(f"{scratch}/csv/part-*.csv"))[0]
    with open(first) as fh:
        fh.readline()
        line = fh.readline()
    assert "+00:00" in line


def test_report_tables_match_their_jobs(spark, odd_dir, scratch):
    listing = {r.table: r for r in archive.scored_report_tables(spark, odd_dir, f"{scratch}/reports").collect()}
    jobs = {
        "predicted_series": archive.predicted_series,
        "mean_close_by_bin": archive.mean_close_by_bin,
        "actual_vs_predicted": archive.actual_vs_predicted,
        "features_vs_close": archive.features_vs_close,
        "features_vs_prices": archive.features_vs_prices,
    }
    assert set(listing) == set(jobs)
    for name, job in jobs.items():
        written = spark.read.parquet(f"{scratch}/reports/{name}")
        expected = job(spark, odd_dir)
        assert listing[name].rows == written.count() == expected.count()
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.select(*written.columns).collect()))


def test_report_tables_from_scored_csv(spark, small_dir, scratch):
    from quotecast.plans import messages as message_jobs

    message_jobs.score_messages_batch(spark, small_dir, f"{scratch}/scored")
    listing = {r.table: r.rows for r in archive.scored_report_tables(
        spark, small_dir, f"{scratch}/reports", csv_dir=f"{scratch}/scored").collect()}
    n = spark.read.parquet(f"{small_dir}/quote_messages.parquet").count()
    assert listing["predicted_series"] == n and listing["actual_vs_predicted"] == 2 * n


def test_symbols_of_other_programs_are_read_as_written(spark, scratch):
    from quotecast.sources import csv_files

    # Symbols made up for the test; only this library writes the mark for coded ones.
    header = ",".join(name for _, name in csv_files.CSV_COLUMNS)
    with open(f"{scratch}/other.csv", "w") as file:
        file.write(f"{header}\n" + "".join(f"1,1,1,1,1,2024-02-05T00:00:00.000000+00:00,1,{s}\n" for s in ("X%25", "%0A")))
    assert sorted(r.symbol for r in csv_files.read_scored_csv(spark, f"{scratch}/other.csv").collect()) == ["%0A", "X%25"]
    own = ["X%25", "a\nb%0A", "%coded:x", "%coded:%25", "\r", " s "]
    rows = spark.createDataFrame([(s,) for s in own], "symbol string")
    for name, _ in csv_files.CSV_COLUMNS[:-1]:
        rows = rows.withColumn(name, F.lit(None).cast("timestamp" if name == "bar_ts" else "double"))
    csv_files.write_scored_csv(rows, f"{scratch}/own")
    assert sorted(r.symbol for r in csv_files.read_scored_csv(spark, f"{scratch}/own").collect()) == sorted(own)


def test_many_archived_batches_are_read_from_few_folders(spark, scratch):
    start = datetime(2024, 2, 5, tzinfo=timezone.utc)
    rows = [(1.0, 2.0, 0.5, 1.5, 10.0, start, 1.25, f"S{k}", 1000 + 7 * k, start) for k in range(300)]
    columns = "open double, high double, low double, close double, volume double, bar_ts timestamp, predicted_close double"
    scored = spark.createDataFrame(rows, f"{columns}, symbol string, batch_id long, written_at timestamp")
    scored.write.parquet(f"{scratch}/scored_bars.parquet")
    read = archive.read_scored_csv(spark, scratch)
    folders = {path.split("/")[-2] for path in read.inputFiles()}
    assert 1 < len(folders) <= archive.BATCH_FOLDERS and all(name.startswith("batch_id=") for name in folders)
    assert rows_of(read) == rows_of(scored.select(*read.columns))
