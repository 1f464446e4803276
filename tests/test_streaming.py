"""Topic transport and streaming scorers: replay, restart, empty batches, caps."""

from __future__ import annotations

import glob
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.operators import messages as msg
from quotecast.operators import scoring
from quotecast.plans import streams
from quotecast.sources import topic
from quotecast.sources.tables import read_table
from quotecast.streaming import scorer as sc
from tests.conftest import rows_of

COLS = scoring.SCORED_BAR_COLUMNS


def batch_scored(spark, data_dir):
    bars = msg.parse_bars(read_table(spark, data_dir, "quote_messages"), read_table(spark, data_dir, "tickers"))
    return scoring.predict_close(bars).select(*COLS)


def same(a, b):
    return sorted(map(repr, a.select(*COLS).collect())) == sorted(map(repr, b.select(*COLS).collect()))


@pytest.mark.parametrize("broker,name", [(None, "t"), ("", "t"), ("x", None), ("x", "")])
def test_null_broker_or_topic_raises(spark, broker, name):
    df = spark.createDataFrame([(b"k", b"v")], "key binary, value binary")
    with pytest.raises(ValueError):
        topic.publish(df, broker, name)
    with pytest.raises(ValueError):
        topic.read_message_stream(spark, broker, name)


def test_publish_appends(spark, scratch):
    df = spark.createDataFrame([(b"k", b"v"), (None, None), (b"k", b"v")], "key binary, value binary")
    topic.publish(df, scratch, "t")
    topic.publish(df, scratch, "t")
    back = topic.read_topic(spark, scratch, "t").select("key", "value").collect()
    assert len(back) == 6 and sum(1 for r in back if r.key is None) == 2


def test_stream_equals_batch_in_small_batches(spark, small_dir, scratch):
    broker = f"{scratch}/topics"
    topic.publish(read_table(spark, small_dir, "quote_messages"), broker, "q", max_records_per_file=200)
    stream = topic.read_message_stream(spark, broker, "q", max_files_per_trigger=1)
    scored = sc.scored_stream(stream, read_table(spark, small_dir, "tickers"))
    query = sc.start_scoring(scored, f"{scratch}/out", f"{scratch}/cp", "t_small_batches", trigger=sc.AVAILABLE_NOW)
    sc.run_available_now(query)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) > 1 and all(p["numInputRows"] <= 200 for p in batches)
    assert len(glob.glob(f"{scratch}/out/batch_id=*")) == len(batches)
    assert same(sc.read_scored_output(spark, f"{scratch}/out"), batch_scored(spark, small_dir))


def test_empty_batch_writes_nothing(spark, small_dir, scratch):
    broker = f"{scratch}/topics"
    topic.publish(read_table(spark, small_dir, "quote_messages"), broker, "q")
    stream = topic.read_message_stream(spark, broker, "q")
    scored = sc.scored_stream(stream, read_table(spark, small_dir, "tickers"))
    query = sc.start_scoring(scored, f"{scratch}/out", f"{scratch}/cp", "t_empty")
    try:
        query.processAllAvailable()
        before = sorted(os.listdir(f"{scratch}/out"))
        topic.publish(spark.createDataFrame([], msg.MESSAGE_SCHEMA), broker, "q")
        query.processAllAvailable()
        assert query.lastProgress["numInputRows"] == 0
    finally:
        query.stop()
    assert sorted(os.listdir(f"{scratch}/out")) == before


def test_keep_latest_leaves_last_batch(spark, small_dir, scratch):
    broker = f"{scratch}/topics"
    msgs = read_table(spark, small_dir, "quote_messages")
    topic.publish(msgs.limit(40), broker, "q")
    stream = topic.read_message_stream(spark, broker, "q", max_files_per_trigger=1)
    scored = sc.scored_stream(stream, read_table(spark, small_dir, "tickers"))
    query = sc.start_scoring(scored, f"{scratch}/out", f"{scratch}/cp", "t_latest_mode", keep="latest")
    try:
        query.processAllAvailable()
        last = msgs.orderBy("topic", "partition", "offset").limit(7)
        topic.publish(last, broker, "q")
        query.processAllAvailable()
    finally:
        query.stop()
    out = sc.read_scored_output(spark, f"{scratch}/out")
    assert same(out, batch_scored_of(spark, last, small_dir))
    assert streams.stream_score_keep_latest(spark, small_dir, batches=3).count() < msgs.count()


def batch_scored_of(spark, messages, data_dir):
    bars = msg.parse_bars(messages, read_table(spark, data_dir, "tickers"))
    return scoring.predict_close(bars).select(*COLS)


def test_restart_and_rerun(spark, small_dir):
    expected = batch_scored(spark, small_dir)
    assert same(streams.restart_scoring_from_checkpoint(spark, small_dir, batches=3), expected)
    assert same(streams.backfill_topic_available_now(spark, small_dir), expected)


def test_replayed_batch_replaces_its_folder(spark, scratch):
    rows = spark.createDataFrame(
        [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double, predicted_close double",
    )
    sink = sc.csv_batch_sink(scratch)
    sink(rows, 0)
    sink(rows, 0)
    sink(rows.limit(0), 1)
    assert sc.read_scored_output(spark, scratch).count() == 1
    assert not os.path.exists(f"{scratch}/batch_id=1")


def test_keep_all_and_latest_modes(spark, scratch):
    row = spark.createDataFrame(
        [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double, predicted_close double",
    )
    keep_all, keep_latest = sc.csv_batch_sink(f"{scratch}/all"), sc.csv_batch_sink(f"{scratch}/latest", "latest")
    for i in range(3):
        keep_all(row, i)
        keep_latest(row, i)
    assert sc.read_scored_output(spark, f"{scratch}/all").count() == 3
    assert sc.read_scored_output(spark, f"{scratch}/latest").count() == 1


def test_sink_writes_a_batch_in_two_jobs(spark, scratch):
    """One job writes the batch and one looks for a first row, as small batches mostly cost their jobs."""
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    write, row = sc.csv_batch_sink(f"{scratch}/out"), spark.createDataFrame([("A",)], "symbol string")
    batch = row.select(*[F.col("symbol") if c == "symbol" else F.lit(None).cast("double").alias(c) for c in COLS])
    try:
        context.setJobGroup(f"{scratch}/sink", "the sink")
        write(batch, 0)
        write(batch.filter("symbol = 'B'"), 1)
        context.setJobGroup(f"{scratch}/after", "a job that is listed after those of the sink")
        spark.range(1).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    while not tracker.getJobIdsForGroup(f"{scratch}/after"):
        time.sleep(0.1)
    assert len(tracker.getJobIdsForGroup(f"{scratch}/sink")) == 4
    assert [os.path.basename(f) for f in glob.glob(f"{scratch}/out/batch_id=*")] == ["batch_id=0"]


def test_rate_limit_caps_every_batch(spark, small_dir):
    out = streams.stream_rate_limit(spark, small_dir, max_records=150)
    assert same(out, batch_scored(spark, small_dir))
    # Each record gives one row, so the folders of the micro-batches show their sizes.
    folder = out.inputFiles()[0].rsplit("/batch_id=", 1)[0]
    sizes = [r["count"] for r in sc.read_scored_batches(spark, folder).groupBy("batch_id").count().collect()]
    assert len(sizes) > 5 and max(sizes) <= 150
    query = [q for q in spark.streams.active if q.name == "stream_rate_limit"]
    assert not query


def as_folder(spark, small_dir, scratch) -> str:
    """The small tables again, with the topic export stored as a folder of files."""
    for name in ("tickers", "quote_payloads"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    read_table(spark, small_dir, "quote_messages").repartition(3).write.parquet(f"{scratch}/quote_messages.parquet")
    return scratch


@pytest.mark.parametrize(
    "job",
    [
        streams.read_message_stream,
        streams.parse_message_stream,
        streams.stream_score_bars_to_csv,
        streams.stream_timed_run,
        streams.backfill_topic_available_now,
        streams.stream_latest_bar_per_symbol,
        streams.stream_error_windows,
        streams.stream_dedup_messages,
    ],
)
def test_topic_stored_as_a_folder_gives_the_same_rows(spark, small_dir, scratch, job):
    found = rows_of(job(spark, as_folder(spark, small_dir, scratch)))
    assert found and found == rows_of(job(spark, small_dir))


def test_timed_run_raises_when_the_stream_fails(spark, small_dir, scratch):
    os.symlink(f"{small_dir}/tickers.parquet", f"{scratch}/tickers.parquet")
    os.mkdir(f"{scratch}/quote_messages.parquet")
    with open(f"{scratch}/quote_messages.parquet/part-0.parquet", "wb") as damaged:
        damaged.write(b"made up: this is no Parquet file")
    with pytest.raises(Exception):
        streams.stream_timed_run(spark, scratch)


def test_scorer_resumes_in_a_later_call(spark, small_dir):
    found = streams.run_quote_scorer(spark, small_dir)
    assert same(found.drop("run"), batch_scored(spark, small_dir))
    early = read_table(spark, small_dir, "quote_messages").filter("timestamp < timestamp'2024-02-19T00:00:00Z'").count()
    assert found.filter("run = 1").count() == early > 0


def test_published_records_have_offsets_of_their_own(spark, scratch):
    records = spark.createDataFrame([(b"k", b"1"), (b"k", b"2"), (b"k", b"3")], "key binary, value binary")
    for _ in range(2):
        topic.publish(records, scratch, "t")
    assert topic.read_topic(spark, scratch, "t").select("topic", "partition", "offset").distinct().count() == 6
