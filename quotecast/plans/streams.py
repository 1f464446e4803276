"""Streaming jobs over the quote topic.

The topic export ``quote_messages`` stands in for the topic: the jobs read it
as a stream through the files transport (or republish it into a topic folder
of many files when a job needs several micro-batches).  Each run works in a
fresh folder of the session's shared work root, with the query's checkpoint
beside its output, and returns what the sink wrote, read back.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotecast.functions.model import TEST_MODEL
from quotecast.operators import messages as msg
from quotecast.operators.scoring import SCORED_BAR_COLUMNS, select_registry_model
from quotecast.plans import ingest
from quotecast.plans import messages as msg_sql
from quotecast.plans.sql_parts import PARSED_RECORDS_CTE, TEST_MODEL_PREDICTION
from quotecast.session import new_work_dir
from quotecast.sources import topic
from quotecast.sources.tables import read_table
from quotecast.streaming import alerts, monitors
from quotecast.streaming import scorer as sc

EXPORT_TOPIC = "quote_messages.parquet"
QUOTE_TOPIC = "bars_1min"


def _tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def _export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.read_message_stream(spark, data_dir, EXPORT_TOPIC)


def _republish(spark: SparkSession, data_dir: str, broker: str, max_records_per_file: int) -> None:
    """Copy the export into a topic folder of files holding at most the given records."""
    topic.publish(read_table(spark, data_dir, "quote_messages"), broker, QUOTE_TOPIC, max_records_per_file=max_records_per_file)


def _files_per_batch(spark: SparkSession, broker: str, batches: int) -> int:
    """How many of the topic's files each of ``batches`` micro-batches has to take."""
    return max(1, math.ceil(len(topic.read_topic(spark, broker, QUOTE_TOPIC).inputFiles()) / batches))


def _wait_for_batches(query: StreamingQuery, n: int) -> None:
    """Wait until ``n`` micro-batches with records have finished, however long they take."""
    while sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0) < n:
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.2)


def _append_to_parquet(df: DataFrame, out: str, checkpoint: str, name: str) -> None:
    query = (
        df.writeStream.queryName(name)
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    sc.run_available_now(query)


# -- reading and parsing the stream -------------------------------------------------

def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest record, every record once per occurrence."""
    base = new_work_dir(spark, "read-stream")
    _append_to_parquet(_export_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint", "read_message_stream")
    return spark.read.schema(msg.MESSAGE_SCHEMA).parquet(f"{base}/out")


def parse_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic stream parsed into a typed bar."""
    base = new_work_dir(spark, "parse-stream")
    bars = msg.parse_bars(_export_stream(spark, data_dir), _tickers(spark, data_dir))
    _append_to_parquet(bars, f"{base}/out", f"{base}/checkpoint", "parse_message_stream")
    return spark.read.parquet(f"{base}/out").select(*msg.BAR_COLUMNS)


# -- scoring streams ----------------------------------------------------------------

def stream_score_bars_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named scoring query on a 5-second trigger, one CSV folder per micro-batch."""
    base = new_work_dir(spark, "score-stream")
    scored = sc.scored_stream(_export_stream(spark, data_dir), _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(scored, f"{base}/out", f"{base}/checkpoint", "stream_score_bars_to_csv")
    sc.run_until_caught_up(query)
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def stream_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer keeps running through micro-batches that bring no records.

    After the topic is consumed, an empty file lands in the topic folder; the
    micro-batch it causes holds no rows and must write and remove nothing.
    """
    base = new_work_dir(spark, "skip-empty")
    broker = f"{base}/topics"
    _republish(spark, data_dir, broker, max_records_per_file=0)
    stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC)
    scored = sc.scored_stream(stream, _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(scored, f"{base}/out", f"{base}/checkpoint", "stream_skip_empty")
    try:
        query.processAllAvailable()
        empty = spark.createDataFrame([], msg.MESSAGE_SCHEMA)
        topic.publish(empty, broker, QUOTE_TOPIC)
        query.processAllAvailable()
    finally:
        query.stop()
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def stream_timed_run(spark: SparkSession, data_dir: str, max_wait_seconds: float = 50.0) -> DataFrame:
    """The scorer on a 5-second trigger, waited on for at most 50 s, then stopped.

    The wait ends early once every available record has been written.
    """
    base = new_work_dir(spark, "timed-run")
    scored = sc.scored_stream(_export_stream(spark, data_dir), _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(scored, f"{base}/out", f"{base}/checkpoint", "stream_timed_run")
    sc.run_timed(query, max_wait_seconds)
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def stream_rate_limit(spark: SparkSession, data_dir: str, max_records: int | None = None) -> DataFrame:
    """The scorer with each micro-batch reading at most ``max_records`` records.

    The default is 10 records per topic partition.  With the files transport
    the topic is republished in files of at most ``max_records`` records and
    each trigger takes one file; Kafka would use ``maxOffsetsPerTrigger``.
    """
    messages = read_table(spark, data_dir, "quote_messages")
    if max_records is None:
        partitions = messages.select("topic", "partition").distinct().count()
        max_records = 10 * max(1, partitions)
    base = new_work_dir(spark, "rate-limit")
    broker = f"{base}/topics"
    _republish(spark, data_dir, broker, max_records_per_file=max_records)
    stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC, max_files_per_trigger=1)
    scored = sc.scored_stream(stream, _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(
        scored, f"{base}/out", f"{base}/checkpoint", "stream_rate_limit", trigger=sc.AVAILABLE_NOW
    )
    sc.run_available_now(query)
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def stream_score_keep_latest(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Each micro-batch overwrites one folder, so only the last batch remains."""
    base = new_work_dir(spark, "keep-latest")
    broker = f"{base}/topics"
    rows = read_table(spark, data_dir, "quote_messages").count()
    _republish(spark, data_dir, broker, max_records_per_file=max(1, math.ceil(rows / batches)))
    files = _files_per_batch(spark, broker, batches)
    stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC, max_files_per_trigger=files)
    scored = sc.scored_stream(stream, _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(
        scored, f"{base}/out", f"{base}/checkpoint", "stream_score_keep_latest", trigger=sc.AVAILABLE_NOW, keep="latest"
    )
    sc.run_available_now(query)
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def restart_scoring_from_checkpoint(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Stop the scorer after its first micro-batch and restart it from the checkpoint."""
    base = new_work_dir(spark, "restart")
    broker = f"{base}/topics"
    rows = read_table(spark, data_dir, "quote_messages").count()
    _republish(spark, data_dir, broker, max_records_per_file=max(1, math.ceil(rows / batches)))
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    files = _files_per_batch(spark, broker, batches)

    def start() -> StreamingQuery:
        stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC, max_files_per_trigger=files)
        scored = sc.scored_stream(stream, _tickers(spark, data_dir), TEST_MODEL)
        return sc.start_scoring(scored, out, checkpoint, "restart_scoring_from_checkpoint")

    first = start()
    try:
        _wait_for_batches(first, 1)
    finally:
        first.stop()
    sc.run_until_caught_up(start())
    return sc.read_scored_output(spark, out).select(*SCORED_BAR_COLUMNS)


def backfill_topic_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score everything in the topic in one self-stopping run; a rerun adds nothing."""
    base = new_work_dir(spark, "backfill")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    for _ in range(2):
        scored = sc.scored_stream(_export_stream(spark, data_dir), _tickers(spark, data_dir), TEST_MODEL)
        query = sc.start_scoring(scored, out, checkpoint, "backfill_topic_available_now", trigger=sc.AVAILABLE_NOW)
        sc.run_available_now(query)
    return sc.read_scored_output(spark, out).select(*SCORED_BAR_COLUMNS)


def end_to_end_quote_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved payloads to the topic, then the topic as a stream to scored CSV."""
    base = new_work_dir(spark, "end-to-end")
    broker = f"{base}/topics"
    ingest.ingest_payloads(spark, read_table(spark, data_dir, "quote_payloads"), broker, QUOTE_TOPIC, f"{base}/quarantine")
    stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC)
    scored = sc.scored_stream(stream, _tickers(spark, data_dir), TEST_MODEL)
    query = sc.start_scoring(scored, f"{base}/out", f"{base}/checkpoint", "end_to_end_quote_scoring")
    sc.run_until_caught_up(query)
    return sc.read_scored_output(spark, f"{base}/out").select(*SCORED_BAR_COLUMNS)


def score_topic(
    spark: SparkSession,
    tickers: DataFrame,
    broker: str,
    topic_name: str,
    out_dir: str,
    checkpoint_dir: str,
    transport: str = "files",
    options: dict[str, str] | None = None,
    trigger: sc.Trigger = sc.AVAILABLE_NOW,
    model: sc.Scorer = TEST_MODEL,
) -> None:
    """Score the topic's new records into ``out_dir``, and remember them in ``checkpoint_dir``.

    A later call with the same two folders goes on where this one ended, so no
    record is lost or scored twice.  By default it ends when it has caught up;
    with another trigger it runs until it is stopped.  ``options`` are the
    connector's.  A stream that fails raises.

    ``model`` is a linear model, such as one of a registry, or a function that takes
    parsed bars and adds ``predicted_close``.  Each row keeps the ``model_id`` of the
    model that scored it, null for one without an id, and later calls may use another.
    """
    messages = topic.read_message_stream(spark, broker, topic_name, transport, options=options)
    scored = sc.scored_stream(messages, tickers, model).withColumn(
        "model_id", F.lit(getattr(model, "model_id", None)).cast("long")
    )
    query = sc.start_scoring(scored, out_dir, checkpoint_dir, "score_topic", trigger=trigger, more_columns=["model_id"])
    sc.run_available_now(query)


def run_quote_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """The scoring service in two separate runs over a topic that grows between them.

    The topic first holds the records published before 2024-02-19, then all.
    ``run`` tells which call scored a record.
    """
    base = new_work_dir(spark, "quote-scorer")
    broker, out, checkpoint = f"{base}/topics", out_dir or f"{base}/out", checkpoint_dir or f"{base}/checkpoint"
    messages, tickers = read_table(spark, data_dir, "quote_messages"), _tickers(spark, data_dir)
    first = F.col("timestamp") < F.lit("2024-02-19T00:00:00Z").cast("timestamp")
    topic.publish(messages.filter(first), broker, QUOTE_TOPIC)
    score_topic(spark, tickers, broker, QUOTE_TOPIC, out, checkpoint)
    earlier = sc.read_scored_batches(spark, out).agg(F.max("batch_id")).first()[0]
    topic.publish(messages.filter(~first), broker, QUOTE_TOPIC)
    score_topic(spark, tickers, broker, QUOTE_TOPIC, out, checkpoint)
    run = F.when(F.col("batch_id") <= F.lit(-1 if earlier is None else earlier), 1).otherwise(2)
    return sc.read_scored_batches(spark, out).select(*SCORED_BAR_COLUMNS, run.alias("run"))


def switch_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the oldest active model, then go on with the newest one.

    The first call finds the records published before 2024-02-19, the second all; rows
    of the first keep its predictions.
    """
    base = new_work_dir(spark, "switch-model")
    broker, out, checkpoint = f"{base}/topics", f"{base}/out", f"{base}/checkpoint"
    messages, tickers = read_table(spark, data_dir, "quote_messages"), _tickers(spark, data_dir)
    models = read_table(spark, data_dir, "models")
    oldest = models.where("status = 'active'").orderBy("trained_at", "model_id").first()
    if oldest is None:
        raise ValueError("the model registry holds no active model")
    first = F.col("timestamp") < F.lit("2024-02-19T00:00:00Z").cast("timestamp")
    for arrived, model_id in ((messages.filter(first), oldest["model_id"]), (messages.filter(~first), None)):
        model = select_registry_model(models, model_id)
        topic.publish(arrived, broker, QUOTE_TOPIC)
        score_topic(spark, tickers, broker, QUOTE_TOPIC, out, checkpoint, model=model)
    return sc.read_scored_batches(spark, out, ["model_id"]).select(*SCORED_BAR_COLUMNS, "model_id")


# -- stateful monitors --------------------------------------------------------------

LATEST_BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("bar_ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]]
    + [T.StructField("published_at", T.TimestampType())]
)
ERROR_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
    ]
)
PRICE_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("reference_ts", T.TimestampType()),
        T.StructField("change", T.DoubleType()),
    ]
)


def _latest_updates(df: DataFrame, out: str, checkpoint: str, name: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Run a monitor over everything available and return the newest row of each key."""
    query = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(monitors.update_log_sink(out, key, schema))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    sc.run_available_now(query)
    return monitors.read_latest_versions(df.sparkSession, out, key, schema)


def stream_latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid bar per symbol, kept as stream state."""
    base = new_work_dir(spark, "latest-bar")
    latest = monitors.latest_bar_per_symbol(_export_stream(spark, data_dir), _tickers(spark, data_dir))
    name = "stream_latest_bar_per_symbol"
    return _latest_updates(latest, f"{base}/out", f"{base}/checkpoint", name, ["symbol"], LATEST_BAR_SCHEMA)


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online model error per symbol and hour of bar time, late records included."""
    base = new_work_dir(spark, "error-windows")
    errors = monitors.hourly_errors(_export_stream(spark, data_dir), _tickers(spark, data_dir), TEST_MODEL)
    key = ["symbol", "window_start"]
    return _latest_updates(errors, f"{base}/out", f"{base}/checkpoint", "stream_error_windows", key, ERROR_WINDOW_SCHEMA)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) passed downstream once."""
    base = new_work_dir(spark, "dedup")
    deduped = monitors.dedup_records(_export_stream(spark, data_dir))
    _append_to_parquet(deduped, f"{base}/out", f"{base}/checkpoint", "stream_dedup_messages")
    return spark.read.schema(msg.MESSAGE_SCHEMA).parquet(f"{base}/out")


def stream_price_alerts(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Bars whose close moved by 1 % or more within 15 minutes, as they stand after the last record.

    Each of the micro-batches logs the alerts it raises, corrects or withdraws.
    """
    base = new_work_dir(spark, "price-alerts")
    broker = f"{base}/topics"
    rows = read_table(spark, data_dir, "quote_messages").count()
    _republish(spark, data_dir, broker, max_records_per_file=max(1, math.ceil(rows / batches)))
    files = _files_per_batch(spark, broker, batches)
    stream = topic.read_message_stream(spark, broker, QUOTE_TOPIC, max_files_per_trigger=files)
    changes = alerts.price_alerts(stream, _tickers(spark, data_dir))
    key = ["symbol", "bar_ts"]
    latest = _latest_updates(changes, f"{base}/out", f"{base}/checkpoint", "stream_price_alerts", key, PRICE_ALERT_SCHEMA)
    return latest.where("change IS NOT NULL")


# -- DuckDB statements -------------------------------------------------------------
# A stream's final output does not depend on how records fall into micro-batches,
# so each streaming job is stated by the batch statement of the same result.

READ_MESSAGE_STREAM_SQL = "SELECT * FROM quote_messages"
STREAM_DEDUP_MESSAGES_SQL = "SELECT DISTINCT * FROM quote_messages"
PARSE_MESSAGE_STREAM_SQL = msg_sql.PARSE_BARS_SQL
STREAM_SCORE_BARS_TO_CSV_SQL = msg_sql.PREDICT_CLOSE_SQL
STREAM_SKIP_EMPTY_SQL = msg_sql.PREDICT_CLOSE_SQL
STREAM_TIMED_RUN_SQL = msg_sql.PREDICT_CLOSE_SQL
STREAM_RATE_LIMIT_SQL = msg_sql.PREDICT_CLOSE_SQL
RESTART_SCORING_FROM_CHECKPOINT_SQL = msg_sql.PREDICT_CLOSE_SQL
BACKFILL_TOPIC_AVAILABLE_NOW_SQL = msg_sql.PREDICT_CLOSE_SQL
RUN_QUOTE_SCORER_SQL = "WITH " + PARSED_RECORDS_CTE + f"""
SELECT symbol, bar_ts, "open", high, low, "close", volume, {TEST_MODEL_PREDICTION} AS predicted_close,
       CASE WHEN "timestamp" < TIMESTAMPTZ '2024-02-19 00:00:00+00' THEN 1 ELSE 2 END AS run
FROM checked
"""

_LINEAR_PREDICTION = """
CASE WHEN isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite(volume)
     THEN round_even((intercept + w_open * "open" + w_high * high + w_low * low + w_volume * volume) * 100, 0) / 100
END
"""

SWITCH_SCORING_MODEL_SQL = "WITH " + PARSED_RECORDS_CTE + f""",
active AS (
    SELECT *, row_number() OVER (ORDER BY trained_at, model_id) AS from_first,
           row_number() OVER (ORDER BY trained_at DESC, model_id DESC) AS from_last
    FROM models WHERE status = 'active'
)
SELECT symbol, bar_ts, "open", high, low, "close", volume, {_LINEAR_PREDICTION} AS predicted_close, model_id
FROM checked JOIN active
  ON CASE WHEN "timestamp" < TIMESTAMPTZ '2024-02-19 00:00:00+00' THEN from_first = 1 ELSE from_last = 1 END
"""

STREAM_LATEST_BAR_PER_SYMBOL_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT symbol,
       arg_max(bar_ts, k) AS bar_ts, arg_max("open", k) AS "open", arg_max(high, k) AS high,
       arg_max(low, k) AS low, arg_max("close", k) AS "close", arg_max(volume, k) AS volume,
       arg_max("timestamp", k) AS published_at
FROM (SELECT *, (bar_ts, "timestamp", topic, "partition", "offset") AS k FROM checked WHERE valid)
GROUP BY symbol
"""

STREAM_ERROR_WINDOWS_SQL = "WITH " + PARSED_RECORDS_CTE + f"""
SELECT symbol, time_bucket(INTERVAL 1 HOUR, bar_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, bar_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n, avg(abs(p - "close")) AS mae, avg(p - "close") AS bias
FROM (SELECT *, {TEST_MODEL_PREDICTION} AS p FROM checked)
WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL AND p IS NOT NULL AND isfinite("close")
GROUP BY ALL
"""

END_TO_END_QUOTE_SCORING_SQL = "WITH " + ingest.SERIES_MEMBERS + f""",
bars AS (
    SELECT m.symbol,
           timezone(COALESCE(t.source_tz, 'UTC'),
                    COALESCE(try_strptime(m.member, '%Y-%m-%d %H:%M:%S'), try_strptime(m.member, '%Y-%m-%d %H:%M')))
           AS bar_ts,
           CASE WHEN json_type(m.v) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(m.v, '$."1. open"')) AS DOUBLE) END AS "open",
           CASE WHEN json_type(m.v) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(m.v, '$."2. high"')) AS DOUBLE) END AS high,
           CASE WHEN json_type(m.v) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(m.v, '$."3. low"')) AS DOUBLE) END AS low,
           CASE WHEN json_type(m.v) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(m.v, '$."4. close"')) AS DOUBLE) END AS "close",
           CASE WHEN json_type(m.v) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(m.v, '$."5. volume"')) AS DOUBLE) END AS volume
    FROM members m LEFT JOIN tickers t ON t.symbol = upper(trim(m.symbol))
    WHERE m.from_last = 1
)
SELECT symbol, bar_ts, "open", high, low, "close", volume, {TEST_MODEL_PREDICTION} AS predicted_close FROM bars
"""

STREAM_PRICE_ALERTS_SQL = "WITH " + PARSED_RECORDS_CTE + """,
final AS (
    SELECT symbol, bar_ts, arg_max("close", ("timestamp", topic, "partition", "offset")) AS "close"
    FROM checked WHERE valid GROUP BY ALL
),
compared AS (
    SELECT *, first(bar_ts) OVER earlier AS reference_ts, first("close") OVER earlier AS c
    FROM final
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY bar_ts
        RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT symbol, bar_ts, "close", reference_ts, "close" / c - 1 AS change
FROM compared WHERE c > 0 AND abs("close" / c - 1) >= 0.01
"""
