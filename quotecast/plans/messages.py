"""Jobs over the quote topic export (``quote_messages``) and the symbol table.

Every job parses records the same way (``operators.messages``); most then
reduce them per bar or per symbol.  Each has a DuckDB statement beside it
that states the same result over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.model import TEST_MODEL
from quotecast.operators import messages as msg
from quotecast.operators import external, positions, quality, scoring, versions
from quotecast.scorers import LinearFrameModel
from quotecast.plans.sql_parts import PARSED_RECORDS_CTE, TEST_MODEL_PREDICTION
from quotecast.session import new_work_dir, unsorted_folders
from quotecast.sources import csv_files, registry
from quotecast.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages")


def _tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.valid_records(_messages(spark, data_dir), _tickers(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_bars(_messages(spark, data_dir), _tickers(spark, data_dir))


# -- record-level parsing ---------------------------------------------------

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every record as UTF-8 text."""
    return msg.decode_messages(_messages(spark, data_dir))


def parse_bar_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numbered string members of every record's value."""
    return msg.parse_bar_text(_messages(spark, data_dir))


def cast_bar_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five members of every record as doubles."""
    return msg.cast_bar_numbers(msg.parse_bar_text(_messages(spark, data_dir)))


def cast_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's key as a UTC instant in its symbol's exchange zone."""
    return msg.record_cast_time(_messages(spark, data_dir), _tickers(spark, data_dir))


def parse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as a typed bar."""
    return _bars(spark, data_dir)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's four inputs of every parsed bar."""
    return msg.select_features(_bars(spark, data_dir))


def predict_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed bar with the fixed test model's estimate of its close."""
    return scoring.predict_close(_bars(spark, data_dir), TEST_MODEL)


def round_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw test-model estimate of every bar and its cent-rounded value."""
    return scoring.raw_and_rounded(_bars(spark, data_dir), TEST_MODEL).select(
        "symbol", "bar_ts", "raw", "predicted_close"
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, model_id: int | None = None, registry_dir: str | None = None
) -> DataFrame:
    """Every parsed bar scored with a saved model.

    The model comes from the ``models`` table, or from the registry folder when
    ``registry_dir`` is given.  Without a ``model_id`` the folder's promoted model
    scores, and without a promoted one the active model that was trained last.
    """
    if not registry_dir:
        return scoring.score_with_registry(_bars(spark, data_dir), read_table(spark, data_dir, "models"), model_id)
    model = registry.load_model(spark, registry_dir, model_id)
    scored = scoring.predict_close(_bars(spark, data_dir), model)
    return scored.withColumn("model_id", F.lit(model.model_id).cast("long"))


# -- quality ------------------------------------------------------------------

def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split records into typed bars and a quarantine with reasons.

    All records are written once, with their bar and reason: the valid ones to
    ``<out>/outcome=bars``, the others to ``<out>/outcome=quarantine``.  The result
    lists every record's id and reason (null when valid).
    """
    out = out_dir or new_work_dir(spark, "quarantine")
    reasons = msg.quarantine_reason(
        _messages(spark, data_dir), _tickers(spark, data_dir), keep=list(msg.MESSAGE_SCHEMA.fieldNames())
    )
    outcome = F.when(F.col("reason").isNull(), "bars").otherwise("quarantine")
    with unsorted_folders(spark, 2):
        reasons.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out)
    return spark.read.schema(reasons.schema).parquet(out).select(*msg.RECORD_ID, "reason")


def message_quality_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: records, distinct records, valid, no time and bad numbers."""
    parsed = msg.parse_records(_messages(spark, data_dir), _tickers(spark, data_dir))
    return quality.message_quality(parsed)


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Records published more than five minutes after their bar ended."""
    parsed = msg.parse_records(_messages(spark, data_dir), _tickers(spark, data_dir))
    return quality.late_records(parsed, threshold_seconds)


def missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each symbol's one-minute series within a local trading day."""
    return quality.missing_minutes(_valid(spark, data_dir), _tickers(spark, data_dir))


def approx_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bars and distinct records per symbol."""
    return quality.approx_bar_counts(_valid(spark, data_dir))


# -- versions -------------------------------------------------------------------

def latest_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid version of every bar."""
    return versions.latest_versions(_valid(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars published with more than one set of values."""
    return versions.bar_revisions(_valid(spark, data_dir))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's successive values with the time each was current."""
    return versions.bar_history(_valid(spark, data_dir))


def republish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each symbol's bars were published again."""
    return versions.republish_counts(_valid(spark, data_dir))


# -- positions and scorer lines -------------------------------------------------

def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's parsed bars numbered from zero in a repeatable order."""
    return positions.index_rows(_bars(spark, data_dir))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions arriving as a table, attached by symbol and row position.

    The predictions table is derived from the indexed bars with the fixed test
    model, standing in for the output of an outside scorer.
    """
    indexed = positions.index_rows(_bars(spark, data_dir))
    preds = scoring.predict_close(indexed, TEST_MODEL).select("symbol", "row_idx", "predicted_close")
    return scoring.attach_predictions(indexed, preds)


def format_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed bar's model inputs as a ``[o,h,l,v]`` text line."""
    return positions.format_feature_lines(_bars(spark, data_dir))


def parse_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of ``format_feature_lines`` read back into four numbers."""
    return positions.parse_feature_lines(positions.format_feature_lines(_bars(spark, data_dir)))


# -- DuckDB statements -------------------------------------------------------------

_WITH = "WITH " + PARSED_RECORDS_CTE

PARSE_BARS_SQL = _WITH + """
SELECT symbol, bar_ts, "open", high, low, "close", volume FROM checked
"""

SELECT_FEATURES_SQL = _WITH + """
SELECT "open", high, low, volume FROM checked
"""

CAST_BAR_TIME_SQL = _WITH + """
SELECT topic, "partition", "offset", symbol, bar_ts FROM checked
"""

PREDICT_CLOSE_SQL = _WITH + f"""
SELECT symbol, bar_ts, "open", high, low, "close", volume, {TEST_MODEL_PREDICTION} AS predicted_close
FROM checked
"""

ROUND_PREDICTIONS_SQL = _WITH + """
SELECT symbol, bar_ts, raw, round_even(raw * 100, 0) / 100 AS predicted_close
FROM (
    SELECT symbol, bar_ts,
           CASE WHEN isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite(volume)
                THEN 0.777::DOUBLE + (-0.56)::DOUBLE * "open" + 0.78::DOUBLE * high
                     + 0.78::DOUBLE * low + 0.001::DOUBLE * volume
           END AS raw
    FROM checked
)
"""

LATEST_BAR_VERSIONS_SQL = _WITH + """
SELECT symbol, bar_ts,
       arg_max("open", ("timestamp", topic, "partition", "offset")) AS "open",
       arg_max(high, ("timestamp", topic, "partition", "offset")) AS high,
       arg_max(low, ("timestamp", topic, "partition", "offset")) AS low,
       arg_max("close", ("timestamp", topic, "partition", "offset")) AS "close",
       arg_max(volume, ("timestamp", topic, "partition", "offset")) AS volume,
       max("timestamp") AS published_at,
       count(*) AS n_records
FROM checked WHERE valid
GROUP BY symbol, bar_ts
"""

BAR_HISTORY_SQL = _WITH + """,
at_once AS (
    SELECT symbol, bar_ts, "timestamp" AS t,
           arg_max({'o': "open", 'h': high, 'l': low, 'c': "close", 'v': volume}, (topic, "partition", "offset")) AS r
    FROM checked WHERE valid GROUP BY ALL
),
changes AS (
    SELECT * FROM (SELECT *, lag(r) OVER (PARTITION BY symbol, bar_ts ORDER BY t) AS b FROM at_once)
    WHERE r IS DISTINCT FROM b
)
SELECT symbol, bar_ts, row_number() OVER bar AS version, r.o AS "open", r.h AS high, r.l AS low, r.c AS "close",
       r.v AS volume, t AS valid_from, lead(t) OVER bar AS valid_to
FROM changes WINDOW bar AS (PARTITION BY symbol, bar_ts ORDER BY t)
"""

BAR_REVISIONS_SQL = _WITH + """
SELECT symbol, bar_ts,
       count(DISTINCT ("open", high, low, "close", volume)) AS versions,
       count(*) AS records, min(volume) AS min_volume, max(volume) AS max_volume
FROM checked WHERE valid
GROUP BY symbol, bar_ts
HAVING count(DISTINCT ("open", high, low, "close", volume)) > 1
"""

REPUBLISH_COUNTS_SQL = _WITH + """
SELECT symbol, sum(copies)::BIGINT AS records, sum(distinct_records)::BIGINT AS distinct_records,
       count(*) AS distinct_bars, max(copies)::BIGINT AS max_copies
FROM (
    SELECT symbol, bar_ts, count(*) AS copies,
           count(DISTINCT (topic, "partition", "offset")) AS distinct_records
    FROM checked WHERE valid
    GROUP BY symbol, bar_ts
)
GROUP BY symbol
"""

MESSAGE_QUALITY_BY_SYMBOL_SQL = _WITH + """
SELECT symbol, count(*) AS records,
       count(DISTINCT (topic, "partition", "offset")) AS distinct_records,
       count(*) FILTER (WHERE bar_ts IS NOT NULL AND COALESCE(isfinite("open") AND isfinite(high) AND isfinite(low)
                                                    AND isfinite("close") AND isfinite(volume), false)) AS valid,
       count(*) FILTER (WHERE bar_ts IS NULL) AS no_time,
       count(*) FILTER (WHERE bar_ts IS NOT NULL AND NOT COALESCE(isfinite("open") AND isfinite(high)
                        AND isfinite(low) AND isfinite("close") AND isfinite(volume), false)) AS bad_number
FROM checked
GROUP BY symbol
"""

LATE_MESSAGES_SQL = _WITH + """
SELECT topic, "partition", "offset", symbol, bar_ts, "timestamp",
       (epoch_us("timestamp") - epoch_us(bar_ts + INTERVAL 60 SECOND)) / 1e6 AS lateness_seconds
FROM checked
WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL
  AND (epoch_us("timestamp") - epoch_us(bar_ts + INTERVAL 60 SECOND)) / 1e6 > 300
"""

MISSING_MINUTES_SQL = _WITH + """
SELECT symbol, bar_ts + INTERVAL 60 SECOND AS gap_start, nxt AS gap_end,
       floor((epoch_us(nxt) - epoch_us(bar_ts + INTERVAL 60 SECOND)) / 60e6)::BIGINT AS missing_minutes
FROM (
    SELECT b.symbol, b.bar_ts,
           lead(b.bar_ts) OVER (PARTITION BY b.symbol, CAST(timezone(COALESCE(t.source_tz, 'UTC'), b.bar_ts) AS DATE)
                                ORDER BY b.bar_ts) AS nxt
    FROM (SELECT DISTINCT symbol, bar_ts FROM checked WHERE valid) b
    LEFT JOIN tickers t ON t.symbol = b.symbol
)
WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(bar_ts) > 60000000
"""

INDEX_ROWS_SQL = _WITH + """
SELECT symbol, bar_ts, "open", high, low, "close", volume,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_ts NULLS FIRST, "open" NULLS FIRST, high NULLS FIRST,
                          low NULLS FIRST, "close" NULLS FIRST, volume NULLS FIRST) - 1 AS row_idx
FROM checked
"""

ATTACH_PREDICTIONS_SQL = _WITH + f"""
SELECT symbol, bar_ts, "open", high, low, "close", volume, {TEST_MODEL_PREDICTION} AS predicted_close,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_ts NULLS FIRST, "open" NULLS FIRST, high NULLS FIRST,
                          low NULLS FIRST, "close" NULLS FIRST, volume NULLS FIRST) - 1 AS row_idx
FROM checked
"""

PARSE_BAR_JSON_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$."1. open"') END AS open_text,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$."2. high"') END AS high_text,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$."3. low"') END AS low_text,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$."4. close"') END AS close_text,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$."5. volume"') END AS volume_text
FROM (SELECT *, try(decode("value")) AS v FROM quote_messages)
"""

CAST_BAR_NUMBERS_SQL = f"""
SELECT topic, "partition", "offset",
       TRY_CAST(trim(open_text) AS DOUBLE) AS "open", TRY_CAST(trim(high_text) AS DOUBLE) AS high,
       TRY_CAST(trim(low_text) AS DOUBLE) AS low, TRY_CAST(trim(close_text) AS DOUBLE) AS "close",
       TRY_CAST(trim(volume_text) AS DOUBLE) AS volume
FROM ({PARSE_BAR_JSON_SQL})
"""

PARSE_FEATURE_LINES_SQL = SELECT_FEATURES_SQL

SCORE_SAVED_MODEL_SQL = _WITH + """
, m AS (SELECT * FROM models WHERE status = 'active' ORDER BY trained_at DESC, model_id DESC LIMIT 1)
SELECT c.symbol, c.bar_ts, c."open", c.high, c.low, c."close", c.volume,
       CASE WHEN isfinite(c."open") AND isfinite(c.high) AND isfinite(c.low) AND isfinite(c.volume)
            THEN round_even((m.intercept + m.w_open * c."open" + m.w_high * c.high + m.w_low * c.low
                             + m.w_volume * c.volume) * 100, 0) / 100 END AS predicted_close,
       m.model_id
FROM checked c CROSS JOIN m
"""

QUARANTINE_BAD_MESSAGES_SQL = _WITH + """
SELECT c.topic, c."partition", c."offset",
       CASE WHEN q."value" IS NULL OR octet_length(q."value") = 0 THEN 'no_value'
            WHEN NOT COALESCE(CASE WHEN json_valid(try(decode(q."value")))
                                   THEN json_type(try(decode(q."value"))) = 'OBJECT' END, false)
                THEN 'bad_json'
            WHEN c.bar_ts IS NULL THEN 'no_time'
            WHEN c.symbol IS NULL THEN 'no_symbol'
            WHEN NOT c.valid THEN 'bad_number'
       END AS reason
FROM checked c
JOIN (SELECT DISTINCT topic, "partition", "offset", "value" FROM quote_messages) q
  ON q.topic = c.topic AND q."partition" = c."partition" AND q."offset" = c."offset"
"""


def score_with_command(spark: SparkSession, data_dir: str, command: list[str] | None = None) -> DataFrame:
    """Every parsed bar scored by an outside program reading feature lines.

    By default the program is the bundled line scorer holding the fixed test
    model's weights.
    """
    cmd = command or external.line_scorer_command(TEST_MODEL)
    return external.score_with_command(_bars(spark, data_dir), cmd)


def score_with_python_model(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Every parsed bar scored by a model object's ``predict`` on a pandas frame.

    By default the object is a linear model holding the fixed test model's weights.
    """
    if model is None:
        m = TEST_MODEL
        model = LinearFrameModel(m.intercept, m.w_open, m.w_high, m.w_low, m.w_volume)
    return external.score_with_python_model(_bars(spark, data_dir), model)


SCORE_WITH_COMMAND_SQL = PREDICT_CLOSE_SQL
SCORE_WITH_PYTHON_MODEL_SQL = PREDICT_CLOSE_SQL


def score_messages_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: parse every record, score it and write the scored bars as CSV.

    The output folder is replaced; the result is the written CSV read back.
    """
    out = out_dir or new_work_dir(spark, "scored-batch")
    scored = scoring.predict_close(_bars(spark, data_dir), TEST_MODEL)
    csv_files.write_scored_csv(scored, out, mode="overwrite")
    return csv_files.read_scored_csv(spark, out).select(*scoring.SCORED_BAR_COLUMNS)


SCORE_MESSAGES_BATCH_SQL = PREDICT_CLOSE_SQL
