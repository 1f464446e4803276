"""Operational monitors of the feed: topic partition continuity and fetch latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import payloads as pl
from quotecast.operators import quality, versions
from quotecast.operators.messages import valid_records
from quotecast.plans.sql_parts import PARSED_RECORDS_CTE
from quotecast.sources.tables import read_table


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local minute of the day: days with a final bar, mean and total volume."""
    messages = read_table(spark, data_dir, "quote_messages")
    tickers = read_table(spark, data_dir, "tickers")
    final = versions.latest_versions(valid_records(messages, tickers))
    return quality.intraday_volume_profile(final, tickers)


def symbol_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local trading day: count, mean and volatility of one-minute log returns."""
    messages = read_table(spark, data_dir, "quote_messages")
    tickers = read_table(spark, data_dir, "tickers")
    final = versions.latest_versions(valid_records(messages, tickers))
    return quality.daily_return_volatility(final, tickers)


def stale_symbols(spark: SparkSession, data_dir: str, threshold_seconds: float = 86_400.0) -> DataFrame:
    """Active symbols without a valid bar in the day before the topic's latest publish time."""
    messages = read_table(spark, data_dir, "quote_messages")
    tickers = read_table(spark, data_dir, "tickers")
    as_of = messages.agg(F.max("timestamp").alias("t")).collect()[0]["t"]
    return quality.stale_symbols(valid_records(messages, tickers), tickers, as_of, threshold_seconds)


def topic_partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and the largest publish step."""
    return quality.topic_partition_gaps(read_table(spark, data_dir, "quote_messages"))


def payload_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how long after its newest bar ended each payload was fetched."""
    return pl.fetch_latency_by_symbol(read_table(spark, data_dir, "quote_payloads"))


# -- DuckDB statements -------------------------------------------------------------

TOPIC_PARTITION_GAPS_SQL = """
WITH per_offset AS (
    SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts
    FROM quote_messages GROUP BY ALL
),
steps AS (
    SELECT a.*, (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS step
    FROM per_offset a LEFT JOIN per_offset b
      ON b.topic = a.topic AND b."partition" = a."partition" AND b."offset" = a."offset" + 1
)
SELECT topic, "partition", sum(copies)::BIGINT AS records, count(*) AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       max(step) AS max_step_seconds
FROM steps GROUP BY ALL
"""

PAYLOAD_FETCH_LATENCY_SQL = """
WITH meta AS (
    SELECT symbol, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$."Meta Data"."3. Last Refreshed"') END AS last,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$."Meta Data"."6. Time Zone"') END AS tz
    FROM quote_payloads
),
timed AS (
    SELECT symbol, fetched_at,
           timezone(tz, COALESCE(try_strptime(last, '%Y-%m-%d %H:%M:%S'), try_strptime(last, '%Y-%m-%d %H:%M'))) AS newest
    FROM meta WHERE last IS NOT NULL AND tz IS NOT NULL
)
SELECT symbol, count(*) AS n,
       avg((epoch_us(fetched_at) - epoch_us(newest) - 60000000) / 1e6) AS mean_latency_seconds,
       min((epoch_us(fetched_at) - epoch_us(newest) - 60000000) / 1e6) AS min_latency_seconds,
       max((epoch_us(fetched_at) - epoch_us(newest) - 60000000) / 1e6) AS max_latency_seconds
FROM timed WHERE newest IS NOT NULL
GROUP BY symbol
"""

INTRADAY_VOLUME_PROFILE_SQL = "WITH " + PARSED_RECORDS_CTE + """,
final AS (
    SELECT symbol, bar_ts, arg_max(volume, ("timestamp", topic, "partition", "offset")) AS volume
    FROM checked WHERE valid GROUP BY symbol, bar_ts
),
local AS (
    SELECT f.symbol, f.volume,
           (hour(timezone(COALESCE(t.source_tz, 'UTC'), f.bar_ts)) * 60
            + minute(timezone(COALESCE(t.source_tz, 'UTC'), f.bar_ts)))::INTEGER AS minute_of_day
    FROM final f LEFT JOIN tickers t ON t.symbol = f.symbol
)
SELECT symbol, minute_of_day, count(*) AS n_days, avg(volume) AS mean_volume, sum(volume) AS total_volume,
       lpad((minute_of_day // 60)::VARCHAR, 2, '0') || ':' || lpad((minute_of_day % 60)::VARCHAR, 2, '0') AS local_time
FROM local GROUP BY symbol, minute_of_day
"""

STALE_SYMBOLS_SQL = "WITH " + PARSED_RECORDS_CTE + """,
newest AS (SELECT symbol, max(bar_ts) AS newest_bar_ts FROM checked WHERE valid GROUP BY symbol),
as_of AS (SELECT max("timestamp") AS as_of FROM quote_messages)
SELECT t.symbol, t.exchange, n.newest_bar_ts, a.as_of,
       (epoch_us(a.as_of) - epoch_us(n.newest_bar_ts) - 60000000) / 1e6 AS staleness_seconds
FROM tickers t LEFT JOIN newest n ON n.symbol = t.symbol CROSS JOIN as_of a
WHERE t.active AND (n.newest_bar_ts IS NULL OR (epoch_us(a.as_of) - epoch_us(n.newest_bar_ts) - 60000000) / 1e6 > 86400)
"""

SYMBOL_RETURN_VOLATILITY_SQL = "WITH " + PARSED_RECORDS_CTE + """,
final AS (
    SELECT symbol, bar_ts, arg_max("close", ("timestamp", topic, "partition", "offset")) AS "close"
    FROM checked WHERE valid GROUP BY symbol, bar_ts
),
days AS (
    SELECT f.*, CAST(timezone(COALESCE(t.source_tz, 'UTC'), f.bar_ts) AS DATE) AS "day"
    FROM final f LEFT JOIN tickers t ON t.symbol = f.symbol
),
rets AS (
    SELECT symbol, "day", ln("close" / lag("close") OVER (PARTITION BY symbol, "day" ORDER BY bar_ts)) AS r FROM days
)
SELECT symbol, "day", count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS volatility
FROM rets WHERE r IS NOT NULL GROUP BY symbol, "day"
"""
