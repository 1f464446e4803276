"""Jobs that turn the topic's final one-minute bars into regular series and daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import peers, series
from quotecast.plans.models import training_bars
from quotecast.plans.sql_parts import PARSED_RECORDS_CTE
from quotecast.session import work_root
from quotecast.sources.tables import read_table


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute, hourly and daily bars per symbol, for charts and longer-term models."""
    return series.rollup_bars(training_bars(spark, data_dir), read_table(spark, data_dir, "tickers"))


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's one-minute series with no-trade minutes filled, for models that expect a regular grid."""
    return series.fill_minutes(training_bars(spark, data_dir), read_table(spark, data_dir, "tickers"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exchange's ten biggest gainers and losers of every local date."""
    return series.daily_top_movers(training_bars(spark, data_dir), read_table(spark, data_dir, "tickers"))


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, the five others whose one-minute returns follow its own most closely."""
    work_root(spark)
    closes = training_bars(spark, data_dir).select("symbol", "bar_ts", "close")
    return peers.correlated_symbols(closes.checkpoint(eager=True))


# -- DuckDB statements -------------------------------------------------------------

_FINAL_BARS = "WITH " + PARSED_RECORDS_CTE + """,
final AS (
    SELECT c.symbol, c.bar_ts, COALESCE(any_value(t.source_tz), 'UTC') AS zone,
           arg_max("open", k) AS "open", arg_max(high, k) AS high, arg_max(low, k) AS low,
           arg_max("close", k) AS "close", arg_max(volume, k) AS volume
    FROM (SELECT *, ("timestamp", topic, "partition", "offset") AS k FROM checked WHERE valid) c
    LEFT JOIN tickers t ON t.symbol = c.symbol
    GROUP BY c.symbol, c.bar_ts
),
dated AS (SELECT *, CAST(timezone(zone, bar_ts) AS DATE) AS d FROM final)
"""

ROLLUP_BARS_SQL = _FINAL_BARS + """
SELECT symbol, bar_size, timezone(zone, CAST(d AS TIMESTAMP)) + to_seconds(part * seconds) AS bucket_start,
       arg_min("open", bar_ts) AS "open", max(high) AS high, min(low) AS low, arg_max("close", bar_ts) AS "close",
       sum(volume) AS volume, count(*) AS n_bars
FROM (
    SELECT *, floor((epoch_us(bar_ts) - epoch_us(timezone(zone, CAST(d AS TIMESTAMP)))) / (seconds * 1e6))::BIGINT AS part
    FROM dated, (VALUES ('5min', 300), ('hour', 3600), ('day', 172800)) s(bar_size, seconds)
)
GROUP BY symbol, bar_size, zone, d, part, seconds
"""

FILLED_MINUTE_SERIES_SQL = _FINAL_BARS + """
SELECT symbol, bar_ts + to_seconds(60 * step) AS bar_ts,
       CASE WHEN step > 0 THEN "close" ELSE "open" END AS "open", CASE WHEN step > 0 THEN "close" ELSE high END AS high,
       CASE WHEN step > 0 THEN "close" ELSE low END AS low, "close",
       CASE WHEN step > 0 THEN 0 ELSE volume END AS volume, step > 0 AS filled
FROM (
    SELECT *, unnest(range(greatest(1, COALESCE((epoch_us(nxt) - epoch_us(bar_ts)) // 60000000, 1)))) AS step
    FROM (SELECT *, lead(bar_ts) OVER (PARTITION BY symbol, d ORDER BY bar_ts) AS nxt FROM dated)
)
"""

DAILY_TOP_MOVERS_SQL = _FINAL_BARS + """,
closes AS (SELECT symbol, d, arg_max("close", bar_ts) AS c FROM dated GROUP BY ALL),
moved AS (
    SELECT symbol, d, c / b - 1 AS change
    FROM (SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY d) AS b FROM closes) WHERE b > 0 AND c / b - 1 <> 0
)
SELECT exchange, d AS local_date, CASE WHEN change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY exchange, d, change > 0 ORDER BY abs(change) DESC, symbol) AS rank,
       symbol, company, change
FROM moved JOIN tickers USING (symbol)
QUALIFY rank <= 10
"""

CORRELATED_SYMBOLS_SQL = _FINAL_BARS + """,
moves AS (
    SELECT symbol, bar_ts, ln("close" / c) AS r
    FROM final JOIN (SELECT symbol, bar_ts + INTERVAL 1 MINUTE AS bar_ts, "close" AS c FROM final) USING (symbol, bar_ts)
    WHERE "close" > 0 AND c > 0
),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n, corr(a.r, b.r) AS correlation
    FROM moves a JOIN moves b ON a.bar_ts = b.bar_ts AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank, peer, n, correlation
FROM pairs QUALIFY rank <= 5
"""
