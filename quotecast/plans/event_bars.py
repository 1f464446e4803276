"""Jobs over the shared ``events`` table: stand-in hourly bars and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.functions.model import TEST_MODEL
from quotecast.operators.event_bars import hourly_event_bars
from quotecast.operators.scoring import predict_close
from quotecast.sources.tables import read_table


def event_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per event type from ``events``."""
    return hourly_event_bars(read_table(spark, data_dir, "events"))


def score_event_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event bars, each scored with the fixed test model."""
    return predict_close(event_hourly_bars(spark, data_dir), TEST_MODEL)


# DuckDB statement of the hourly event bars, over a view named ``events``.
EVENT_HOURLY_BARS_SQL = """
SELECT event_type AS symbol,
       date_trunc('hour', ts) AT TIME ZONE 'UTC' AS bar_ts,
       arg_min_null(value, (ts, event_id)) AS "open",
       max(value) AS high,
       min(value) AS low,
       arg_max_null(value, (ts, event_id)) AS "close",
       count(*)::DOUBLE AS volume
FROM events
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

# DuckDB statement of the scored hourly event bars.
SCORE_EVENT_BARS_SQL = f"""
SELECT *,
       CASE WHEN isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite(volume)
            THEN round_even((0.777::DOUBLE + (-0.56)::DOUBLE * "open" + 0.78::DOUBLE * high
                             + 0.78::DOUBLE * low + 0.001::DOUBLE * volume) * 100, 0) / 100
       END AS predicted_close
FROM ({EVENT_HOURLY_BARS_SQL}) AS bars
"""
