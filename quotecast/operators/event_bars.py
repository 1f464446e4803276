"""Stand-in hourly price bars built from a generic events table.

Each event type plays a symbol and each event's ``value`` a trade price; the
events of one type and hour form a bar.  Open and close are the values of the
first and last event by (ts, event_id), high and low the extremes and volume
the event count.  One aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions.bars import utc_hour_start


def hourly_event_bars(events: DataFrame) -> DataFrame:
    """(symbol, bar_ts, open, high, low, close, volume) per event type and hour.

    ``ts`` has no zone and is read as UTC.  Events without ``ts`` are left
    out; a null event type is one group with a null symbol.
    """
    order = F.struct(F.col("ts"), F.col("event_id"))
    return (
        events.filter(F.col("ts").isNotNull())
        .select(
            F.col("event_type").alias("symbol"),
            utc_hour_start(F.col("ts")).alias("bar_ts"),
            "ts",
            "event_id",
            "value",
        )
        .groupBy("symbol", "bar_ts")
        .agg(
            F.min_by("value", order).alias("open"),
            F.max("value").alias("high"),
            F.min("value").alias("low"),
            F.max_by("value", order).alias("close"),
            F.count(F.lit(1)).cast("double").alias("volume"),
        )
    )
