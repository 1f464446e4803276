"""Series from one-minute bars: larger bars, filled minutes, and the biggest daily moves.

All start from the final version of every bar and follow the local dates of
each symbol's exchange.  Rows are grouped by symbol and date or finer, so a busy
symbol spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.operators.messages import with_zone
from quotecast.operators.quality import local_day

MINUTE = 60_000_000  # microseconds
MICROS_PER_DAY = 24 * 60 * MINUTE
# A day's bucket is the whole date, which may last up to 25 hours.
BAR_SIZES = {"5min": 5 * MINUTE, "hour": 60 * MINUTE, "day": 48 * 60 * MINUTE}


def _zone() -> Column:
    return F.coalesce(F.col("_zone"), F.lit("UTC"))


def rollup_bars(final_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Five-minute, hourly and daily bars, counted from the start of the local date.

    One row per symbol, ``bar_size`` and bucket that holds a bar: the first open,
    the extremes, the last close, the volume and the number of bars.
    """
    zoned = with_zone(final_bars, tickers)
    # The date's midnight as if in UTC, whatever the session's zone, and then moved to the exchange's.
    utc_midnight = F.timestamp_micros(F.unix_date(local_day(F.col("bar_ts"), _zone())) * F.lit(MICROS_PER_DAY))
    midnight = F.to_utc_timestamp(utc_midnight, _zone())
    start = F.unix_micros(midnight)
    sizes = F.array(*[F.struct(F.lit(n).alias("bar_size"), F.lit(s).alias("micros")) for n, s in BAR_SIZES.items()])
    sized = zoned.withColumn("_start", start).withColumn("_size", F.explode(sizes))
    passed = F.unix_micros("bar_ts") - F.col("_start")
    bucket = F.timestamp_micros(F.col("_start") + F.floor(passed / F.col("_size.micros")) * F.col("_size.micros"))
    return sized.groupBy("symbol", F.col("_size.bar_size").alias("bar_size"), bucket.alias("bucket_start")).agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def fill_minutes(final_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every bar, and the minutes without one between two bars of a local date.

    An added minute has the close before it as all four prices, no volume and
    ``filled`` set.  Nothing is added before a date's first bar or after its last.
    """
    zoned = with_zone(final_bars, tickers)
    day = Window.partitionBy("symbol", local_day(F.col("bar_ts"), _zone())).orderBy("bar_ts")
    here, following = F.unix_micros("bar_ts"), F.unix_micros(F.lead("bar_ts").over(day))
    missing = F.greatest(F.floor((following - here) / F.lit(MINUTE)) - 1, F.lit(0))
    rows = zoned.withColumn("_missing", F.coalesce(missing, F.lit(0))).withColumn(
        "_step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_missing").cast("long")))
    )
    added = F.col("_step") > 0
    return rows.select(
        "symbol",
        F.timestamp_micros(here + F.col("_step") * MINUTE).alias("bar_ts"),
        *[F.when(added, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.when(added, 0.0).otherwise(F.col("volume")).alias("volume"),
        added.alias("filled"),
    )


def daily_top_movers(final_bars: DataFrame, tickers: DataFrame, ranks: int = 10) -> DataFrame:
    """Each exchange's biggest gainers and losers of every local date, with their company names.

    A symbol's change is from the last close of its latest earlier date to that of the
    date itself.  Symbols without an earlier close above 0 are not ranked, nor are those
    that ``tickers`` does not list.  Equal changes go by symbol.
    """
    zoned = with_zone(final_bars, tickers)
    date = local_day(F.col("bar_ts"), _zone()).alias("local_date")
    closes = zoned.groupBy("symbol", date).agg(F.max_by("close", "bar_ts").alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("local_date"))
    moved = closes.withColumn("before", before).where("before > 0")
    moved = moved.select("symbol", "local_date", (F.col("close") / F.col("before") - 1).alias("change")).where("change <> 0")
    listed = moved.join(tickers.select("symbol", "exchange", "company"), "symbol")
    sided = listed.withColumn("side", F.when(F.col("change") > 0, "gainer").otherwise("loser"))
    best = Window.partitionBy("exchange", "local_date", "side").orderBy(F.desc(F.abs("change")), "symbol")
    ranked = sided.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks)
    return ranked.select("exchange", "local_date", "side", "rank", "symbol", "company", "change")
