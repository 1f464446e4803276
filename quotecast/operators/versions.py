"""Bar versions: the latest record of each bar, revisions and republishing.

Bars are keyed by (symbol, bar_ts).  Every aggregation here groups by that
pair (or by a record id), so even a symbol that holds a third of all records
spreads over many keys and tasks; per-symbol totals are taken only after the
rows were reduced per bar, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.operators.messages import RECORD_ID, RECORD_ORDER

BAR_KEY = ["symbol", "bar_ts"]
NUMBERS = ["open", "high", "low", "close", "volume"]
SCORED_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "predicted_close", "batch_id", "written_at"]


def latest_versions(valid: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per bar: the numbers of its latest valid record.

    Input: valid parsed records.  The latest record has the greatest
    (timestamp, topic, partition, offset); its publish time becomes
    ``published_at`` and ``n_records`` counts the bar's records, repeats
    included.  ``max_by`` is a declarative aggregate, so Spark combines
    partial results map-side before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    payload = F.struct(*[F.col(c) for c in NUMBERS + RECORD_ORDER])
    agg = valid.groupBy(*BAR_KEY).agg(
        F.max_by(payload, order).alias("_latest"), F.count(F.lit(1)).alias("n_records")
    )
    cols = [F.col(f"_latest.{c}").alias(c) for c in NUMBERS]
    out = agg.select(*BAR_KEY, *cols, F.col("_latest.timestamp").alias("published_at"), "n_records")
    if with_order:
        out = agg.select(
            *BAR_KEY, *cols, F.col("_latest.timestamp").alias("published_at"),
            *[F.col(f"_latest.{c}").alias(f"_{c}") for c in RECORD_ID], "n_records",
        )
    return out


def bar_revisions(valid: DataFrame) -> DataFrame:
    """Bars whose valid records carry more than one distinct set of numbers."""
    return (
        valid.groupBy(*BAR_KEY)
        .agg(
            F.count_distinct(*[F.col(c) for c in NUMBERS]).alias("versions"),
            F.count(F.lit(1)).alias("records"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .filter(F.col("versions") > 1)
    )


def bar_history(valid: DataFrame) -> DataFrame:
    """Every bar's successive numbers and the time in which each was current.

    A row is a span from ``valid_from`` up to ``valid_to`` (null while still current) in
    which the latest record published so far had the same numbers.  Records that repeat
    the current ones start no span, nor do those replaced at the very moment they came.
    Records are reduced to one per bar and publish time before a bar's times are put in
    order.
    """
    order = F.struct(*RECORD_ID)
    at_once = valid.groupBy(*BAR_KEY, "timestamp").agg(F.max_by(F.struct(*NUMBERS), order).alias("_row"))
    bar = Window.partitionBy(*BAR_KEY).orderBy("timestamp")
    before = F.lag("_row").over(bar)
    changes = at_once.withColumn("_before", before).where("NOT _row <=> _before")
    return changes.select(
        *BAR_KEY,
        F.row_number().over(bar).cast("long").alias("version"),
        *[F.col(f"_row.{name}").alias(name) for name in NUMBERS],
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(bar).alias("valid_to"),
    )


def republish_counts(valid: DataFrame) -> DataFrame:
    """Per symbol: records, distinct records, distinct bars, most copies of a bar.

    Two reductions keep every shuffle key wide: first per record id (a record
    id always carries the same bar), then per bar, and only then per symbol.
    """
    per_record = valid.groupBy("symbol", "bar_ts", *RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    per_bar = per_record.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_records")
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.sum("distinct_records").cast("bigint").alias("distinct_records"),
        F.count(F.lit(1)).alias("distinct_bars"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )


def scored_archive_latest(scored: DataFrame) -> DataFrame:
    """One row per (symbol, bar_ts) of a scored archive with replays and revisions.

    The row kept has the greatest written_at, then batch_id, volume, close,
    open, high, low, predicted_close, nulls ranking lowest.
    """
    order = F.struct(
        *[F.col(c) for c in ["written_at", "batch_id", "volume", "close", "open", "high", "low", "predicted_close"]]
    )
    payload = F.struct(*[F.col(c) for c in SCORED_COLUMNS if c not in BAR_KEY])
    agg = scored.groupBy(*BAR_KEY).agg(F.max_by(payload, order).alias("_row"))
    return agg.select(*BAR_KEY, *[F.col(f"_row.{c}").alias(c) for c in SCORED_COLUMNS if c not in BAR_KEY])
