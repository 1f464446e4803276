"""Score a stream of topic records and write every micro-batch as CSV.

The stream is parsed and scored with the same column expressions as a batch
job; only the sink differs.  ``foreachBatch`` is at-least-once, so the sink
is idempotent: batch N always (re)writes the folder ``batch_id=N`` in full,
and a replay after a restart replaces it instead of adding rows.  Offsets
live in a checkpoint folder of the query's own.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotecast.functions.model import TEST_MODEL, LinearModel
from quotecast.operators.messages import parse_bars
from quotecast.operators.scoring import predict_close
from quotecast.session import path_exists, remove_folder
from quotecast.sources import csv_files

KEEP_MODES = ("all", "latest")


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: a processing-time interval or available-now."""

    processing_time: str | None = "5 seconds"
    available_now: bool = False

    def kwargs(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        return {"processingTime": self.processing_time}


EVERY_5_SECONDS = Trigger("5 seconds")
AVAILABLE_NOW = Trigger(None, True)


# A linear model, or a function that adds ``predicted_close`` to parsed bars.
Scorer = LinearModel | Callable[[DataFrame], DataFrame]


def scored_stream(messages: DataFrame, tickers: DataFrame, model: Scorer = TEST_MODEL) -> DataFrame:
    """Parsed and scored bars of a (streaming) record DataFrame."""
    bars = parse_bars(messages, tickers)
    return predict_close(bars, model) if isinstance(model, LinearModel) else model(bars)


def csv_batch_sink(out_dir: str, keep: str = "all", more_columns: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each non-empty batch as scored CSV.

    ``keep="all"`` writes ``<out_dir>/batch_id=N`` (replaced on replay) so the
    folder holds every batch; ``keep="latest"`` overwrites ``out_dir`` itself,
    leaving only the last batch (the legacy single-folder layout).  An empty batch
    writes nothing and removes nothing.  ``more_columns`` follow the usual ones.
    """
    if keep not in KEEP_MODES:
        raise ValueError(f"keep must be one of {KEEP_MODES}")

    def write(batch: DataFrame, batch_id: int) -> None:
        if keep == "latest":
            if not batch.isEmpty():  # reads up to the first row
                csv_files.write_scored_csv(batch, out_dir, "overwrite", more_columns)
            return
        # Whether a batch is empty shows once it is written, so it is read once and never held in memory.
        target = f"{out_dir}/batch_id={batch_id}"
        csv_files.write_scored_csv(batch, target, "overwrite", more_columns)
        # One named column is enough for that, and saves a job that finds the columns of each batch.
        written = batch.sparkSession.read.schema(csv_files.CSV_SCHEMA[:1]).option("header", True).csv(target)
        if written.isEmpty():
            remove_folder(batch.sparkSession, target)

    return write


def start_scoring(
    scored: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    query_name: str = "score_bars",
    trigger: Trigger = EVERY_5_SECONDS,
    keep: str = "all",
    more_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Start the named scoring query writing CSV batches to ``out_dir``."""
    return (
        scored.writeStream.queryName(query_name)
        .foreachBatch(csv_batch_sink(out_dir, keep, more_columns))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger.kwargs())
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available, then stop the query gracefully."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_timed(query: StreamingQuery, max_wait_seconds: float = 50.0) -> None:
    """Wait until the query has caught up or the time is over, then stop it between batches.

    A query that fails raises its error.
    """
    deadline = time.time() + max_wait_seconds
    try:
        while query.isActive:
            status = query.status
            idle = not status["isTriggerActive"]
            if idle and (time.time() >= deadline or query.lastProgress is not None and not status["isDataAvailable"]):
                break
            time.sleep(0.2)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def run_available_now(query: StreamingQuery) -> None:
    """Wait for an available-now query, which stops by itself once caught up."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_scored_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored rows written so far under ``out_dir`` (all batch folders)."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], csv_files.CSV_SCHEMA).select(
            *[F.col(f"`{header}`").alias(name) for name, header in csv_files.CSV_COLUMNS]
        )
    return csv_files.read_scored_csv(spark, out_dir)


def read_scored_batches(spark: SparkSession, out_dir: str, more_columns: Sequence[str] = ()) -> DataFrame:
    """The scored rows of all batch folders, with the number of their micro-batch.

    ``more_columns`` are whole numbers that the sink was told to write as well.
    """
    if not path_exists(spark, out_dir):
        nothing = {name: F.lit(None).cast("long") for name in ("batch_id", *more_columns)}
        return read_scored_output(spark, out_dir).withColumns(nothing)
    rows = csv_files.read_scored_csv(spark, out_dir, keep=["batch_id", *more_columns])
    return rows.withColumns({name: F.col(name).cast("long") for name in more_columns}) if more_columns else rows
