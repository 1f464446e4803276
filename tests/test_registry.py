"""The model registry, retraining with promotion, and the scoring service with a chosen model."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast import __main__ as command_line
from quotecast.operators import promotion
from quotecast.operators.messages import parse_bars
from quotecast.operators.scoring import predict_close
from quotecast.plans import messages, streams
from quotecast.sources import registry, topic
from quotecast.sources.tables import read_table
from quotecast.streaming import scorer
from tests.conftest import rows_of

CUTOFF = datetime(2024, 2, 19, tzinfo=timezone.utc)


def test_equal_errors_prefer_known_models_then_larger_ids():
    assert promotion.best_model({1: 2.0, 2: 2.0 * (1 + 1e-15), 3: 2.0, 4: 5.0}, new_id=3) == 2
    assert promotion.best_model({1: float("inf"), 2: None, 9: 7.0}, new_id=9) == 9
    assert promotion.best_model({1: None, 9: float("nan")}, new_id=9) is None


def test_the_service_takes_a_scorer_of_the_user(spark, small_dir, scratch):
    messages_table, tickers = read_table(spark, small_dir, "quote_messages"), read_table(spark, small_dir, "tickers")
    topic.publish(messages_table, f"{scratch}/topics", "q")
    folders = f"{scratch}/out", f"{scratch}/checkpoint"
    streams.score_topic(
        spark, tickers, f"{scratch}/topics", "q", *folders, model=lambda bars: bars.withColumn("predicted_close", F.col("high"))
    )
    got = scorer.read_scored_batches(spark, folders[0], ["model_id"])
    assert got.where("model_id IS NOT NULL OR NOT predicted_close <=> high").isEmpty()
    assert got.count() == messages_table.count()
