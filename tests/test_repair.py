"""Repairs of the scored archive and of the topic leave nothing to repair."""

from __future__ import annotations

import pytest

from quotecast.operators import versions
from quotecast.plans import archive
from quotecast.sources import topic
from quotecast.sources.tables import read_table
from tests.conftest import rows_of


def test_history_gives_the_bars_of_any_moment(spark, small_dir):
    from quotecast.operators.messages import valid_records

    valid = valid_records(read_table(spark, small_dir, "quote_messages"), read_table(spark, small_dir, "tickers")).cache()
    history = versions.bar_history(valid).cache()
    columns = [*versions.BAR_KEY, *versions.NUMBERS]
    for moment in ("2024-02-07T15:00:00Z", "2024-02-20T16:30:00Z", "2030-01-01T00:00:00Z"):
        current = history.where(f"valid_from <= '{moment}' AND (valid_to IS NULL OR valid_to > '{moment}')")
        latest = versions.latest_versions(valid.where(f"timestamp <= '{moment}'"))
        assert rows_of(current.select(*columns)) == rows_of(latest.select(*columns))
