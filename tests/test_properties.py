"""Property tests: text round trips hold for arbitrary values."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quotecast.operators import positions
from quotecast.operators.messages import parse_bar_text

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

numbers = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
texts = st.one_of(st.none(), st.text(max_size=12))


@SETTINGS
@given(st.lists(st.tuples(numbers, numbers, numbers, numbers), min_size=1, max_size=20))
def test_feature_lines_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "open double, high double, low double, volume double")
    lines = df.select(F.lit("S").alias("symbol"), F.lit(None).cast("timestamp").alias("bar_ts"), "*")
    back = positions.parse_feature_lines(positions.format_feature_lines(lines)).collect()

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return (math.isnan(a) and math.isnan(b)) or a == b

    for want, got in zip(df.collect(), back):
        assert all(same(a, b) for a, b in zip(want, got))
