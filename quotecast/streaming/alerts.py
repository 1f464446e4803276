"""Alerts on sharp price moves, given while quotes stream in and corrected by later records.

The state holds the latest version of each bar, for one symbol and a stretch of time,
so a busy symbol spreads over its stretches.  Bars shortly before a stretch belong to it
as well, as its first bars are compared with them.  A micro-batch emits what it changed:
new or corrected alerts, and withdrawn ones without a ``change``.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.operators.messages import RECORD_ORDER, parse_records
from quotecast.session import ship_code_by_value

STRETCH_MICROS = 24 * 3600 * 1_000_000
_BAR = ["bar_ts", "close", *RECORD_ORDER]
_KINDS = ["int64", "float64", "int64", object, "int64", "int64"]
_BARS = (
    "bar_ts array<long>, close array<double>, "
    "timestamp array<long>, topic array<string>, partition array<int>, offset array<long>"
)
_CHANGES = "symbol string, bar_ts long, close double, reference_ts long, change double"


def latest_bars(bars: list[np.ndarray]) -> list[np.ndarray]:
    """The latest record of each bar, in order of bar time; the arrays are those of ``_BAR``."""
    at, _, *order = bars
    rows = np.lexsort([*order[::-1], at])
    rows = rows[np.append(at[rows][1:] != at[rows][:-1], True)]
    return [column[rows] for column in bars]


def find_moves(
    at: np.ndarray, close: np.ndarray, start: int, span: int, threshold: float
) -> dict[int, tuple[float, int, float]]:
    """Close, reference time and change of the bars from ``start`` on that moved by the threshold.

    ``at`` is in ascending order.  A bar's reference is the earliest bar of the ``span`` before it.
    """
    reference = np.searchsorted(at, at - span)
    compared = np.flatnonzero((reference < np.arange(len(at))) & (close[reference] > 0) & (at >= start))
    reference = reference[compared]
    change = close[compared] / close[reference] - 1
    sharp = np.abs(change) >= threshold
    columns = (at[compared], close[compared], at[reference], change)
    return {t: row for t, *row in zip(*(column[sharp].tolist() for column in columns))}


def price_alerts(
    messages: DataFrame, tickers: DataFrame, span: timedelta = timedelta(minutes=15), threshold: float = 0.01
) -> DataFrame:
    """Changes to the alerts (symbol, bar_ts, close, reference_ts, change) of a stream of topic records.

    A bar raises an alert if its close differs from that of the symbol's earliest bar
    in the ``span`` before it by at least ``threshold``, as a share.  Keep the newest row of each
    symbol and ``bar_ts``; one without a ``change`` withdraws the alert.  Late records count
    however late they are, so the state keeps a few numbers for every bar.
    """
    ship_code_by_value()
    micros = span // timedelta(microseconds=1)
    stretch = max(STRETCH_MICROS, micros)

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        symbol, number = key
        bars = [np.array(column, kind) for column, kind in zip(state.get, _KINDS)] if state.exists else None
        known = find_moves(*bars[:2], number * stretch, micros, threshold) if state.exists else {}
        for frame in frames:
            new = [frame[name].to_numpy(kind) for name, kind in zip(_BAR, _KINDS)]
            bars = latest_bars(new if bars is None else [np.concatenate(both) for both in zip(bars, new)])
        state.update(tuple(column.tolist() for column in bars))
        found = find_moves(*bars[:2], number * stretch, micros, threshold)
        changed = [t for t in known.keys() | found.keys() if known.get(t) != found.get(t)]
        if changed:
            rows = [(symbol, t, *found.get(t, (None, None, None))) for t in changed]
            out = pd.DataFrame(rows, columns=["symbol", "bar_ts", "close", "reference_ts", "change"])
            yield out.astype({"close": "float64", "reference_ts": "Int64", "change": "float64"})

    at = F.unix_micros("bar_ts")
    stretches = F.sequence(F.floor(at / F.lit(stretch)), F.floor((at + micros) / F.lit(stretch)))
    records = parse_records(messages, tickers).where("valid").select(
        "symbol", F.explode(stretches).alias("stretch"), at.alias("bar_ts"), "close",
        F.unix_micros("timestamp").alias("timestamp"), "topic", "partition", "offset",
    )
    changes = records.groupBy("symbol", "stretch").applyInPandasWithState(watch, _CHANGES, _BARS, "update", "NoTimeout")
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("bar_ts", "reference_ts")})
