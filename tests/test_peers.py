"""Symbols that move together, against NumPy on bars that the test makes up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from quotecast.operators import peers

SCHEMA = "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double"


def bars_of(spark, closes: dict[str, dict[int, float]]):
    start = datetime(2024, 2, 5, 23, 0, tzinfo=timezone.utc)  # the minutes run past midnight
    rows = [(s, start + timedelta(minutes=m), *[c] * 4, 1.0) for s, bars in closes.items() for m, c in bars.items()]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_closes() -> dict[str, dict[int, float]]:
    draw = np.random.default_rng(3)
    market = draw.normal(0, 1e-3, 150)
    closes = {}
    for k in range(11):
        path = 100 * np.exp(np.cumsum((k % 4 - 1) * market + draw.normal(0, 1e-3, 150)))
        closes[f"S{k}"] = {m: float(c) for m, c in enumerate(path) if draw.random() > 0.1}
    closes["TWIN"] = {m: 2 * c for m, c in closes["S3"].items()}
    closes["FLAT"] = {m: 5.0 for m in range(150)}
    closes["DOUBLING"] = {m: 2.0**m for m in range(150)}
    closes["SHORT"] = {m: closes["S5"].get(m, 1.0) for m in range(25)}
    closes["ZERO"] = {m: 0.0 for m in range(150)}
    return closes


def plain_pairs(closes, min_common=30):
    moves = {
        s: {m: np.log(c / bars[m - 1]) for m, c in bars.items() if c > 0 and bars.get(m - 1, 0) > 0}
        for s, bars in closes.items()
    }
    pairs = {}
    for a in moves:
        for b in moves:
            common = sorted(moves[a].keys() & moves[b].keys())
            x, y = ([moves[s][m] for m in common] for s in (a, b))
            if a != b and len(common) >= min_common and np.ptp(x) > 0 and np.ptp(y) > 0:
                pairs[a, b] = len(common), np.corrcoef(x, y)[0, 1]
    return pairs


@pytest.mark.parametrize("symbols_per_block", [256, 4])
def test_pairs_equal_numpy_from_either_side(spark, monkeypatch, symbols_per_block):
    monkeypatch.setattr(peers, "SYMBOLS_PER_BLOCK", symbols_per_block)
    closes = made_up_closes()
    rows = peers.correlated_symbols(bars_of(spark, closes), ranks=100).collect()
    want = plain_pairs(closes)
    got = {(r.symbol, r.peer): (r.n, r.correlation) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[p][0] == want[p][0] and abs(got[p][1] - want[p][1]) < 1e-9 for p in want)
    assert all(got[a, b] == got[b, a] for a, b in got)
    best = {r.symbol: r.peer for r in rows if r.rank == 1}
    assert best["S3"] == "TWIN" and best["TWIN"] == "S3"
    assert not {"FLAT", "DOUBLING", "SHORT", "ZERO"} & best.keys()


def test_ranks_are_limited_and_ties_go_by_name(spark):
    draw = np.random.default_rng(5)
    path = {m: float(c) for m, c in enumerate(np.exp(draw.normal(0, 1e-2, 60)))}
    rows = peers.correlated_symbols(bars_of(spark, {s: path for s in "DCBA"}), ranks=2).collect()
    assert sorted((r.symbol, r["rank"], r.peer) for r in rows) == [
        ("A", 1, "B"), ("A", 2, "C"), ("B", 1, "A"), ("B", 2, "C"),
        ("C", 1, "A"), ("C", 2, "B"), ("D", 1, "A"), ("D", 2, "B"),
    ]


def test_no_bars_give_no_pairs(spark):
    assert peers.correlated_symbols(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_the_closest_peers_leave_a_task():
    """Sums of all pairs stay in the task, also where a frame ends within a day."""
    draw = np.random.default_rng(7)
    rows = [
        {"symbol": f"{'AB'[block]}{k}", "day": day, "second": 0, "minutes": np.arange(40, dtype="int16"),
         "moves": draw.normal(0, 1, 40), "block": block, "low": 0, "high": 1}
        for day in range(3) for block in range(2) for k in range(20)
    ]
    frames = [pd.DataFrame(rows[start : start + 50]) for start in range(0, len(rows), 50)]
    found = pd.concat(peers._closest_of_blocks(iter(frames), min_common=30, ranks=2))
    assert len(found) == 2 * 40 and set(found["n"]) == {120}
    moves = {s: np.concatenate([r["moves"] for r in rows if r["symbol"] == s]) for s in {r["symbol"] for r in rows}}
    for symbol, closest in found.groupby("symbol"):
        others = sorted((-np.corrcoef(moves[symbol], moves[s])[0, 1], s) for s in moves if s[0] != symbol[0])
        assert list(closest["peer"]) == [s for _, s in others[:2]]
