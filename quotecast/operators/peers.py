"""Which symbols move together, by the correlation of their one-minute returns.

Symbols are dealt into blocks, and a task takes the returns of two blocks, day by day.
A day's returns are two matrices, whose products hold the sums for all their pairs at
once.  The sums are added up within the task, and only each symbol's closest peers leave
it, so what travels grows with the returns and the blocks, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.operators.forecasting import MICROS_PER_DAY, NEXT, STEP_MICROS, with_next_close
from quotecast.session import ship_code_by_value

SYMBOLS_PER_BLOCK = 1024
MINUTES_PER_DAY = MICROS_PER_DAY // STEP_MICROS
# Count of the common minutes, and sums over them of both returns, their squares and their product.
SUMS = ["n", "x", "y", "xx", "yy", "xy"]
# Returns whose variance is below this share of their mean square differ by rounding only.
LEAST_VARIANCE = 1e-12


def minute_returns(bars: DataFrame) -> DataFrame:
    """(symbol, at, move): the logarithm of each close over the close exactly a minute before.

    ``at`` is the later bar's time in microseconds.  Both closes must be above 0.
    """
    paired = with_next_close(bars).where((F.col("close") > 0) & (F.col(NEXT) > 0))
    later = F.unix_micros("bar_ts") + STEP_MICROS
    return paired.select("symbol", later.alias("at"), F.log(F.col(NEXT) / F.col("close")).alias("move"))


def _whole_days(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one day after the other; they come in order, but a frame may end within a day."""
    held = []
    for frame in frames:
        for _, rows in frame.groupby("day"):
            if held and held[0]["day"].iat[0] != rows["day"].iat[0]:
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def _returns_of_day(rows: pd.DataFrame, slots: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of the symbol, minute and value of each return; new symbols get the next slots."""
    if rows.empty:
        return (np.zeros(0, "int64"),) * 3
    counts = rows["moves"].map(len).to_numpy()
    slot = np.repeat([slots.setdefault(symbol, len(slots)) for symbol in rows["symbol"]], counts)
    minute = np.concatenate(rows["minutes"].to_list()) + np.repeat(rows["second"].to_numpy() * MINUTES_PER_DAY, counts)
    return slot, minute, np.concatenate(rows["moves"].to_list())


def _sums_of_blocks(frames: Iterator[pd.DataFrame]) -> tuple[dict[str, int], dict[str, int], np.ndarray]:
    """The symbols of two blocks and ``SUMS`` for each pair of them, added up day by day."""
    slots, sums = None, np.zeros((len(SUMS), 0, 0))
    for rows in _whole_days(frames):
        blocks = rows["low"].iat[0], rows["high"].iat[0]
        if slots is None:
            slots = ({},) * 2 if blocks[0] == blocks[1] else ({}, {})
        returns = [_returns_of_day(rows[rows["block"] == block], names) for block, names in zip(blocks, slots)]
        minutes = np.intersect1d(returns[0][1], returns[1][1])
        sides = []
        for names, (slot, minute, move) in zip(slots, returns):
            shared = np.isin(minute, minutes)
            at = slot[shared], np.searchsorted(minutes, minute[shared])
            moves, there = np.zeros((2, len(names), len(minutes)))
            moves[at], there[at] = move[shared], 1
            sides.append((moves, there))
        (a, in_a), (b, in_b) = sides
        sums = np.pad(sums, [(0, 0), *((0, len(names) - size) for names, size in zip(slots, sums.shape[1:]))])
        for total, left, right in zip(sums, (in_a, a, in_a, a**2, in_a, a), (in_b, in_b, b, in_b, b**2, b)):
            total += left @ right.T
    return *(slots or ({}, {})), sums


def _closest(symbols: np.ndarray, peers: np.ndarray, n: np.ndarray, correlation: np.ndarray, ranks: int) -> pd.DataFrame:
    """For each symbol (row) the peers (columns) with the highest correlation; equal ones go by name."""
    by_name = np.argsort(peers)
    best = by_name[np.argsort(-correlation[:, by_name], axis=1, kind="stable")[:, :ranks]]
    row, at = np.nonzero(np.take_along_axis(correlation, best, 1) > -np.inf)
    column = best[row, at]
    return pd.DataFrame(
        {"symbol": symbols[row], "peer": peers[column], "n": n[row, column].astype("int64"), "correlation": correlation[row, column]}
    )


def _closest_of_blocks(frames: Iterator[pd.DataFrame], min_common: int, ranks: int) -> Iterator[pd.DataFrame]:
    """The symbols of each of two blocks that follow those of the other one most closely."""
    names, others, sums = _sums_of_blocks(frames)
    if not names or not others:
        return
    n, x, y, xx, yy, xy = sums
    minutes = np.maximum(n, 1)
    var_x, var_y = xx - x * x / minutes, yy - y * y / minutes
    counts = (n >= max(min_common, 1)) & (var_x > LEAST_VARIANCE * xx) & (var_y > LEAST_VARIANCE * yy)
    spread = np.sqrt(np.where(counts, var_x * var_y, 1.0))
    correlation = np.where(counts, (xy - x * y / minutes) / spread, -np.inf)
    symbols, peers = (np.array(list(side), object) for side in (names, others))
    if names is others:
        # Each pair is there twice; one of the two stands for both sides.
        correlation = np.where(np.tri(len(symbols), dtype=bool), correlation.T, correlation)
        np.fill_diagonal(correlation, -np.inf)
        yield _closest(symbols, peers, n, correlation, ranks)
    else:
        yield _closest(symbols, peers, n, correlation, ranks)
        yield _closest(peers, symbols, n.T, correlation.T, ranks)


def correlated_symbols(bars: DataFrame, min_common: int = 30, ranks: int = 5) -> DataFrame:
    """Return (symbol, rank, peer, n, correlation): the symbols whose returns follow each symbol's best.

    ``bars`` has one final version of every bar and is read several times.  A pair counts if both
    symbols have a return in at least ``min_common`` minutes and neither one's returns
    there are all equal.  Equal correlations go by the peer's name.
    """
    ship_code_by_value()
    symbols = bars.select(F.approx_count_distinct("symbol")).first()[0]
    blocks = max(1, math.ceil(symbols / SYMBOLS_PER_BLOCK))
    at = F.col("at")
    packed = (
        minute_returns(bars)
        .groupBy("symbol", F.floor(at / F.lit(MICROS_PER_DAY)).alias("day"), F.pmod(at, F.lit(STEP_MICROS)).alias("second"))
        .agg(F.collect_list(F.struct(F.floor(F.pmod(at, F.lit(MICROS_PER_DAY)) / F.lit(STEP_MICROS)).cast("short").alias("minute"), "move")).alias("_r"))
        .select("symbol", "day", "second", F.col("_r.minute").alias("minutes"), F.col("_r.move").alias("moves"))
    )
    dealt = packed.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    # A task for each two blocks, and for each block with itself.
    task = (F.col("high") * (F.col("high") + 1) / 2 + F.col("low")).cast("int")
    placed = met.drop("other").repartitionById(blocks * (blocks + 1) // 2, task).sortWithinPartitions("day")
    closest = placed.mapInPandas(
        lambda frames: _closest_of_blocks(frames, min_common, ranks), "symbol string, peer string, n long, correlation double"
    )
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = closest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks)
    return ranked.select("symbol", "rank", "peer", "n", "correlation")
