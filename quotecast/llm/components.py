"""Connected components of a graph of links, on Spark and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node linked to it, directly or not."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        merged = label.copy()
        np.minimum.at(merged, label[left], low)
        np.minimum.at(merged, label[right], low)
        while not np.array_equal(merged, jumped := merged[merged]):
            merged = jumped
        if np.array_equal(merged, label):
            return label
        label = merged


def _with_lowest(scratch: Scratch, name: str, pairs: DataFrame) -> DataFrame:
    """Add to each pair (u, v) the smallest node among u and all its partners.

    The minima are written before the join, so that both sides of the join are
    plain shuffles and adaptive execution can split a node with many links.
    """
    lowest = scratch.write(pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("low")), name)
    return pairs.join(lowest, "u")


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b).

    ``component`` is the smallest node reachable.  Links may repeat, point either
    way or join a node to itself; a node without a link to another one does not
    appear.  Each round hangs every node's partners below the smallest of them
    (first the larger partners, then the smaller ones) until nothing changes,
    which takes a number of rounds logarithmic in the size of a component.
    """
    def oriented(pairs: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        return pairs.where("a <> b").select(high, low).distinct()

    def fingerprint(edges: DataFrame) -> tuple:
        mixed = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
        return tuple(edges.agg(F.count("*"), mixed).first())

    edges = scratch.write(oriented(links), "edges-0")
    seen, turn = fingerprint(edges), 0
    while seen[0]:
        turn += 1
        both = edges.selectExpr("high AS u", "low AS v").union(edges.selectExpr("low AS u", "high AS v"))
        larger = _with_lowest(scratch, f"lowest-{turn}", both).where("v > u")
        hung = scratch.write(oriented(larger.selectExpr("v AS a", "low AS b")), f"hung-{turn}")
        down = hung.selectExpr("high AS u", "low AS v")
        smaller = _with_lowest(scratch, f"lowest-below-{turn}", down)
        joined = smaller.selectExpr("u AS a", "low AS b").union(smaller.selectExpr("v AS a", "low AS b"))
        edges = scratch.write(oriented(joined), f"edges-{turn}")
        for name in (f"edges-{turn - 1}", f"lowest-{turn}", f"hung-{turn}", f"lowest-below-{turn}"):
            scratch.drop(name)
        if (now := fingerprint(edges)) == seen:
            break
        seen = now
    children = edges.selectExpr("high AS node", "low AS component")
    return children.union(edges.selectExpr("low AS node", "low AS component").distinct())
