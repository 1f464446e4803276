"""Connected components and running totals against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quotecast.llm.components import connected_components, local_components
from quotecast.llm.staging import Scratch
from quotecast.llm.totals import running_totals


def reachable(links):
    """The smallest node that each node reaches, by repeated replacement."""
    low = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_a_chain_a_star_and_loose_links(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(500, k) for k in range(501, 600)]
    links = [*chain, *star, (7, 7), (9, 8), (8, 9), (9, 8)]
    found = connected_components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long"))
    want = {node: low for node, low in reachable(links).items() if node != 7}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == reachable(links)
    left, right = np.array(links).T
    label = local_components(300, left, right)
    assert {node: int(label[node]) for node in reachable(links)} == reachable(links)


def test_no_links_give_no_components(spark):
    assert connected_components(Scratch(spark, "test"), spark.createDataFrame([], "a long, b long")).count() == 0


def test_running_totals_cross_partitions(spark):
    rows = spark.range(1000).select((999 - F.col("id")).alias("k"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"))
    got = {r["k"]: r["running_total"] for r in running_totals(Scratch(spark, "test"), rows, [F.col("k")], "v").collect()}
    total, want = 0, {}
    for k in range(1000):
        total += (999 - k) if (999 - k) % 7 else 0
        want[k] = total
    assert got == want
