"""Exact search for the highest inner products by a pair of cover trees.

Queries and data are both kept in trees whose nodes cover their vectors with a
centre and a radius.  A pair of nodes bounds every inner product between them; it
is skipped when that bound is below the worst k-th score that any query of the
group has so far.

On the cluster the first level of both trees is a set of centres chosen from a
sample.  Each vector belongs to the nearest centre, and crowded cells are split
into blocks of even size.  Every block of queries first searches one block of its
own cell.  The scores found there rule out data blocks before any rows move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch
from quotecast.llm.vectors import is_usable, matrix
from quotecast.session import ship_code_by_value

FOUND = "query_id long, vec_id long, score long"
RESULT = "query_id long, rank int, vec_id long, score long"
LEAF = 256  # rows that a leaf holds at most, unless they are all equal


def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - centre) ** 2).sum(axis=1))


def spread_centres(rows: np.ndarray, most: int, apart: float = 0.0) -> np.ndarray:
    """Rows chosen one by one, each the farthest from those before, while farther than ``apart``."""
    chosen, gap = [0], distances(rows, rows[0])
    while len(chosen) < most and gap.max() > apart:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(rows, rows[chosen[-1]]))
    return np.array(chosen)


def cell_centres(rows: np.ndarray, most: int) -> np.ndarray:
    """Centres half as far from each other as the rows spread; one if that takes more than ``most``.

    Then distances tell too little to rule out whole cells, and more of them would only
    send each vector to more places; the trees of the blocks still divide them further.
    """
    centres = spread_centres(rows, most + 1, distances(rows, rows[0]).max() / 2)
    return centres if len(centres) <= most else centres[:1]


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of the nearest centre of each row."""
    return ((centres * centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


class Node(NamedTuple):
    """A node of a cover tree: the rows below it lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Node, ...]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, branches: int = 32) -> Node:
    """Build a cover tree, down to leaves of ``LEAF`` rows or of equal ones.

    The centres of a node's children lie more than half its radius from each other.
    Where that takes more than ``branches`` of them, the rows are not in clusters, and
    only as many are taken as give each child about ``LEAF`` rows.  Every row belongs to
    the nearest centre, and each child's radius covers just its own rows.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[0]
    radius = float(distances(own, centre).max())
    children: tuple[Node, ...] = ()
    if len(rows) > LEAF and radius > 0:
        centres = spread_centres(own, branches + 1, radius / 2)
        if len(centres) > branches:
            centres = centres[: min(branches, 1 + len(own) // LEAF)]
        cell = nearest(own, own[centres])
        if cell.any():
            children = tuple(cover_tree(vectors, rows[cell == k], branches) for k in np.unique(cell))
    return Node(rows, centre, radius, children)


def highest_bound(q: Node, d: Node) -> float:
    """No inner product between rows of the two nodes is higher."""
    reach = q.radius * np.linalg.norm(d.centre) + d.radius * np.linalg.norm(q.centre) + q.radius * d.radius
    return float(q.centre @ d.centre + reach) * (1 + 1e-12) + 1e-6


def open_leaves(queries: Node, data: Node, worst: np.ndarray) -> Iterator[tuple[Node, Node]]:
    """Pairs of leaves that could hold a score as high as the worst k-th one of their queries.

    ``worst`` has the k-th score of each query so far, which may rise from pair to pair.
    """
    work = [(queries, data)]
    while work:
        q, d = work.pop()
        if highest_bound(q, d) < worst[q.rows].min():
            continue
        if not q.children and not d.children:
            yield q, d
            continue
        split_data = d.children and (not q.children or d.radius >= q.radius)
        pairs = [(q, child) for child in d.children] if split_data else [(child, d) for child in q.children]
        # The most promising pair is searched first, which raises the k-th scores early.
        work += sorted(pairs, key=lambda pair: float(pair[0].centre @ pair[1].centre))


def highest_products(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows of the data with a score of ``least`` or more.

    Returns (position of the query, position of the row, score).  Ties go to the
    smaller id, and a query's own id is left out.
    """
    worst = least.astype(float)  # the k-th score of each query so far
    best = [np.empty((3, 0), np.int64)]
    # Doubles are exact up to 2^53; beyond that, sums of whole numbers take their place.
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    exact = float if largest < 2**53 else np.int64

    def keep_best(more: np.ndarray) -> None:
        """Merge new candidates with the queries' best ones, and raise their k-th scores."""
        touched = np.isin(best[0][0], more[0])
        rows = np.concatenate([best[0][:, touched], more], axis=1)
        rows = rows[:, np.lexsort((ids[rows[1]], -rows[2], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        full = rows[:, rank == k - 1]
        worst[full[0]] = np.maximum(worst[full[0]], full[2])
        best[0] = np.concatenate([best[0][:, ~touched], rows[:, rank < k]], axis=1)

    def compare(q: Node, d: Node) -> None:
        for a in range(0, len(q.rows), LEAF):
            for b in range(0, len(d.rows), LEAF):
                left, right = q.rows[a : a + LEAF], d.rows[b : b + LEAF]
                scores = queries[left].astype(exact) @ data[right].T.astype(exact)
                at, to = np.nonzero((scores >= worst[left, None]) & (query_ids[left, None] != ids[right]))
                if len(at):
                    keep_best(np.stack([left[at], right[to], scores[at, to].astype(np.int64)]))

    for q, d in open_leaves(cover_tree(queries), cover_tree(data), worst):
        compare(q, d)
    return tuple(best[0])


def _search(rows: pa.Table, k: int) -> pa.Table:
    """Search the data rows of one pair of blocks for its queries."""
    asks = rows["asks"].to_numpy()
    vectors, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
    queries, data = np.flatnonzero(asks), np.flatnonzero(~asks)
    if not len(queries) or not len(data):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
    least = rows["least"].to_numpy()[queries]
    at, to, score = highest_products(vectors[queries], ids[queries], least, vectors[data], ids[data], k)
    return pa.table({"query_id": ids[queries][at], "vec_id": ids[data][to], "score": score})


def _assign(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest centre and its distance from it."""
    for batch in batches:
        rows = matrix(batch["vector"])
        cell = nearest(rows, centres)
        away = np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1))
        yield batch.append_column("cell", pa.array(cell.astype(np.int64))).append_column("away", pa.array(away))


def _blocks(rows: DataFrame, most: int) -> tuple[DataFrame, dict[int, range]]:
    """Split each cell into blocks of about ``most`` rows; returns the blocks' numbers by cell."""
    numbers, start = {}, 0
    for cell, count in sorted(map(tuple, rows.groupBy("cell").count().collect())):  # one row per centre
        numbers[cell] = range(start, start + -(-count // most))
        start = numbers[cell].stop
    first = _by_cell({cell: r.start for cell, r in numbers.items()})
    parts = _by_cell({cell: len(r) for cell, r in numbers.items()})
    return rows.withColumn("block", first + F.pmod(F.xxhash64("vec_id"), parts)), numbers


def _by_cell(values: dict[int, int]) -> Column:
    pairs = [F.lit(x).cast("long") for item in values.items() for x in item]
    return F.element_at(F.create_map(*pairs), F.col("cell"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(
    data: DataFrame,
    queries: DataFrame,
    k: int = 20,
    centres: int = 32,
    sample_rows: int = 4096,
    data_rows: int = 16384,
    query_rows: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products with the rows of ``data``.

    Both tables have (vec_id, vector) with whole numbers as components and one
    length of vectors (others raise); the result has (query_id, rank, vec_id, score).  A query is
    not compared with rows of its own vec_id.  Equal scores go to the smaller
    vec_id, and a query with fewer than ``k`` candidates gets all of them.  Rows
    that repeat a vec_id count as one.  The centres come from at most
    ``sample_rows`` rows and decide only what can be skipped, not what is found.
    """
    ship_code_by_value()
    scratch = Scratch(data.sparkSession, "topk")
    kinds = "vec_id long, vector array<double>, cell long, away double"
    numbers = F.col("vector").cast("array<double>")
    data = scratch.write(data.select("vec_id", numbers).dropDuplicates(["vec_id"]), "data")
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"]
    if not len(sample):
        return data.sparkSession.createDataFrame([], RESULT)
    sample = matrix(sample)
    middle = sample[cell_centres(sample, centres)]
    assign = partial(_assign, centres=middle)
    asked = queries.select("vec_id", numbers).dropDuplicates(["vec_id"])
    points, data_blocks = _blocks(scratch.write(data.mapInArrow(assign, kinds), "points"), data_rows)
    asking, query_blocks = _blocks(scratch.write(asked.mapInArrow(assign, kinds), "asking"), query_rows)
    if not query_blocks:
        return data.sparkSession.createDataFrame([], RESULT)

    def search(rows: pa.Table) -> pa.Table:
        return _search(rows, k)

    def results(pairs: DataFrame, asking: DataFrame) -> DataFrame:
        ask = asking.join(pairs, asking["block"] == pairs["a"]).select(
            "a", "b", "vec_id", "vector", "least", F.lit(True).alias("asks")
        )
        tell = points.join(pairs, points["block"] == pairs["b"]).select(
            "a", "b", "vec_id", "vector", F.lit(0.0).alias("least"), F.lit(False).alias("asks")
        )
        return ask.union(tell).groupBy("a", "b").applyInArrow(search, FOUND)

    # First each block of queries searches one data block of its own cell (or the first block of all).
    home = _by_cell({cell: data_blocks.get(cell, range(1)).start for cell in query_blocks})
    spread = _by_cell({cell: len(data_blocks.get(cell, range(1))) for cell in query_blocks})
    own = asking.select(F.col("block").alias("a"), (home + F.pmod(F.col("block"), spread)).alias("b")).distinct()
    own = scratch.write(own, "own")
    first = scratch.write(results(own, asking.withColumn("least", F.lit(float("-inf")))), "first")
    reached = _best(first, k).where(F.col("rank") == k)
    reached = reached.select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    aiming = asking.join(reached, "vec_id", "left").fillna(float("-inf"), ["least"])
    aiming = scratch.write(aiming, "aiming")

    # Then it searches all other blocks that could hold a score as high as its worst k-th one.
    groups = aiming.groupBy("block", "cell").agg(F.max("away").alias("q_away"), F.min("least").alias("worst"))
    numbers = F.expr(f"sequence(0L, {max(r.stop for r in data_blocks.values()) - 1}L)")
    groups = groups.select(
        F.col("block").alias("a"), F.col("cell").alias("q_cell"), "q_away", "worst", F.explode(numbers).alias("b")
    )
    radii = points.groupBy(F.col("block").alias("b"), "cell").agg(F.max("away").alias("away"))
    lengths = F.array(*(F.lit(float(x)) for x in np.linalg.norm(middle, axis=1)))
    products = F.array(*(F.lit(float(x)) for x in (middle @ middle.T).ravel()))
    size = {side: lengths[F.col(side).cast("int")] for side in ("cell", "q_cell")}
    highest = (
        products[(F.col("q_cell") * len(middle) + F.col("cell")).cast("int")]
        + F.col("q_away") * size["cell"]
        + F.col("away") * size["q_cell"]
        + F.col("q_away") * F.col("away")
    )
    open_pairs = groups.join(radii, "b").where(highest * (1 + 1e-12) + 1e-6 >= F.col("worst")).select("a", "b")
    open_pairs = scratch.write(open_pairs.join(own, ["a", "b"], "left_anti"), "open")
    found = first.union(results(open_pairs, aiming))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def scaled_components(vectors: DataFrame, scale: int) -> DataFrame:
    """Return (vec_id, vector) with each component x as floor(scale * x), for usable vectors only."""
    usable = vectors.where(is_usable("embedding") & F.col("vec_id").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return usable.select(F.col("vec_id").cast("long"), whole.alias("vector"))
