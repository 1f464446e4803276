"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so that a least cosine is a largest distance,
epsilon.  They are turned to their principal directions and sorted by the grid
cells, epsilon wide, of the leading ones.  The sorted sequence is cut into blocks.
Two intervals of the sequence are joined by halving them again and again, and
skipped as soon as the boxes around their leading coordinates are more than
epsilon apart; what remains is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.components import connected_components, local_components
from quotecast.llm.staging import Scratch
from quotecast.llm.vectors import as_lists, is_usable, matrix
from quotecast.session import ship_code_by_value

SLACK = 1e-9  # keeps rounding from skipping a pair that lies just within epsilon
LEAF = 256  # vectors compared at once on either side


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to length one, without overflow for very large or small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """The leading orthonormal directions of a sample, as columns."""
    _, directions = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
    return directions[:, ::-1][:, :count]


def _place(
    batches: Iterator[pa.RecordBatch], directions: dict[int, np.ndarray], leading: int
) -> Iterator[pa.RecordBatch]:
    """Add the leading coordinates, from the sample's directions where it has the vector's length."""
    for batch in batches:
        sizes = batch["dim"].to_numpy()
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            turn = directions.get(int(size), np.eye(size)[:, :leading])
            placed = np.zeros((len(rows), leading))
            placed[:, : turn.shape[1]] = unit_rows(matrix(rows["vector"])) @ turn
            yield rows.append_column("lead", as_lists(placed))


def _cut_blocks(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Number the blocks of one range of the sorted sequence; a block has one label and length."""
    block, filled, last = -1, 0, None
    for batch in batches:
        numbers = []
        for key in zip(batch["label"].to_pylist(), batch["dim"].to_pylist()):
            if key != last or filled == block_rows:
                block, filled, last = block + 1, 0, key
            filled += 1
            numbers.append(block)
        number = pa.array(np.array(numbers, np.int64) + batch["block"].to_numpy())
        yield batch.set_column(batch.schema.get_field_index("block"), "block", number)


def interval_links(
    units: np.ndarray, lead: np.ndarray, middle: int, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs with a cosine of ``least`` or more: [0, middle) against the rest, or all within if there is none."""
    total, reach = len(units), 2 - 2 * least + SLACK
    work = [(0, middle, middle, total) if middle < total else (0, total, 0, total)]
    while work:
        a, b, c, d = work.pop()
        gap = np.maximum(lead[c:d].min(0) - lead[a:b].max(0), lead[a:b].min(0) - lead[c:d].max(0)).clip(0)
        if (gap * gap).sum() > reach:
            continue
        if max(b - a, d - c) <= LEAF:
            left, right = np.nonzero(units[a:b] @ units[c:d].T >= least)
            left, right = left + a, right + c
            once = left < right  # a block against itself has each pair twice
            yield left[once], right[once]
        elif a == c:
            half = (a + b) // 2
            work += [(a, half, a, half), (half, b, half, b), (a, half, half, b)]
        elif b - a >= d - c:
            half = (a + b) // 2
            work += [(a, half, c, d), (half, b, c, d)]
        else:
            half = (c + d) // 2
            work += [(a, b, c, half), (a, b, half, d)]


def _join_blocks(rows: pa.Table, least: float) -> pa.Table:
    """Join the two blocks of one pair, or one block with itself."""
    rows = rows.sort_by("block")
    blocks, ids, copies = (rows[c].to_numpy() for c in ("block", "id", "copies"))
    middle = int(np.searchsorted(blocks, blocks[0], "right"))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for left, right in interval_links(unit_rows(matrix(rows["vector"])), matrix(rows["lead"]), middle, least):
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        if len(left):
            # The components so far, as a tree, stand for all links found before.
            nodes = np.arange(len(ids))
            root = local_components(len(ids), np.concatenate([nodes, left]), np.concatenate([root, right]))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def block_pairs(scratch: Scratch, rows: DataFrame, reach: float, leading: int) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks whose boxes are at most ``reach`` apart.

    Blocks meet through the cells of their first coordinate, which is the first
    key of the sequence, so that blocks far apart in it are never compared.
    """
    lows = [F.min(F.col("lead")[k]).alias(f"low{k}") for k in range(leading)]
    highs = [F.max(F.col("lead")[k]).alias(f"high{k}") for k in range(leading)]
    boxes = scratch.write(rows.groupBy("block", "label", "dim").agg(*lows, *highs), "boxes")
    own = F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach))
    near = F.sequence(F.floor(F.col("low0") / reach) - 1, F.floor(F.col("high0") / reach) + 1)
    left = boxes.withColumn("cell", F.explode(own))
    edges = [f"{side}{k}" for k in range(leading) for side in ("low", "high")]
    right = boxes.withColumn("cell", F.explode(near)).select(
        "label", "dim", "cell", F.col("block").alias("b"), *(F.col(edge).alias(f"b_{edge}") for edge in edges)
    )
    gaps = (
        F.greatest(F.expr(f"b_low{k} - high{k}"), F.expr(f"low{k} - b_high{k}"), F.lit(0.0)) for k in range(leading)
    )
    distance = reduce(lambda total, gap: total + gap * gap, gaps, F.lit(0.0))
    pairs = left.join(right, ["label", "dim", "cell"]).where(distance <= reach * reach)
    return pairs.select(F.least("block", "b").alias("a"), F.greatest("block", "b").alias("b")).distinct()


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, leading: int = 6, block_rows: int = 2048, sample_rows: int = 8192
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Vectors of one label link when their cosine is ``min_cosine`` or more;
    ``n_links`` counts the others a vector links with, and ``component_id`` is the
    smallest vec_id reachable.  A vector links with nothing if it or its label is
    null, if it is zero or has a null or non-finite component, or if it has no
    vec_id; vectors of different lengths never link.  Equal vectors are compared
    once and count as often as they occur, repeated rows included.

    The principal directions come from at most ``sample_rows`` vectors.  They
    decide only how early distant blocks are skipped, not what is found.
    """
    ship_code_by_value()
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vectors")
    usable = is_usable("embedding") & F.exists("embedding", lambda x: x != 0)
    usable &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    own = vectors.select(F.col("vec_id").cast("long"), "label", F.when(usable, F.col("embedding")).alias("vector"))
    groups = own.where("vector IS NOT NULL").groupBy("label", "vector")
    distinct = groups.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = scratch.write(distinct.withColumn("dim", F.size("vector")), "distinct")

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    by_size: dict[int, list] = {}
    for vector in sample["vector"].to_pylist():
        by_size.setdefault(len(vector), []).append(vector)
    directions = {
        size: principal_directions(unit_rows(np.array(some, float)), leading)
        for size, some in by_size.items()
        if len(some) > 1
    }

    reach = float(np.sqrt(2 - 2 * min_cosine + SLACK))
    placed = distinct.mapInArrow(
        partial(_place, directions=directions, leading=leading),
        distinct.schema.simpleString()[len("struct<") : -1] + ",lead:array<double>",
    )
    placed = scratch.write(placed, "placed")
    order = ["label", "dim", *(F.floor(F.col("lead")[k] / reach) for k in range(leading)), "id"]
    ranges = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = ranges.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32))
    kinds = ranges.schema.simpleString()[len("struct<") : -1]
    blocks = scratch.write(ranges.mapInArrow(partial(_cut_blocks, block_rows=block_rows), kinds), "blocks")

    pairs = scratch.write(block_pairs(scratch, blocks, reach, leading), "pairs")
    ends = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def join(rows: pa.Table) -> pa.Table:
        return _join_blocks(rows, min_cosine)

    gathered = blocks.select("block", "id", "copies", "vector", "lead").join(ends, "block")
    found = gathered.groupBy("a", "b").applyInArrow(join, "id long, links long, root long")
    found = scratch.write(found, "found")
    parts = connected_components(scratch, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    named = scratch.write(named, "named")
    component = F.coalesce("component_id", "vec_id")
    return own.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
