"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

Texts become 64-bit fingerprints; fingerprints link when they differ in at most
``max_bits`` bits.  The links come from binary tries: pairs of trie nodes are
walked down together, each step adds the bits in which the two branches differ,
and a pair is dropped as soon as it has used up the error budget.

One trie over a large corpus would pair every node near the root with many
others.  So there are ``max_bits + 1`` tries instead, each starting with another
segment of the bits.  Two fingerprints within the budget agree on at least one
whole segment, so the budget for the leading segment can be zero: each trie
splits there into independent subtrees, one group of a shuffle each, and every
fingerprint travels ``max_bits + 1`` times however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.components import connected_components, local_components
from quotecast.llm.staging import Scratch
from quotecast.session import ship_code_by_value

HASH_SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, which bounds memory for very long texts


def fingerprint_text(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one text; 0 without words.

    Only A-Z are lower-cased and words end at ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        block = words[start : min(start + BLOCK, count) + shingle_words - 1]
        if len(block) < shingle_words:
            shingles = [b" ".join(block)]
        else:
            shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (x.as_py() or b"" for x in batch["text"])
        prints = np.fromiter((fingerprint_text(x, shingle_words) for x in texts), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, bits): each text's 64-bit fingerprint as a signed long."""
    ship_code_by_value()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, bits long")


def trie_pairs(
    prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` bits inside each subtree.

    ``prints`` (unsigned) is sorted within each interval [start, end), so a trie
    node is an interval of positions and its two children meet where the next bit
    turns to one.  All node pairs of a level are walked at once.
    """
    a, b = np.stack([starts, ends]), np.stack([starts, ends])
    errors = np.zeros(len(starts), np.int64)
    found = []
    for bit in range(63, -1, -1):
        if not a.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        same = a[0] == b[0]
        a_mid, b_mid = a[1] - ones[a[1]] + ones[a[0]], b[1] - ones[b[1]] + ones[b[0]]
        a0, a1, b0, b1 = (np.stack(x) for x in ((a[0], a_mid), (a_mid, a[1]), (b[0], b_mid), (b_mid, b[1])))
        other = ~same  # a node paired with itself meets its two children once, not twice
        a = np.concatenate([a0, a1, a0, a1[:, other]], axis=1)
        b = np.concatenate([b0, b1, b1, b0[:, other]], axis=1)
        errors = np.concatenate([errors, errors, errors + 1, errors[other] + 1])
        single = (a[1] - a[0] == 1) & (b[1] - b[0] == 1)
        keep = (errors <= max_bits) & (a[1] > a[0]) & (b[1] > b[0]) & ~(single & (a[0] == b[0]))
        a, b, errors, single = a[:, keep], b[:, keep], errors[keep], single[keep]
        # Two single fingerprints have no branches left to prune: count their bits at once.
        left, right = a[0, single], b[0, single]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        found.append((left[near], right[near]))
        a, b, errors = a[:, ~single], b[:, ~single], errors[~single]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _link_subtrees(batches: Iterator[pa.RecordBatch], max_bits: int, rows_at_once: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each subtree (rows come sorted by mask and branch)."""

    def links(table: np.ndarray) -> pa.RecordBatch:
        mask, branch, ids = table[0], table[1], table[3]
        prints = table[2].view(np.uint64)
        order = np.lexsort((prints, branch, mask))
        mask, branch, prints, ids = mask[order], branch[order], prints[order], ids[order]
        cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(branch) != 0)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(ids)]])
        many = ends - starts > 1
        left, right = trie_pairs(prints, starts[many], ends[many], max_bits)
        # A tree over each linked group says as much as all its links.
        root = local_components(len(ids), left, right)
        child = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[root[child]])], ["a", "b"])

    held = np.empty((4, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([x.to_numpy(zero_copy_only=False) for x in batch.columns])], axis=1)
        if held.shape[1] >= rows_at_once:
            # The last subtree may go on in the next batch.
            whole = int(np.argmax((held[0] == held[0, -1]) & (held[1] == held[1, -1])))
            if whole:
                yield links(held[:, :whole])
                held = held[:, whole:]
    if held.shape[1]:
        yield links(held)


def _segments(mask: int, count: int) -> list[int]:
    """Cut the bits outside ``mask`` into ``count`` segments, each added to the mask."""
    free = [1 << k for k in range(64) if not mask >> k & 1]
    cuts = [len(free) * k // count for k in range(count + 1)]
    return [mask | sum(free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(scratch: Scratch, prints: DataFrame, max_bits: int = 2, subtree_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row (id, bits) per distinct fingerprint.  A subtree with
    more than ``subtree_rows`` of them is divided again: its remaining bits are
    cut into segments and each leads a trie of its own, until no subtree is
    larger or all bits are used.
    """
    ship_code_by_value()

    def branches(rows: DataFrame, masks: list[int]) -> DataFrame:
        spread = rows.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))))
        return spread.select("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("branch"), "bits", "id")

    masks = _segments(0, max_bits + 1)
    rows, done, depth = scratch.write(branches(prints, masks), "branches-0"), [], 0
    while True:
        depth += 1
        crowded = rows.groupBy("mask", "branch").count().where(F.col("count") > subtree_rows).drop("count")
        crowded = scratch.write(crowded, f"crowded-{depth}")
        full = [r["mask"] for r in crowded.select("mask").distinct().collect()]  # at most one row per mask in use
        if not full:
            done.append(rows)
            break
        done.append(rows.join(crowded, ["mask", "branch"], "left_anti"))
        inside = rows.join(crowded, ["mask", "branch"], "left_semi")
        deeper = [
            branches(inside.where(F.col("mask") == mask), _segments(mask % (1 << 64), max_bits + 1)) for mask in full
        ]
        rows = scratch.write(reduce(DataFrame.union, deeper), f"branches-{depth}")
    subtrees = reduce(DataFrame.union, done)
    sorted_rows = subtrees.repartition("mask", "branch").sortWithinPartitions("mask", "branch")
    return sorted_rows.mapInArrow(partial(_link_subtrees, max_bits=max_bits, rows_at_once=1 << 16), "a long, b long")


def _grouped_texts(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return (doc_id, bits, component_id, first_bits), one row per row of ``docs``.

    ``first_bits`` is a fingerprint of the group that ``component_id`` has.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node of the graph, so large groups of copies cost nothing more.
    # Nodes are named by their bits, as texts of one doc_id may belong to several groups.
    nodes = scratch.write(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "nodes")
    links = near_links(scratch, nodes.select(F.col("bits").alias("id"), "bits"), max_bits)
    parts = connected_components(scratch, links)
    named = nodes.join(parts, F.col("bits") == F.col("node"), "left")
    named = scratch.write(named.select("bits", "id", F.coalesce("component", "bits").alias("group")), "named")
    firsts = named.groupBy("group").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "bits"))).alias("first"))
    firsts = named.join(firsts, "group").select(
        "bits", F.col("first.id").alias("component_id"), F.col("first.bits").alias("first_bits")
    )
    return prints.join(scratch.write(firsts, "firsts"), "bits", "left")


def near_duplicate_texts(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links between
    fingerprints at most ``max_bits`` bits apart, the row's own included.  Null,
    empty and blank texts have fingerprint zero and link like any other.  Rows
    that repeat a doc_id each get a row, and are linked by their texts only.  Rows
    without a doc_id link like any other but never name a component, so it is null
    where no doc_id is known.
    """
    hexed = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return _grouped_texts(docs, shingle_words, max_bits).select("doc_id", hexed, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group of near-duplicate texts: one of its smallest doc_id.

    All columns stay.  A doc_id with different texts keeps one row for each group
    that it is the smallest of; rows without a doc_id stay, as nothing tells them
    apart.
    """
    found = _grouped_texts(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    found = found.withColumn("first", F.expr("doc_id = component_id AND bits = first_bits"))
    scratch = Scratch(docs.sparkSession, "simhash-drop")
    counted = found.groupBy("doc_id").agg(F.max("first").alias("first"), F.count("*").alias("rows"))
    rows = scratch.write(counted, "rows")
    # A table of their own shows how few ids go, so that the texts can stay where they are.
    dropped = scratch.write(rows.where("NOT first").select("doc_id"), "dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = scratch.write(rows.where("first AND rows > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept

    @F.pandas_udf("long")
    def text_bits(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint_text(text or b"", shingle_words)) for text in texts], dtype="int64")

    # Only rows that share their doc_id need their fingerprints to be told apart.
    single = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    shared = kept.join(repeated, "doc_id", "left_semi")
    shared = shared.select(F.struct("*").alias("row"), "doc_id", text_bits(F.col("text").cast("binary")).alias("bits"))
    firsts = scratch.write(found.where("first").select("doc_id", "bits").distinct(), "firsts")
    shared = shared.join(firsts, ["doc_id", "bits"], "left_semi").dropDuplicates(["doc_id", "bits"])
    return single.unionByName(shared.select("row.*"))
