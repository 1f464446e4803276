"""Drawing the documents that look most like a target text collection.

Importance resampling over hashed features: each bucket of features gains by how much
more often the target has it than the corpus, and a document's weight adds up the
gains of its features.  Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, each with a chance in proportion to its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.sorting import with_ranks
from quotecast.llm.staging import Scratch
from quotecast.session import ship_code_by_value

# Small letters, digits and all bytes of other characters make up words; A-Z count as a-z.
_WORD_BYTES = bytes(k if k > 127 or chr(k).isalnum() else 32 for k in range(256)).lower()
_LAST = (1 << 63) - 1


def feature_buckets(text: bytes, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest_run`` of them."""
    words = text.translate(_WORD_BYTES).split()
    hashes = list(map(zlib.crc32, words))
    for length in range(2, longest_run + 1):
        hashes += map(zlib.crc32, map(b" ".join, zip(*(words[k:] for k in range(length)))))
    return len(words), np.array(hashes, np.int64) % buckets


def _count_batches(batches: Iterator[pa.RecordBatch], longest_run: int, buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(feature_buckets(text.as_py() or b"", longest_run, buckets)[1], minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one number per bucket."""
    ship_code_by_value()
    count = partial(_count_batches, longest_run=longest_run, buckets=buckets)
    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, features long")
    counts = np.zeros(buckets, np.int64)
    for bucket, features in found.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to corpus frequency of each bucket, in whole thousandths.

    Every bucket counts one feature more than it has, so none is impossible.
    """
    both = zip(corpus.tolist(), target.tolist())
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in both)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weigh_batches(batches: Iterator[pa.RecordBatch], longest_run: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words, found = feature_buckets(text.as_py() or b"", longest_run, len(gains))
            rows.append((words, len(found), int(gains[found].sum())))
        values = np.array(rows, np.int64).reshape(-1, 3).T
        columns = [batch["doc_id"], *map(pa.array, np.ascontiguousarray(values))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])


def importance_weights(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight), one row per row of ``docs``."""
    ship_code_by_value()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    weigh = partial(_weigh_batches, longest_run=longest_run, gains=gains)
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
) -> DataFrame:
    """Return (doc_id, n_features, weight, score, rank), one row per row of ``docs``.

    ``percent`` of the documents with ``least_words`` or more are drawn to resemble the
    texts of ``target``; ``rank`` numbers them from 1 by falling score, equal scores by
    rising doc_id, and is null for all others.  Null and empty texts have no features
    and weight 0.  The noise depends on ``seed`` and the doc_id alone, so reruns agree;
    a null doc_id counts as empty text there and comes last among equals, and rows that
    repeat a doc_id are each drawn on their own.  An empty target gives weights that
    favour rare features.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance))).cast("long")
    scored = importance_weights(docs, gains, longest_run).withColumn("score", F.col("weight") + noise)
    scored = scratch.write(scored, "scored")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    keyed = able.withColumn("_falling", -F.col("score")).withColumn("_id", F.coalesce("doc_id", F.lit(_LAST)))
    ranked = with_ranks(scratch, keyed, ["_falling", "_id"]).withColumn("rank", F.expr(f"IF(rank <= {drawn}, rank, NULL)"))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(rest.select(*columns))
