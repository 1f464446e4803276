"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: Column, most_per_label: int, most_bytes: int
) -> DataFrame:
    """Return (doc_id, text, label, weight) for at most ``most_per_label`` documents of each label.

    ``labels`` has doc_id and what ``label`` is computed from; null labels are left
    out.  The choice depends on doc_id alone, so reruns agree.  ``weight`` restores
    the labels' true shares.  Texts over ``most_bytes`` are not learned from, which
    bounds the sample's size.  ``text`` is binary.
    """
    rated = labels.select(F.col("doc_id").alias("rated_id"), label.cast("int").alias("label")).where(
        "label IS NOT NULL AND rated_id IS NOT NULL"
    )
    counts = {row["label"]: row["count"] for row in rated.groupBy("label").count().collect()}  # one row per label
    chosen = [
        rated.where(F.col("label") == value)
        .orderBy(F.xxhash64("rated_id"), "rated_id")
        .limit(most_per_label)
        .withColumn("weight", F.lit(max(1.0, count / most_per_label)))
        for value, count in sorted(counts.items())
    ]
    if not chosen:
        return docs.sparkSession.createDataFrame([], "doc_id long, text binary, label int, weight double")
    sample = F.broadcast(reduce(DataFrame.union, chosen))  # bounded by the limits
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
    joined = texts.join(sample, F.col("doc_id") == F.col("rated_id"))
    return joined.select("doc_id", "text", "label", "weight")
