"""Text quality from graded ratings, by ordinal regression on hashed text features.

A cumulative-link model has one weight per feature, shared by all grades, and an
ordered threshold between each grade and the next.  A document's position against
the thresholds gives the probability of each grade, and so its expected grade and
the probability that it reaches a wanted one.

The features are the forms of words: capitals, small letters, digits and signs,
each run as one character, hashed to a fixed number of weights, and how often a
word repeats the one before.  Form carries over to words and languages that no
rating covers.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.pretokens import texts_by_size
from quotecast.llm.ratings import labelled_texts
from quotecast.session import ship_code_by_value

BUCKETS = 1 << 15  # hashed word forms; one more weight is for repeated words


def word_form(word: str) -> str:
    """The form of a word: ``Hello,`` is ``Aa,`` and ``A-1234`` is ``A-0``."""
    signs = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "".join(sign for sign, _ in groupby(signs))


class FormCodes(dict):
    """Hashed forms by word, for at most ``most`` words at a time."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self._most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self._most:
            self.clear()
        code = self[word] = zlib.crc32(word_form(word).encode("utf-8", "replace")) % BUCKETS
        return code


def text_features(text: str, codes: FormCodes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features: square roots of their shares of its words."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    forms, counts = np.unique(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), return_counts=True)
    repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    return np.append(forms, BUCKETS), np.sqrt(np.append(counts, repeats) / len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class OrdinalModel(NamedTuple):
    """Grades in ascending order, shared weights, and the thresholds between the grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, position: np.ndarray) -> np.ndarray:
        """Probability of each grade or a higher one, a column per grade."""
        above = _sigmoid(position[:, None] - self.thresholds[None, :])
        return np.concatenate([np.ones((len(position), 1)), above], axis=1)


def fit_ordinal(
    features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, importance: np.ndarray, steps: int = 300
) -> OrdinalModel:
    """Fit the model by gradient steps on the weighted likelihood, with a small penalty on large weights."""
    names, rank = np.unique(grades, return_inverse=True)
    rows = np.repeat(np.arange(len(features)), [len(index) for index, _ in features])
    columns = np.concatenate([index for index, _ in features])
    values = np.concatenate([value for _, value in features])
    importance = importance / importance.sum()
    weights, inner = np.zeros(BUCKETS + 1), len(names) - 1
    # The first threshold and the logarithms of the gaps behind it, which keep the order.
    shape = np.zeros(inner)
    past, past_shape = np.full(BUCKETS + 1, 1e-10), np.full(inner, 1e-10)
    for _ in range(steps if inner else 0):
        thresholds = np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))
        position = np.bincount(rows, values * weights[columns], len(features))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # P(grade) = upper - lower; both slopes are those of the sigmoid at its edges.
        upper, lower = _sigmoid(edges[rank + 1] - position), _sigmoid(edges[rank] - position)
        share = importance / np.maximum(upper - lower, 1e-12)
        rise, fall = share * upper * (1 - upper), share * lower * (1 - lower)
        slope = np.bincount(columns, values * (rise - fall)[rows], BUCKETS + 1) + 1e-6 * weights
        on_edges = np.bincount(rank + 1, -rise, inner + 2) + np.bincount(rank, fall, inner + 2)
        behind = np.cumsum(on_edges[1:-1][::-1])[::-1]  # a gap moves all thresholds behind it
        turn = behind * np.concatenate([[1.0], np.exp(shape[1:])])
        past += slope**2
        past_shape += turn**2
        weights -= 0.5 * slope / np.sqrt(past)
        shape -= 0.5 * turn / np.sqrt(past_shape)
    return OrdinalModel(names, weights, np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])])))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, grade: str = "quality", most_per_grade: int = 10_000, most_bytes: int = 1 << 18
) -> OrdinalModel | None:
    """Learn from at most ``most_per_grade`` rated documents of each grade; None without any.

    Workers reduce the texts to features, so no text reaches the Spark driver.
    """
    ship_code_by_value()
    sample = labelled_texts(docs, labels, F.col(grade), most_per_grade, most_bytes)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = FormCodes()
        for batch in batches:
            for rows, texts in texts_by_size(batch):
                found = [text_features(text, codes) for text in texts]
                index = pa.array([index for index, _ in found], pa.list_(pa.int64()))
                value = pa.array([value for _, value in found], pa.list_(pa.float64()))
                yield rows.drop_columns("text").append_column("index", index).append_column("value", value)

    kinds = "doc_id long, label int, weight double, index array<long>, value array<double>"
    rows = sample.mapInArrow(reduce_texts, kinds)
    rows = rows.toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    features = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(rows["index"], rows["value"])]
    return fit_ordinal(features, rows["label"].to_numpy(), rows["weight"].to_numpy())


def _judge(model: OrdinalModel, least_grade: int):
    """A column function from texts to their expected grade and tail probability."""

    @F.pandas_udf("expected_grade double, tail_probability double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = FormCodes()
        wanted = int(np.searchsorted(model.grades, least_grade))
        for batch in batches:
            texts = ((text or b"").decode("utf-8", "replace") for text in batch)
            features = (text_features(text, codes) for text in texts)
            position = np.array([value @ model.weights[index] for index, value in features])
            reach = model.reach(position)
            expected = model.grades[0] + reach[:, 1:] @ np.diff(model.grades)
            tail = reach[:, wanted] if wanted < len(model.grades) else np.zeros(len(batch))
            yield pd.DataFrame({"expected_grade": expected, "tail_probability": tail})

    return judge(F.col("text").cast("binary"))


def score_quality(
    docs: DataFrame, model: OrdinalModel | None, least_grade: int, least_probability: float = 0.5
) -> DataFrame:
    """Return (doc_id, expected_grade, tail_probability, keep), one row per document.

    ``tail_probability`` is that of ``least_grade`` or better; ``keep`` says whether
    it is ``least_probability`` or more.  Texts without words, null ones included,
    are judged like a text of unknown forms.  Without a model there is nothing to
    judge by: the scores are null and every document is kept.
    """
    if model is None:
        return docs.selectExpr(
            "doc_id",
            "CAST(NULL AS double) AS expected_grade",
            "CAST(NULL AS double) AS tail_probability",
            "true AS keep",
        )
    ship_code_by_value()
    judged = docs.select("doc_id", _judge(model, least_grade).alias("judged"))
    keep = F.col("judged.tail_probability") >= least_probability
    return judged.select("doc_id", "judged.expected_grade", "judged.tail_probability", keep.alias("keep"))


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel | None, least_grade: int, least_probability: float = 0.5
) -> DataFrame:
    """Return the documents that reach the grade with that probability, all columns unchanged."""
    if model is None:
        return docs
    ship_code_by_value()
    return docs.where(_judge(model, least_grade)["tail_probability"] >= least_probability)
