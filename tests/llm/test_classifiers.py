"""Accuracy of the classifiers on held-out documents, and their odd cases.

All texts and words are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from quotecast.llm import toxicity

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sal", "vo", "ne"]


def sentence(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]


def test_copies_of_a_text_count_as_one_context():
    # Words 1 and 2 have the names 10 and 20; the second text repeats the first.
    parts = np.array([[-1, -1], [10, -1], [20, 10], [-1, -1]])
    texts = [np.array([1, 3, 2]), np.array([1, 3, 2]), np.array([3, 0, 1, 1]), np.array([], int)]
    assert toxicity.contexts(texts, parts, np.array([10, 20])).tolist() == [4, 1]


def test_marginals_equal_enumeration():
    """Forward and backward passes against all taggings of a short text."""
    draw = np.random.default_rng(0)
    odds, moves, start = draw.uniform(0.1, 3, 6), draw.uniform(0.3, 2, (2, 2)), 0.7
    total, toxic = 0.0, np.zeros(6)
    for number in range(64):
        tags = [number >> k & 1 for k in range(6)]
        weight = (start if tags[0] else 1) * np.prod([o for o, t in zip(odds, tags) if t])
        weight *= np.prod([moves[a, b] for a, b in zip(tags, tags[1:])])
        total, toxic = total + weight, toxic + weight * np.array(tags)
    chain = toxicity.Chain(np.zeros(1), moves, start)
    padded = np.ones((6, 2))
    padded[:, 0], padded[:3, 1] = odds, odds[:3]
    found = toxicity.toxic_odds(padded, np.array([6, 3]), chain)[:, 0]
    assert found / (1 + found) == pytest.approx(toxic / total)
    pairs = toxicity.expected_pairs(padded[:, :1], (found / (1 + found))[:, None], chain)
    assert pairs.sum(axis=(0, 1)) == pytest.approx(1)
    assert pairs[:, 1].sum(axis=0)[:, 0] == pytest.approx((toxic / total)[1:])
