"""Importance resampling and exact ranks against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quotecast.llm import resampling
from quotecast.llm.sorting import with_ranks
from quotecast.llm.staging import Scratch


def plain_features(text: str | None, longest_run: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k : k + n]) for n in range(1, longest_run + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_resample(texts: list, target: list, percent: int, seed: int, longest_run: int) -> list[tuple]:
    features = [plain_features(text, longest_run) for _, text, _ in texts]
    corpus = Counter(b for _, found in features for b in found)
    wanted = Counter(b for _, text, _ in target for b in plain_features(text, longest_run)[1])
    total, total_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for (doc_id, _, _), (words, found) in zip(texts, features):
        gains = (math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_ranks_are_exact_with_many_equal_keys(spark, parts):
    keys = [(k * 7919 % 501 if k % 3 else 5, k % 11, k) for k in range(4000)]
    frame = spark.createDataFrame(keys, "a long, b long, row long").repartition(parts)
    ranked = with_ranks(Scratch(spark, "test"), frame, ["a", "b"])
    assert ranked.columns == ["a", "b", "row", "rank"]
    found = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, 4001))
    assert [(r["a"], r["b"]) for r in found] == sorted((a, b) for a, b, _ in keys)
    assert sorted(r["row"] for r in found) == list(range(4000))
