"""Vector operators against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from quotecast.llm import topk
from quotecast.llm.embedding_dedup import near_duplicate_vectors
from quotecast.llm.topk import cover_tree, highest_products, open_leaves, scaled_components, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, dim string, copies int"
ODD = [
    (9001, None, 1),
    (9002, [0.0] * 8, 1),
    (9003, [float("nan")] + [1.0] * 7, 1),
    (9004, [None] + [1.0] * 7, 1),
    (9005, [float("inf")] + [1.0] * 7, 1),
    (9006, [], 1),
    (None, [1.0] * 8, 1),
]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


def clustered(count: int, seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count // 12, 8))
    points = (centres[draw.integers(0, len(centres), count)] + draw.normal(scale=0.08, size=(count, 8))).astype(np.float32)
    points[count // 2 : count // 2 + 30] = points[0]  # a group of equal vectors
    labels = draw.integers(0, 3, count)
    return [(k, p.tolist(), int(labels[k]) if k % 17 else None) for k, p in enumerate(points)]


@pytest.mark.parametrize("block_rows", [20, 2048])
def test_links_and_groups_equal_brute_force(spark, block_rows):
    usable = clustered(360, 1)
    rows = usable + ODD
    got = near_duplicate_vectors(vectors(spark, rows), min_cosine=0.98, block_rows=block_rows).collect()
    assert len(got) == len(rows)
    points = np.array([v for _, v, _ in usable], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([-k - 1 if label is None else label for k, (_, _, label) in enumerate(usable)])
    near = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    low = np.arange(len(usable))
    for _ in usable:
        low = np.where(near, low[None, :], len(usable)).min(axis=1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}
    for k in range(len(usable)):
        assert found[k] == (near[k].sum() - 1, low[k], low[k] == k)
    for k in range(9001, 9007):
        assert found[k] == (0, k, True)
    assert found[None] == (0, None, False)


@pytest.mark.parametrize(("data_rows", "query_rows"), [(40, 10), (16384, 4096)])
def test_top_products_equal_brute_force(spark, data_rows, query_rows):
    usable = clustered(400, 2)
    table = scaled_components(vectors(spark, usable + ODD), 4)
    got = top_products(table, table.where("vec_id % 20 = 0"), k=7, data_rows=data_rows, query_rows=query_rows).collect()
    points = np.floor(4 * np.array([v for _, v, _ in usable], float)).astype(int)
    want = []
    for q in range(0, len(usable), 20):
        scores = points @ points[q]
        best = sorted((k for k in range(len(usable)) if k != q), key=lambda k: (-scores[k], k))[:7]
        want += [(q, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_few_candidates_and_empty_tables(spark):
    some = scaled_components(vectors(spark, [(0, [1.0, 2.0], 1), (1, [2.0, 0.5], 1), (2, [1.0, 1.0], None)]), 64)
    got = sorted(map(tuple, top_products(some, some.where("vec_id = 0"), k=20).collect()))
    assert got == [(0, 1, 1, 12288), (0, 2, 2, 12288)]
    none = some.where("vec_id < 0")
    assert top_products(none, none).count() == top_products(some, none).count() == 0
    assert near_duplicate_vectors(vectors(spark, [])).count() == 0
    assert near_duplicate_vectors(vectors(spark, ODD)).count() == len(ODD)


def test_distant_leaves_are_never_compared(monkeypatch):
    draw = np.random.default_rng(6)
    points = np.round(draw.normal(size=(12, 8)) * 900)[draw.integers(0, 12, 20_000)] + np.round(draw.normal(size=(20_000, 8)) * 9)
    ids, compared = np.arange(len(points)), []

    def count(queries, data, worst):
        for pair in open_leaves(queries, data, worst):
            compared.append(len(pair[0].rows) * len(pair[1].rows))
            yield pair

    monkeypatch.setattr(topk, "open_leaves", count)
    at, _, _ = highest_products(points[::20], ids[::20], np.full(1000, -np.inf), points, ids, 20)
    assert len(at) == 20_000
    assert sum(compared) < 0.4 * 1000 * 20_000


def test_cover_tree_covers_and_prunes_nothing_needed():
    draw = np.random.default_rng(4)
    points = np.round(draw.normal(size=(6, 5)) * 900)[draw.integers(0, 6, 3000)] + np.round(draw.normal(size=(3000, 5)) * 9)

    def check(node):
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-6
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        return sum(map(check, node.children)) + 1

    assert check(cover_tree(points)) > 5
    ids = np.arange(len(points))
    at, to, score = highest_products(points[:50], ids[:50], np.full(50, -np.inf), points, ids, 3)
    for q in range(50):
        scores = points @ points[q]
        best = sorted((k for k in ids if k != q), key=lambda k: (-scores[k], k))[:3]
        assert sorted(to[at == q]) == sorted(best)
        assert sorted(score[at == q]) == sorted(scores[best])
