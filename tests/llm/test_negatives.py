"""Hard negatives against all pairs, and how many pairs the spanning tree leaves out."""

import numpy as np
import pytest

from reelgraph.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positives string"


def all_pairs(rows, every=20, k=5, m=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], "f4").astype("f8")).astype("i8")
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:k]:
            inside = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:m]
            yield from ((ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(inside, 1))


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: near neighbours, ties, and a label with one row only."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=8)).astype("f4").tolist(), int(rng.integers(3))) for i in range(600)]
    return [*rows, *((600 + i, rows[i][1], rows[i][2]) for i in range(100)), (700, rows[0][1], 9)]


def test_negatives_equal_all_pairs(spark, vectors, monkeypatch):
    nan, inf = float("nan"), float("inf")
    odd = [(800, None, 1), (820, [None] * 8, 1), (840, [nan] * 8, 1), (860, [inf] * 8, 1), (None, [1.0] * 8, 1), (880, [1.0] * 8, None), (900, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in vectors + odd], SCHEMA)
    want = sorted(all_pairs(vectors))
    assert sorted(map(tuple, negatives.hard_negatives(table, every=20).collect())) == want and len(want) > 1000
    # Small blocks, so that every label is spread over several tasks.
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 90)
    assert sorted(map(tuple, negatives.hard_negatives(table, every=20).collect())) == want
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_tree_bounds_leave_out_far_candidates():
    rng = np.random.default_rng(6)
    anchors = np.floor(1000 * (np.repeat(rng.normal(size=(4, 16)), 10, axis=0) + 0.02 * rng.normal(size=(40, 16))))
    candidates = np.floor(1000 * rng.normal(size=(3000, 16)))
    scores = anchors @ candidates.T
    least = np.sort(scores, axis=1)[:, -20]
    seen, rescored = 0, 0
    for i, near, found in negatives.overlapping(anchors, candidates, lambda i: (least[i], np.inf)):
        assert (found == scores[i, near]).all()
        seen += int((found >= least[i]).sum())
        rescored += len(near)
    assert seen == 40 * 20 and rescored < 0.3 * scores.size


def test_spanning_tree_is_minimal():
    anchors = np.random.default_rng(2).normal(size=(60, 3))
    edges = negatives.spanning_tree(anchors)
    assert sorted(child for child, _, _ in edges) == list(range(60))
    placed = set()
    for child, parent, _ in edges:
        assert parent in placed or parent == child and not placed
        placed.add(child)
    # Kruskal's algorithm for comparison.
    root, total = list(range(60)), 0.0
    find = lambda i: i if root[i] == i else find(root[i])
    for length, i, j in sorted((float(np.linalg.norm(anchors[i] - anchors[j])), i, j) for i in range(60) for j in range(i)):
        if find(i) != find(j):
            root[find(i)] = find(j)
            total += length
    assert sum(length for _, _, length in edges) == pytest.approx(total)
