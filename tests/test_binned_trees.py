"""Binned regression trees against plain NumPy fits on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from glassbox.operators.treeshap import Leaf, predict_leaves

FEATURES = ["a", "b", "odd name"]


def plain_tree(x, y, depth, min_rows):
    """Predict function of the tree that tries every cut of every feature."""
    best = None
    if depth:
        for j in range(x.shape[1]):
            for cut in np.unique(x[:, j])[:-1]:
                left = x[:, j] <= cut
                if min(left.sum(), (~left).sum()) >= min_rows:
                    error = sum(((y[side] - y[side].mean()) ** 2).sum() for side in (left, ~left))
                    if best is None or error < best[0] - 1e-9:
                        best = (error, j, cut)
    if best is None or best[0] > ((y - y.mean()) ** 2).sum() - 1e-9:
        return lambda z: np.full(len(z), y.mean())
    _, j, cut = best
    left = x[:, j] <= cut
    low, high = plain_tree(x[left], y[left], depth - 1, min_rows), plain_tree(x[~left], y[~left], depth - 1, min_rows)
    return lambda z: np.where(z[:, j] <= cut, low(z), high(z))


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 12, 240), rng.integers(-3, 4, 240), np.zeros(240)]).astype(float)
    return x, np.round(x[:, 0] * (x[:, 1] > 0) + rng.normal(size=240), 3)


def frame(spark, x, y, **columns):
    rows = [(i, *map(float, r), float(t), *(c[i].item() for c in columns.values())) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["k", *FEATURES, "y", *columns])


def test_many_leaves_predict_as_one_by_one():
    rng = np.random.default_rng(3)
    leaves = []
    for _ in range(50):
        features = np.sort(rng.choice(4, rng.integers(0, 4), replace=False))
        low, high = rng.integers(0, 5, len(features)).astype(float), rng.integers(4, 9, len(features)).astype(float)
        low[rng.random(len(low)) < 0.3], high[rng.random(len(high)) < 0.3] = -np.inf, np.inf
        leaves.append(Leaf(features, low, high, np.ones(len(features)), rng.normal()))
    x = rng.integers(0, 9, (2500, 4)).astype(float)
    x[0], x[1], x[2] = np.nan, np.inf, -np.inf
    want = [sum(leaf.value for leaf in leaves if all(lo < row[f] <= hi for f, lo, hi in zip(leaf.features, leaf.lower, leaf.upper))) for row in x]
    np.testing.assert_allclose(predict_leaves(x, leaves), want, atol=1e-12)
    assert predict_leaves(x, []).tolist() == [0.0] * 2500
