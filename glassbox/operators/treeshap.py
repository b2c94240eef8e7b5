"""Shapley values of tree ensembles and of any vectorised predictor.

A tree's prediction is a sum over leaves; each leaf is a box of feature
intervals with a value. Shapley values add up over leaves, so each
explained row needs only its relation to each leaf's box:

* interventional, against background row b: let A be the path features
  only x satisfies (a of them) and B those only b satisfies (c). If some
  path feature is satisfied by neither, the leaf adds nothing; otherwise
  each j in A gets val (a-1)! c! / (a+c)! and each j in B gets
  -val a! (c-1)! / (a+c)!, averaged over the background;
* path-dependent, with no background: absent features follow both
  branches weighted by training row counts (covers). With z_k the product
  of cover ratios for feature k on the path and o_k whether x satisfies
  it, j gets val (o_j - z_j) sum_s c_s s! (d-1-s)! / d!, where c_s is the
  coefficient of t^s in prod_{k != j} (z_k + o_k t).

A row matters to a leaf only through which of its bounds it satisfies, and a
leaf of depth d has at most 2^d such patterns. Values are computed per pattern
and looked up per row, and a background is a count of patterns per leaf, so
neither the explained rows nor the background add to the cost of a value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose leaves are listed at a time.
_PREDICT_ROWS = 1_000


@dataclass
class Leaf:
    """A leaf box: per path feature (lower, upper] bounds, the value and the
    cover ratio product per feature."""

    features: np.ndarray  # path feature indices, distinct
    lower: np.ndarray
    upper: np.ndarray
    cover_ratio: np.ndarray
    value: float


def leaves_from_nodes(nodes: list[dict], weight: float = 1.0) -> list[Leaf]:
    """Leaves of one tree from its node rows (id, leftChild, rightChild,
    featureIndex, threshold, rawCount, prediction); x <= threshold goes
    left, as in MLlib."""
    by_id = {n["id"]: n for n in nodes}
    root = min(by_id)
    out: list[Leaf] = []

    def walk(node_id: int, bounds: dict, ratios: dict):
        n = by_id[node_id]
        if n["leftChild"] < 0:
            feats = np.array(sorted(bounds), dtype=int)
            out.append(
                Leaf(
                    feats,
                    np.array([bounds[f][0] for f in feats], dtype=float),
                    np.array([bounds[f][1] for f in feats], dtype=float),
                    np.array([ratios[f] for f in feats], dtype=float),
                    float(n["prediction"]) * weight,
                )
            )
            return
        f, t = int(n["featureIndex"]), float(n["threshold"])
        parent = max(float(n["rawCount"]), 1e-300)
        for child, side in ((n["leftChild"], "left"), (n["rightChild"], "right")):
            lo, hi = bounds.get(f, (-np.inf, np.inf))
            nb = dict(bounds)
            nb[f] = (lo, min(hi, t)) if side == "left" else (max(lo, t), hi)
            nr = dict(ratios)
            nr[f] = ratios.get(f, 1.0) * float(by_id[child]["rawCount"]) / parent
            walk(child, nb, nr)

    walk(root, {}, {})
    return out


def _satisfies(x: np.ndarray, leaf: Leaf) -> np.ndarray:
    v = x[:, leaf.features]
    return (v > leaf.lower) & (v <= leaf.upper)


def _patterns(x: np.ndarray, leaf: Leaf) -> np.ndarray:
    """Which of the leaf's bounds each row satisfies, as the bits of a number."""
    return _satisfies(x, leaf) @ (1 << np.arange(leaf.features.size, dtype=np.int64))


def _bits(patterns: np.ndarray, leaf: Leaf) -> np.ndarray:
    return (patterns[:, None] >> np.arange(leaf.features.size)) & 1 == 1


def background_patterns(background: np.ndarray, weights: np.ndarray, leaves: list[Leaf]) -> list[tuple]:
    """Per leaf, the patterns of the background rows and their weights."""
    out = []
    for leaf in leaves:
        patterns, where = np.unique(_patterns(background, leaf), return_inverse=True)
        out.append((patterns, np.bincount(where, weights)))
    return out


def count_background_patterns(df: DataFrame, feature_cols: list[str], leaves: list[Leaf]) -> list[tuple]:
    """``background_patterns`` of all rows of ``df``, each with weight one.

    Tasks count patterns per leaf, so a background of any length becomes a
    table no larger than the model times the patterns of one leaf.
    """

    def count(batches):
        import pandas as pd

        totals: dict = {}
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            for i, (patterns, n) in enumerate(background_patterns(x, np.ones(len(x)), leaves)):
                for pattern, size in zip(patterns.tolist(), n.tolist()):
                    totals[i, pattern] = totals.get((i, pattern), 0) + int(size)
        yield pd.DataFrame([(i, p, n) for (i, p), n in totals.items()], columns=["leaf", "pattern", "n"]).astype("int64")

    rows = df.select(*[F.col(f"`{c}`").cast("double") for c in feature_cols])
    counted = rows.mapInPandas(count, "leaf bigint, pattern bigint, n bigint").groupBy("leaf", "pattern").agg(F.sum("n").alias("n"))
    found: list[tuple[list, list]] = [([], []) for _ in leaves]
    for leaf, pattern, n in counted.collect():
        found[leaf][0].append(pattern)
        found[leaf][1].append(n)
    return [(np.array(patterns, np.int64), np.array(n, float)) for patterns, n in found]


def interventional_tree_shap(x: np.ndarray, background: list[tuple], leaves: list[Leaf]):
    """(phi [n, p], base value) against background patterns. Rows that satisfy the
    same bounds of a leaf get the same values from it, computed once."""
    phi, base = np.zeros(x.shape), 0.0
    depth = max((leaf.features.size for leaf in leaves), default=0)
    fact = [math.factorial(i) for i in range(2 * depth + 2)]
    # Shapley weight of a feature only x satisfies (table_a) or only the
    # background row satisfies (table_b), indexed by the counts (a, c).
    table_a = np.zeros((depth + 1, depth + 1))
    table_b = np.zeros((depth + 1, depth + 1))
    for aa in range(depth + 1):
        for cc in range(depth + 1):
            if aa > 0:
                table_a[aa, cc] = fact[aa - 1] * fact[cc] / fact[aa + cc]
            if cc > 0:
                table_b[aa, cc] = fact[aa] * fact[cc - 1] / fact[aa + cc]
    for leaf, (others, weights) in zip(leaves, background):
        w = weights / weights.sum()
        sb = _bits(others, leaf)
        base += leaf.value * float(w[sb.all(axis=1)].sum())
        patterns, where = np.unique(_patterns(x, leaf), return_inverse=True)
        sx = _bits(patterns, leaf)
        only_x = sx[:, None, :] & ~sb[None, :, :]
        only_b = ~sx[:, None, :] & sb[None, :, :]
        live = (sx[:, None, :] | sb[None, :, :]).all(axis=2) * w
        a, c = only_x.sum(axis=2), only_b.sum(axis=2)
        parts = only_x * (table_a[a, c] * live)[:, :, None] - only_b * (table_b[a, c] * live)[:, :, None]
        phi[:, leaf.features] += leaf.value * parts.sum(axis=1)[where]
    return phi, base


def path_dependent_tree_shap(x: np.ndarray, leaves: list[Leaf]):
    """(phi [n, p], base value) following covers for absent features."""
    phi, base = np.zeros(x.shape), 0.0
    for leaf in leaves:
        d, z = leaf.features.size, leaf.cover_ratio
        base += leaf.value * float(np.prod(z))
        if d == 0:
            continue
        patterns, where = np.unique(_patterns(x, leaf), return_inverse=True)
        o = _bits(patterns, leaf).astype(float)
        sizes = np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)])
        parts = np.zeros(o.shape)
        for j in range(d):
            poly = np.zeros((len(o), d))
            poly[:, 0] = 1.0
            for k in range(d):
                if k != j:
                    longer = poly * z[k]
                    longer[:, 1:] += poly[:, :-1] * o[:, k : k + 1]
                    poly = longer
            parts[:, j] = (o[:, j] - z[j]) * (poly @ sizes)
        phi[:, leaf.features] += leaf.value * parts[where]
    return phi, base


def predict_leaves(x: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """Ensemble predictions: the sum of the leaves each row falls in.

    The leaves' bounds cut each feature into regions. Every region has one bit per leaf
    that says whether the leaf allows it, so a row's leaves are found by combining a few
    bit rows instead of looking at the leaves one by one.
    """
    total = np.zeros(len(x))
    if not leaves:
        return total
    values = np.array([leaf.value for leaf in leaves])
    at = np.repeat(np.arange(len(leaves)), [leaf.features.size for leaf in leaves])
    features, lower, upper = (np.concatenate([getattr(leaf, name) for leaf in leaves]) for name in ("features", "lower", "upper"))
    regions = []
    for j in np.unique(features):
        bounds = features == j
        cuts = np.unique(np.concatenate([lower[bounds], upper[bounds], [-np.inf, np.inf]]))
        number = np.arange(len(cuts) + 1)[:, None]  # region i lies above cut i - 1, up to cut i; NaN is in the last one
        allowed = np.ones((len(number), len(leaves)), bool)
        low, high = np.searchsorted(cuts, lower[bounds]), np.searchsorted(cuts, upper[bounds])
        allowed[:, at[bounds]] = (number > low) & (number <= high)
        regions.append((np.searchsorted(cuts, x[:, j]), np.packbits(allowed, axis=1)))
    for start in range(0, len(x), _PREDICT_ROWS):
        part = slice(start, start + _PREDICT_ROWS)
        inside = np.full((len(total[part]), -(-len(leaves) // 8)), 255, np.uint8)
        for region, allowed in regions:
            inside &= allowed[region[part]]
        row, leaf = np.nonzero(np.unpackbits(inside, axis=1, count=len(leaves)))
        total[part] = np.bincount(row, values[leaf], len(total[part]))
    return total


def exact_shapley(x: np.ndarray, background: np.ndarray, weights: np.ndarray, groups: list[list[int]], predict):
    """Exact Shapley values of ``predict`` over feature groups (all 2^g
    coalitions): v(S) = weighted mean over background rows b of predict
    with the groups in S taken from x and the rest from b."""
    n = x.shape[0]
    g = len(groups)
    w = weights / weights.sum()
    masks = np.array([[(s >> j) & 1 for j in range(g)] for s in range(2**g)], dtype=bool)
    cols = np.zeros((2**g, x.shape[1]), dtype=bool)
    for j, idx in enumerate(groups):
        cols[:, idx] = masks[:, [j]]
    size = masks.sum(axis=1)
    fact = [math.factorial(i) for i in range(g + 1)]
    plan = []
    for j in range(g):
        idx = np.where(~masks[:, j])[0]
        wt = np.array([fact[k] * fact[g - k - 1] / fact[g] for k in size[idx]])
        plan.append((idx, idx | (1 << j), wt))
    phi = np.zeros((n, g))
    base = None
    for i in range(n):
        mixed = np.where(cols[:, None, :], x[i][None, None, :], background[None, :, :])
        values = predict(mixed.reshape(-1, x.shape[1])).reshape(2**g, -1) @ w
        if base is None:
            base = float(values[0])
        for j, (without, with_j, wt) in enumerate(plan):
            phi[i, j] = float(np.dot(wt, values[with_j] - values[without]))
    return phi, (base if base is not None else 0.0)


def spread(df: DataFrame) -> DataFrame:
    """Deal slim rows evenly over all cores ahead of compute-heavy Python tasks."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def explain_rows(
    df: DataFrame,
    key: str,
    feature_cols: list[str],
    output_names: list[str],
    explain,
) -> DataFrame:
    """Run ``explain(X) -> (phi, base, prediction)`` over row batches and
    return the long table (key, feature, value, shap, base_value, prediction)."""
    projected = spread(df.select(F.col(f"`{key}`"), *[F.col(f"`{c}`").cast("double") for c in feature_cols]))
    key_type = projected.schema[key].dataType.simpleString()
    grouped_values = len(output_names) == len(feature_cols)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi, base, pred = explain(x)
            width = len(output_names)
            yield pd.DataFrame(
                {
                    key: pdf[key].repeat(width).to_numpy(),
                    "feature": np.tile(np.array(output_names, dtype=object), len(pdf)),
                    "value": x.ravel() if grouped_values else np.full(len(pdf) * width, None),
                    "shap": phi.ravel(),
                    "base_value": float(base),
                    "prediction": np.repeat(pred, width),
                }
            )

    schema = f"`{key}` {key_type}, feature string, value double, shap double, base_value double, prediction double"
    return projected.mapInPandas(run, schema)
