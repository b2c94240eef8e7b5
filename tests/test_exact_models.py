"""Exact trees and Shapley values of products against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.operators.exact_tree import exact_regression_tree
from glassbox.plans import wages


def grown(x, y, depth, node=1):
    """The same tree by trying every threshold in turn."""
    best = None
    if depth and y.min() < y.max():
        for j in range(x.shape[1]):
            values = np.unique(x[:, j])
            for cut in (values[1:] + values[:-1]) / 2:
                left = x[:, j] <= cut
                error = y[left].var() * left.sum() + y[~left].var() * (~left).sum()
                if best is None or error < best[0] * (1 - 1e-9) - 1e-9:
                    best = (error, j, cut)
    here = {node: (None if best is None else best[1], None if best is None else best[2], len(y), y.mean(), y.var())}
    if best is None:
        return here
    left = x[:, best[1]] <= best[2]
    return here | grown(x[left], y[left], depth - 1, 2 * node) | grown(x[~left], y[~left], depth - 1, 2 * node + 1)


@pytest.mark.parametrize("ranges", [3, 256])
def test_tree_equals_brute_force(spark, ranges):
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.integers(0, 3, 300), rng.integers(0, 12, 300), np.ones(300)]).astype(float)
    x = np.column_stack([x, x[:, 1]])  # a repeated column: ties go to the earlier one
    y = np.round(x[:, 0] * 2 + (x[:, 1] > 7) * 5 + rng.normal(size=300), 2)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, d double, y double")
    wanted = grown(x, y, 3)
    got = exact_regression_tree(df, list("abcd"), "y", 3, ranges).collect()
    assert {r["node"] for r in got} == set(wanted)
    for r in got:
        feature, cut, n, mean, var = wanted[r["node"]]
        assert (r["split_feature"], r["threshold"], r["n_rows"]) == (None if feature is None else "abcd"[feature], cut, n)
        assert (r["value"], r["impurity"]) == (pytest.approx(mean), pytest.approx(var, abs=1e-9))


def test_tree_of_equal_labels_is_one_leaf_and_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0)], "a double, y double")
    assert [tuple(r) for r in exact_regression_tree(df, ["a"], "y", 3).collect()] == [(1, None, None, 2, 4.0, 0.0)]
    assert exact_regression_tree(df.where("a > 5"), ["a"], "y", 3).isEmpty()


def test_wage_explanations_in_dollars_add_up(spark, tiny):
    rows = wages.wage_dollar_exact_shap(spark, tiny)
    sums = rows.groupBy("respondent_id").agg(F.sum("shap").alias("s"), F.first("base_value").alias("b"), F.first("prediction").alias("p"), F.count("*").alias("n"))
    parts = sums.toPandas()
    assert (parts.n == 10).all() and len(parts)
    assert (abs(parts.b + parts.s - parts.p) <= 1e-9 * (1 + parts.p)).all()
    predicted = {r["respondent_id"]: r["predicted"] for r in wages.wage_prediction_error(spark, tiny).withColumnRenamed("prediction", "predicted").collect()}
    assert dict(zip(parts.respondent_id, parts.p)) == pytest.approx(predicted)


def test_wage_tree_counts_every_train_row(spark, tiny):
    nodes = {r["node"]: r for r in wages.wage_regression_tree(spark, tiny).collect()}
    assert nodes[1]["n_rows"] == wages.wage_holdout_split(spark, tiny).where("split = 'train'").count()
    for i, node in nodes.items():
        if node["split_feature"]:
            assert node["n_rows"] == nodes[2 * i]["n_rows"] + nodes[2 * i + 1]["n_rows"]
