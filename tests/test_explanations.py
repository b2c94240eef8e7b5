"""Shapley values against brute force, and the laws of their views."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from glassbox.operators.treeshap import (
    background_patterns,
    count_background_patterns,
    exact_shapley,
    interventional_tree_shap,
    leaves_from_nodes,
    path_dependent_tree_shap,
)
from glassbox.plans import bits, census


def _toy_tables(spark) -> str:
    """Made-up bit-pattern sets for the test: the classic 400/100/100/400
    set, the same with features swapped, and a set with a zero count."""
    rows = [
        (1, 0, 0, 0.0, 400), (1, 0, 1, 50.0, 100), (1, 1, 0, 50.0, 100), (1, 1, 1, 100.0, 400),
        (2, 0, 0, 0.0, 400), (2, 0, 1, 50.0, 100), (2, 1, 0, 50.0, 100), (2, 1, 1, 100.0, 400),
        (3, 0, 0, 5.0, 0), (3, 0, 1, 1.0, 3), (3, 1, 0, 2.0, 3), (3, 1, 1, 7.0, 1),
    ]
    folder = tempfile.mkdtemp(prefix="toy-bits-")
    spark.createDataFrame(rows, "pattern_set bigint, x0 int, x1 int, y double, n_rows int").coalesce(1).write.parquet(
        os.path.join(folder, "bit_patterns.parquet")
    )
    return folder


def test_correlated_bits_reproduce_known_values(spark):
    folder = _toy_tables(spark)
    got = {(r.pattern_set, r.method): r for r in bits.correlated_bits_shap_study(spark, folder).collect()}
    assert {k[0] for k in got} == {1, 2}
    exact, path = got[(1, "exact")], got[(1, "path_x0_root")]
    assert (exact.base_value, exact.phi_x0, exact.phi_x1) == pytest.approx((50, 25, 25))
    assert (path.phi_x0, path.phi_x1) == pytest.approx((32.5, 17.5))
    inter = {(r.x0, r.x1): r for r in bits.bit_tree_shap_interventional(spark, folder).where("pattern_set = 1").collect()}
    assert (inter[(1, 1)].phi_x0, inter[(1, 1)].phi_x1) == pytest.approx((25, 25))
    for r in inter.values():
        assert r.base_value + r.phi_x0 + r.phi_x1 == pytest.approx(r.prediction)


def _toy_tree():
    # x0 at the root, x1 below; covers from the 400/100/100/400 toy set.
    nodes = [
        dict(id=0, leftChild=1, rightChild=2, featureIndex=0, threshold=0.5, rawCount=1000, prediction=50.0),
        dict(id=1, leftChild=3, rightChild=4, featureIndex=1, threshold=0.5, rawCount=500, prediction=10.0),
        dict(id=2, leftChild=5, rightChild=6, featureIndex=1, threshold=0.5, rawCount=500, prediction=90.0),
        dict(id=3, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, rawCount=400, prediction=0.0),
        dict(id=4, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, rawCount=100, prediction=50.0),
        dict(id=5, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, rawCount=100, prediction=50.0),
        dict(id=6, leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, rawCount=400, prediction=100.0),
    ]
    return leaves_from_nodes(nodes)


def test_path_dependent_tree_shap_on_toy_tree():
    phi, base = path_dependent_tree_shap(np.array([[1.0, 1.0]]), _toy_tree())
    assert base == pytest.approx(50)
    np.testing.assert_allclose(phi[0], [32.5, 17.5])


def test_interventional_tree_shap_equals_exact_shapley():
    leaves = _toy_tree()
    rng = np.random.default_rng(2)
    bg = rng.integers(0, 2, size=(60, 2)).astype(float)
    x = rng.integers(0, 2, size=(8, 2)).astype(float)

    def predict(z):
        total = np.zeros(len(z))
        for leaf in leaves:
            v = z[:, leaf.features]
            total += leaf.value * ((v > leaf.lower) & (v <= leaf.upper)).all(axis=1)
        return total

    phi, base = interventional_tree_shap(x, background_patterns(bg, np.ones(len(bg)), leaves), leaves)
    ephi, ebase = exact_shapley(x, bg, np.ones(len(bg)), [[0], [1]], predict)
    np.testing.assert_allclose(phi, ephi, atol=1e-9)
    assert base == pytest.approx(ebase)
    np.testing.assert_allclose(phi.sum(1) + base, predict(x), atol=1e-9)


def test_background_patterns_counted_in_tasks_equal_those_in_memory(spark):
    leaves = _toy_tree()
    bg = np.random.default_rng(3).integers(0, 2, size=(50, 2)).astype(float)
    df = spark.createDataFrame([tuple(map(float, r)) for r in bg], "a double, b double").repartition(3)
    for (patterns, n), (other, m) in zip(
        count_background_patterns(df, ["a", "b"], leaves), background_patterns(bg, np.ones(50), leaves), strict=True
    ):
        order = np.argsort(patterns)
        np.testing.assert_array_equal(patterns[order], other)
        np.testing.assert_array_equal(n[order], m)


def test_census_explanation_views_keep_their_laws(spark, tiny):
    model, rows = census.fit_census_logit(spark, tiny)
    expl = census.census_explanations(model, rows)
    add = census.shap_additivity(expl, "person_id").toPandas()
    assert (add.gap.abs() <= 1e-9 * (1 + add.prediction.abs())).all()
    wf = census.shap_waterfall(expl, "person_id").toPandas()
    last = wf.sort_values("step").groupby("person_id").tail(1).set_index("person_id")
    np.testing.assert_allclose(last["end"], add.set_index("person_id").loc[last.index, "prediction"], atol=1e-9)
    force = census.shap_force(expl, "person_id").toPandas()
    np.testing.assert_allclose(force.hi - force.lo, force.shap.abs(), atol=1e-9)
    glob = census.shap_global(expl).toPandas().sort_values("rank")
    assert list(glob.mean_abs_shap) == sorted(glob.mean_abs_shap, reverse=True)


def test_flower_classes_share_out_their_probabilities(spark, tiny):
    from glassbox.plans.flowers import fit_flower_model, flower_class_shap

    got = flower_class_shap(spark, tiny).toPandas()
    model, rows = fit_flower_model(spark, tiny)
    x = {split: rows.where(f"split = '{split}'").toPandas() for split in ("train", "test")}
    widths = ["sepal_width_cm", "petal_width_cm"]
    train = x["train"][widths].to_numpy()
    assert len(got) == len(x["test"]) * len(model.classes)
    for row in x["test"].head(20).itertuples():
        own = np.array([getattr(row, w) for w in widths])
        value = lambda *mine: model.probabilities(np.where(np.isin([0, 1], mine), own, train)).mean(axis=0)
        sepal = (value(0) - value() + value(0, 1) - value(1)) / 2
        mine = got[got.specimen_id == row.specimen_id].sort_values("class")
        np.testing.assert_allclose(mine.phi_sepal, sepal, atol=1e-9)
        np.testing.assert_allclose(mine.base_value + mine.phi_sepal + mine.phi_petal, mine.probability, atol=1e-9)
        np.testing.assert_allclose(mine.probability, value(0, 1), atol=1e-9)


def test_looking_up_rows_reads_few_files(spark, tmp_path):
    from glassbox.sources.lookup import store_sorted, take_rows

    rows = spark.range(1000).selectExpr("id * 7 % 1000 as k", "id").repartition(4)
    repeated = rows.unionByName(rows.where("k = 30")).unionByName(spark.sql("select cast(null as bigint) k, 5L id"))
    path = str(tmp_path / "sorted")
    store_sorted(spark, path, "k", lambda: repeated, file_rows=50)
    found = take_rows(spark, path, "k", [30, 31, 999, 5000])
    assert sorted(r.k for r in found.collect()) == [30, 30, 31, 999]
    assert len(found.inputFiles()) <= 3 < 20 <= len(spark.read.parquet(f"{path}/rows/*").inputFiles())
    assert take_rows(spark, path, "k", [5000]).count() == take_rows(spark, path, "k", []).count() == 0
    empty = str(tmp_path / "empty")
    store_sorted(spark, empty, "k", lambda: rows.where("false"))
    assert take_rows(spark, empty, "k", [1]).count() == 0


def test_surest_predictions_are_explained(spark, tiny):
    got = census.census_extreme_explanations(spark, tiny).toPandas()
    every = census.census_linear_shap(spark, tiny).toPandas()
    persons = every.drop_duplicates("person_id")
    ends = [persons.sort_values(["prediction", "person_id"], ascending=[up, True]).head(10) for up in (True, False)]
    assert set(got.person_id) == {p for end in ends for p in end.person_id}
    wanted = every[every.person_id.isin(got.person_id)].sort_values(["person_id", "feature"])
    np.testing.assert_allclose(got.sort_values(["person_id", "feature"]).shap, wanted.shap)
