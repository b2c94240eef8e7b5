"""Logistic fits, quantiles and splits against NumPy and stated laws."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.functions import quantiles as Q
from glassbox.operators.logistic import fit_logistic
from glassbox.operators.splits import holdout_split, stratified_quotas
from glassbox.plans import census, wages


def test_logistic_newton_reaches_the_penalised_optimum(spark, tiny):
    model, rows = census.fit_census_logit(spark, tiny)
    train = rows.where(F.col("split") == "train").select(*census.FEATURES, "label").toPandas()
    x = train[census.FEATURES].to_numpy(float)
    y = train["label"].to_numpy(float)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    zt = np.column_stack([np.ones(len(z)), z])
    theta = np.concatenate([[model.intercept], model.coef])
    p = 1 / (1 + np.exp(-(zt @ theta)))
    grad = zt.T @ (p - y) + np.concatenate([[0.0], theta[1:]])
    assert np.max(np.abs(grad)) < 1e-6


def test_grouped_logistic_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in (0, 1):
        x = rng.normal(size=(400, 2))
        y = (x @ [1.5, -1.0] + rng.logistic(size=400) > 0).astype(int)
        rows += [(g, float(a), float(b), int(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, a double, b double, label int")
    scal = {(0,): (np.zeros(2), np.ones(2)), (1,): (np.zeros(2), np.ones(2))}
    both = fit_logistic(df, ["a", "b"], "label", scal, group_cols=["g"])
    one = fit_logistic(df.where("g = 1"), ["a", "b"], "label", {(): (np.zeros(2), np.ones(2))})[()]
    np.testing.assert_allclose(both[(1,)].coef, one.coef, rtol=1e-9)


def test_multinomial_fit_is_stationary_and_centred(spark, tiny):
    from glassbox.plans import flowers

    model, rows = flowers.fit_flower_model(spark, tiny)
    train = rows.where(F.col("split") == "train").toPandas()
    x = train[["sepal_width_cm", "petal_width_cm"]].to_numpy(float)
    y = train["target"].to_numpy()
    s = model.intercept[None, :] + x @ model.coef.T
    p = np.exp(s - s.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    onehot = (y[:, None] == np.array(model.classes)[None, :]).astype(float)
    g_w = (p - onehot).T @ x + model.coef
    g_b = (p - onehot).sum(0)
    assert np.max(np.abs(g_w)) < 1e-5 and np.max(np.abs(g_b)) < 1e-5
    assert abs(model.intercept.sum()) < 1e-9 and np.all(np.abs(model.coef.sum(0)) < 1e-9)


@pytest.mark.parametrize("accuracy", [100_000, 50, 4])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(size=3000) * 3, 1)
    groups = rng.integers(0, 4, size=3000)
    groups[:2000] = 0  # one hot group
    rows = [(int(g), float(v)) for g, v in zip(groups, vals)] + [(9, None), (7, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r["g"], r["p"]): r["q"] for r in Q.exact_quantiles(df, "v", ["g"], [0.05, 0.25, 0.5, 0.95], accuracy=accuracy).collect()}
    for g in (0, 1, 2, 3, 7):
        data = vals[groups == g] if g != 7 else np.array([1.0])
        for p in (0.05, 0.25, 0.5, 0.95):
            assert got[(g, p)] == pytest.approx(np.quantile(data, p), rel=1e-12, abs=1e-12)
    assert not any(k[0] == 9 for k in got)


def test_quantiles_of_mostly_tied_values_and_of_a_null_group(spark):
    tied = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit("a")).alias("g"),
        F.when(F.col("id") % 20 < 18, 0.0).otherwise(F.col("id") - 10_000.0).alias("v"),
    )
    got = {(r["g"], r["p"]): (r["n"], r["q"]) for r in Q.exact_quantiles(tied, "v", ["g"], [0.01, 0.5, 0.97]).collect()}
    rows = tied.toPandas()
    for g, part in (("a", rows[rows.g == "a"].v), (None, rows[rows.g.isna()].v)):
        for p in (0.01, 0.5, 0.97):
            assert got[(g, p)] == (10_000, pytest.approx(np.quantile(part, p)))


def test_stratified_quotas_largest_remainder():
    q = stratified_quotas({0: 7, 1: 3, 2: 5}, 4)
    assert sum(q.values()) == 4
    for c, nc in {0: 7, 1: 3, 2: 5}.items():
        assert abs(q[c] - 4 * nc / 15) < 1


def test_holdout_split_ignores_partitioning(spark, tiny):
    rows = wages.wage_rows(spark, tiny)
    a = {r[0]: r[1] for r in holdout_split(rows, "respondent_id").select("respondent_id", "split").collect()}
    b = {r[0]: r[1] for r in holdout_split(rows.repartition(13), "respondent_id").select("respondent_id", "split").collect()}
    assert a == b


def test_kfold_sizes_differ_by_at_most_one(spark, tiny):
    df = wages.wage_repeated_kfold(spark, tiny).toPandas()
    for _, rep in df.groupby("repeat"):
        sizes = rep.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
    assert df.groupby("respondent_id").size().eq(5).all()


def test_fold_logits_equal_standalone_fits(spark, tiny):
    from glassbox.operators.splits import repeated_stratified_kfold
    from glassbox.sources.loaders import census_model_rows

    rows = census_model_rows(spark, tiny).select("person_id", *census.FEATURES, "label")
    folds = repeated_stratified_kfold(rows, "person_id", "label", 5, 2, seed=0, purpose="stratkfold").cache()
    train = folds.where("repeat = 1 AND fold != 3")
    stats = train.agg(*[F.avg(f).alias(f"m_{f}") for f in census.FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in census.FEATURES]).first()
    center = np.array([stats[f"m_{f}"] for f in census.FEATURES])
    scale = np.array([stats[f"s_{f}"] for f in census.FEATURES])
    models = census.fit_fold_logits(folds, {(1, 3): (center, scale), (0, 0): (center, scale)})
    alone = fit_logistic(train, census.FEATURES, "label", {(): (center, scale)})[()]
    np.testing.assert_allclose(models[(1, 3)].coef, alone.coef, rtol=1e-8, atol=1e-10)
    assert models[(1, 3)].intercept == pytest.approx(alone.intercept, rel=1e-8)
