"""Jobs without an exact SQL statement, checked against NumPy or their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.plans import census, wages
from glassbox.streaming import jobs, sinks


def _train_design(spark, data_dir):
    model, design, features, _ = wages.fit_wage_ridge(spark, data_dir)
    names = [f.name for f in features]
    pdf = design.toPandas()
    return model, names, pdf


def test_wage_ridge_equals_min_norm_least_squares(spark, tiny):
    model, names, pdf = _train_design(spark, tiny)
    train = pdf[pdf.split == "train"]
    x = train[names].to_numpy(float)
    y = train["log10_wage"].to_numpy(float)
    xc = x - x.mean(0)
    w = np.linalg.pinv(xc) @ (y - y.mean())
    np.testing.assert_allclose(model.coef, w, rtol=1e-6, atol=1e-9)


def test_wage_ridge_scores_match_numpy(spark, tiny):
    model, names, pdf = _train_design(spark, tiny)
    b0, w = model.raw_weights()
    got = {r.split: r for r in wages.wage_ridge_scores(spark, tiny).collect()}
    for split, part in pdf.groupby("split"):
        pred = 10 ** (b0 + part[names].to_numpy(float) @ w)
        y = part.WAGE.to_numpy(float)
        err = np.abs(y - pred)
        r = got[split]
        assert r.n == len(y)
        assert r.median_absolute_error == pytest.approx(np.median(err), rel=1e-9)
        assert r.mean_absolute_error == pytest.approx(err.mean(), rel=1e-9)
        assert r.mean_absolute_percentage_error == pytest.approx((err / np.abs(y)).mean(), rel=1e-9)
        assert r.r2 == pytest.approx(1 - (err**2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_approximate_median_error_is_a_near_median_error(spark, small):
    model, design, _, _ = wages.fit_wage_ridge(spark, small)
    scored = wages.with_wage_prediction(design, model).withColumn("e", F.abs(F.col("WAGE") - F.col("prediction")))
    errors = {s: np.sort(p.e.to_numpy()) for s, p in scored.select("split", "e").toPandas().groupby("split")}
    for r in wages.wage_median_error_approx(spark, small).collect():
        e = errors[r.split]
        assert r.n == len(e)
        assert np.isclose(e, r.median_absolute_error, rtol=0, atol=1e-12).any()
        rank = np.searchsorted(e, r.median_absolute_error)
        assert abs(rank - len(e) / 2) <= 0.001 * len(e) + 1


def test_exact_shapley_of_the_ridge_is_the_linear_closed_form(spark, tiny):
    from glassbox.functions.keyed import keyed_hash

    model, design, features, _ = wages.fit_wage_ridge(spark, tiny)
    names = [f.name for f in features]
    bg = (
        design.where(F.col("split") == "train")
        .withColumn("_h", keyed_hash("respondent_id", 42, "background"))
        .orderBy("_h", "respondent_id")
        .limit(100)
        .toPandas()[names]
        .to_numpy(float)
    )
    _, w = model.raw_weights()
    test = design.where(F.col("split") == "test").toPandas().set_index("respondent_id")
    got = wages.wage_exact_shap_sampled_background(spark, tiny).toPandas()
    for col in wages.EXPLAINED_COLUMNS:
        idx = [j for j, f in enumerate(features) if f.source_column == col]
        expected = (test[[names[j] for j in idx]].to_numpy(float) - bg[:, idx].mean(0)) @ w[idx]
        part = got[got.column == col].set_index("respondent_id").loc[test.index]
        np.testing.assert_allclose(part.shap.to_numpy(), expected, atol=1e-9)


def test_census_hours_quartiles_are_within_rank_bounds(spark, small):
    from glassbox.sources.loaders import census_latest
    from glassbox.sources.tables import nan_to_null

    latest = census_latest(spark, small, ["person_id", "enumeration_area", "hours_per_week"])
    pdf = latest.select("enumeration_area", nan_to_null("hours_per_week").alias("h")).toPandas().dropna()
    groups = {a: np.sort(g.h.to_numpy()) for a, g in pdf.groupby("enumeration_area")}
    for r in census.census_hours_box_stats_approx(spark, small).collect():
        v = groups[r.enumeration_area]
        assert r.n == len(v)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in v
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert lo - 0.01 * len(v) - 1 <= p * len(v) <= hi + 0.01 * len(v) + 1


def test_background_sample_is_a_fixed_set_of_train_rows(spark, tiny):
    a = census.census_background_sample(spark, tiny).toPandas()
    b = census.census_background_sample(spark, tiny).toPandas()
    _, rows = census.fit_census_logit(spark, tiny)
    train_ids = set(rows.where(F.col("split") == "train").toPandas().person_id)
    assert len(a) == min(100, len(train_ids)) and a.person_id.is_unique
    assert set(a.person_id) <= train_ids and set(a.person_id) == set(b.person_id)


def test_stream_scoring_equals_batch_predictions(spark, tiny):
    streamed = jobs.wage_stream_scoring(spark, tiny).toPandas().set_index("respondent_id")
    batch = wages.wage_prediction_error(spark, tiny).toPandas().set_index("respondent_id")
    common = batch.index.intersection(streamed.index)
    assert len(common) == len(batch)
    np.testing.assert_allclose(streamed.loc[common, "predicted_wage"], batch.loc[common, "prediction"], rtol=1e-12)
    assert streamed.index.is_unique


def test_collinear_coefficients_move_against_each_other(spark, small):
    rows = wages.wage_coefficient_covariation(spark, small).toPandas()
    assert len(rows) == 25 and rows["corr"].nunique() == 1
    assert rows["corr"].iloc[0] < 0
    summary = {r.score: r for r in wages.wage_cv_summary(spark, small).collect()}
    assert summary["train_r2"].n_fits == summary["test_r2"].n_fits == 25


def test_stream_scoring_quarantines_unseen_levels(spark, tiny):
    import os
    import tempfile

    from glassbox.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="wage-stream-")
    raw = read_table(spark, tiny, "wage_survey")
    # A made-up interview with an occupation no training row has.
    odd_row = raw.limit(1).withColumn("respondent_id", F.lit(-1).cast("long")).withColumn("OCCUPATION", F.lit("astronaut"))
    raw.unionByName(odd_row).coalesce(1).write.parquet(os.path.join(folder, "wage_survey.parquet"))
    model, _, _, _ = wages.fit_wage_ridge(spark, tiny)
    levels, _ = wages.wage_encoding(spark, tiny)
    target, quarantine = os.path.join(folder, "scored"), os.path.join(folder, "quarantine")
    jobs.wage_scoring_stream(spark, folder, os.path.join(folder, "ckpt"), target, quarantine, model, levels).awaitTermination()
    scored = jobs.read_batches(spark, target, jobs.SCORED_SCHEMA).toPandas()
    held = spark.read.parquet(*sinks.committed_batches(spark, quarantine)).toPandas()
    assert -1 not in set(scored.respondent_id)
    assert list(held.respondent_id) == [-1]
    assert scored.respondent_id.is_unique
