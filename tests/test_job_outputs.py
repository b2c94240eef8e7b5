"""Results of registered jobs, computed again with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from glassbox.functions.metrics import regression_scores
from glassbox.functions.quantiles import box_stats
from glassbox.plans import census, flowers, wages

NUMBERS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TEXTS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_census_rows_are_each_persons_latest_readable_version(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/census_income.parquet").toPandas()
    raw.columns = [c.replace("-", "_") for c in raw.columns]
    label_column = "class" if "class" in raw.columns else "label"
    latest = raw.drop_duplicates().sort_values("loaded_at", kind="stable").groupby("person_id").tail(1)
    label = latest[label_column].str.strip().str.replace(r"\.$", "", regex=True).map({">50K": 1, "<=50K": 0})
    want = latest[label.notna()].assign(label=label.dropna().astype(int)).set_index("person_id").sort_index()
    got = census.load_census_income(spark, f"{data_root}/{folder}").toPandas().set_index("person_id").sort_index()
    assert list(got.index) == list(want.index) and len(got)
    assert list(got.label) == list(want.label)
    for c in NUMBERS:
        np.testing.assert_array_equal(got[c].to_numpy(float), want[c].to_numpy(float))
    for c in TEXTS:
        text = want[c].str.strip(" ").str.lower()
        assert list(got[c].fillna("-")) == list(text.where(~text.isin(["?", ""])).fillna("-"))


@pytest.fixture(scope="module")
def judged(spark, tiny):
    """Census rows with the fitted model's class, computed from its coefficients."""
    model, rows = census.fit_census_logit(spark, tiny)
    pdf = rows.toPandas()
    train = pdf[pdf.split == "train"][census.FEATURES].to_numpy(float)
    scale = np.where(train.std(0) > 0, train.std(0), 1.0)
    margin = (pdf[census.FEATURES].to_numpy(float) - train.mean(0)) / scale @ np.asarray(model.coef) + model.intercept
    return pdf.assign(predicted=(margin > 0).astype(int))


def test_census_scores_match_pandas(spark, tiny, judged):
    got = census.census_logit_scores(spark, tiny).toPandas().set_index("split")
    for split, part in judged.groupby("split"):
        hit = part.predicted == part.label
        assert got.n[split] == len(part)
        assert got.accuracy[split] == pytest.approx(hit.mean())
        assert got.balanced_accuracy[split] == pytest.approx(hit.groupby(part.label).mean().mean())


def test_census_accuracy_by_area_matches_pandas(spark, tiny, judged):
    got = census.census_accuracy_by_area(spark, tiny).toPandas()
    test = judged[judged.split == "test"]
    assert got.n.sum() == len(test) and got.enumeration_area.is_unique
    assert (got.n * got.accuracy).sum() == pytest.approx((test.predicted == test.label).sum())
    assert (got.n * got.positive_rate).sum() == pytest.approx(test.label.sum())


def test_census_beeswarm_matches_pandas(spark, tiny):
    explained = census.census_linear_shap(spark, tiny).toPandas()
    got = census.census_shap_beeswarm(spark, tiny).toPandas()
    assert set(got.feature) == set(explained.feature)
    for feature, part in explained.groupby("feature"):
        lo, hi = part["shap"].min(), part["shap"].max()
        low, high = np.percentile(part.value, [5, 95])
        scaled = (part.value.clip(low, high) - low) / (high - low) if high > low else part.value * 0 + 0.5
        rows = got[got.feature == feature]
        assert rows.n.sum() == len(part)
        assert rows.bin_lo.min() >= lo - 1e-9 and rows.bin_hi.max() <= hi + 1e-9
        assert (rows.n * rows.mean_scaled_value).sum() == pytest.approx(scaled.sum(), rel=1e-6, abs=1e-6)


def test_flower_grid_takes_the_most_likely_class(spark, tiny):
    got = flowers.flower_boundary_study(spark, tiny).toPandas().sort_values(["i", "j"])
    assert len(got) == 10_000 and not got.duplicated(["i", "j"]).any()
    for place, width in (("i", "sepal_width"), ("j", "petal_width")):
        steps = got.groupby(place)[width].agg(["min", "max"])
        np.testing.assert_allclose(steps["min"], np.linspace(steps["min"].iloc[0], steps["max"].iloc[-1], 100))
        np.testing.assert_allclose(steps["min"], steps["max"])
    coefs = flowers.flower_multinomial_coefficients(spark, tiny).toPandas().pivot(index="class", columns="term", values="coef")
    (intercept,) = [c for c in coefs if "width" not in c]
    (sepal,), (petal,) = ([c for c in coefs if part in c] for part in ("sepal", "petal"))
    margin = coefs[intercept].to_numpy() + np.outer(got.sepal_width, coefs[sepal]) + np.outer(got.petal_width, coefs[petal])
    top = np.sort(margin, axis=1)
    clear = top[:, -1] - top[:, -2] > 1e-5
    assert (coefs.index.to_numpy()[margin.argmax(1)] == got.predicted_class.to_numpy())[clear].all()


def test_ablation_scales_the_coefficients_of_fits_without_age(spark, tiny):
    got = wages.wage_ablation_stability(spark, tiny).toPandas()
    assert got.groupby(["repeat", "fold"]).ngroups == 25 and "AGE" not in set(got.feature)
    np.testing.assert_allclose(got.scaled_coef, got.coef * got.train_sd)
    np.testing.assert_allclose(got[got.feature.isin(["EDUCATION", "EXPERIENCE"])].train_sd, 1.0)


def test_box_statistics_keep_the_null_group(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0), ("a", None)], "g string, v double")
    got = {r["g"]: r for r in box_stats(rows, "v", ["g"]).collect()}
    assert (got[None]["n"], got[None]["median"], got[None]["mean"]) == (2, 2.0, 2.0)
    assert (got["a"]["n"], got["a"]["whisker_hi"]) == (1, 5.0)


def test_scores_keep_the_null_group(spark):
    rows = spark.createDataFrame([(None, 1.0, 2.0), (None, 3.0, 6.0), ("a", 5.0, 5.0)], "g string, y double, p double")
    got = {r["g"]: r["median_absolute_error"] for r in regression_scores(rows, "y", "p", ["g"]).collect()}
    assert got == {None: 2.0, "a": 0.0}
    assert regression_scores(rows, "y", "p", []).first()["median_absolute_error"] == 1.0
