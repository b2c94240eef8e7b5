"""Audits of fitted models against plain NumPy and pandas versions."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from glassbox.plans import audits, census, wages
from glassbox.sources.loaders import census_clean


@pytest.fixture(scope="module")
def income(spark, tiny):
    """The income model and its rows with text columns, as pandas."""
    model, rows = census.fit_census_logit(spark, tiny)
    text = census_clean(spark, tiny).select(census.KEY, *audits.CENSUS_TEXT)
    table = rows.join(text, census.KEY).toPandas()
    table["log_odds"] = model.intercept + ((table[census.FEATURES].to_numpy(float) - model.center) / model.scale) @ model.coef
    return model, table


def test_group_audit(spark, tiny, income):
    _, table = income
    test = table[table.split == "test"]
    got = audits.census_group_audit(spark, tiny).toPandas()
    assert (got.groupby("column")["n"].sum() == len(test)).all() and got["column"].nunique() == len(audits.CENSUS_TEXT)
    for row in got.itertuples():
        level = None if pd.isna(row.level) else row.level
        group = test[test[row.column].isna() if level is None else test[row.column] == level]
        assert row.n == len(group)
        np.testing.assert_allclose(row.positive_rate, group.label.mean())
        np.testing.assert_allclose(row.mean_probability, (1 / (1 + np.exp(-group.log_odds))).mean())
        for label, rate in ((1, row.true_positive_rate), (0, row.false_positive_rate)):
            np.testing.assert_allclose(rate, (group[group.label == label].log_odds > 0).mean())


def test_partial_dependence(spark, tiny, income):
    model, table = income
    train = table[table.split == "train"][census.FEATURES].to_numpy(float)
    got = audits.census_partial_dependence(spark, tiny).toPandas()
    assert len(got) == 600
    for j, feature in enumerate(census.FEATURES):
        curve = got[got.feature == feature].sort_values("point")
        np.testing.assert_allclose(curve.value, np.linspace(train[:, j].min(), train[:, j].max(), 100))
        assert (np.diff(curve.mean_probability) * np.sign(model.coef[j]) >= -1e-12).all()
        for point in (0, 40, 99):
            moved = train.copy()
            moved[:, j] = curve.value.iloc[point]
            log_odds = model.intercept + ((moved - model.center) / model.scale) @ model.coef
            np.testing.assert_allclose(curve.mean_probability.iloc[point], (1 / (1 + np.exp(-log_odds))).mean())


def test_model_aging(spark, tiny):
    got = audits.census_model_aging(spark, tiny).toPandas()
    rows = census_clean(spark, tiny).where(" and ".join(f"{f} is not null" for f in ["label", *census.FEATURES])).toPandas()
    later = rows[rows.collected_at >= "2025-01-01"]
    sizes = later.groupby(later.collected_at.dt.to_period("M").dt.to_timestamp()).size()
    months = got.groupby("month")
    assert {pd.Timestamp(m): n for m, n in months["n"].first().items()} == sizes.to_dict()
    moved = months["mean_prediction"].first() - months["train_prediction"].first()
    np.testing.assert_allclose(months["shift"].sum(), moved, atol=1e-9)
    assert got.balanced_accuracy.between(0, 1).all() and (months.size() == 6).all()


def test_correction_effects(spark, tiny):
    model, _ = census.fit_census_logit(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/census_income.parquet").toPandas().drop_duplicates(["person_id", "loaded_at"]).sort_values(["person_id", "loaded_at"])
    parts = (raw[census.FEATURES].to_numpy(float) - model.center) / model.scale * model.coef
    got = {(r.person_id, r.loaded_at): r for r in audits.census_correction_effects(spark, tiny).collect()}
    people = raw.person_id.to_numpy()
    later = [i for i in range(1, len(raw)) if people[i] == people[i - 1]]
    assert len(got) == len(later) > 10
    for i in later:
        row = got[people[i], raw.loaded_at.iloc[i].to_pydatetime()]
        before, after = (model.intercept + parts[k].sum() for k in (i - 1, i))
        assert (row.before is None) == np.isnan(before) and (row.after is None) == np.isnan(after)
        if row.before is None or row.after is None:
            assert row.top_feature is row.top_change is row.decision_changed is None
            continue
        np.testing.assert_allclose([row.before, row.after], [before, after])
        change = parts[i] - parts[i - 1]
        assert row.decision_changed == ((before > 0) != (after > 0))
        if np.abs(change).max() > 1e-12:
            np.testing.assert_allclose(abs(row.top_change), np.abs(change).max())
            np.testing.assert_allclose(row.top_change, change[census.FEATURES.index(row.top_feature)])
        else:
            assert row.top_feature is None


def test_wage_gaps_and_errors(spark, tiny):
    gaps = audits.wage_gap_by_group(spark, tiny).toPandas()
    rows = wages.wage_split_rows(spark, tiny).toPandas()
    train = rows[rows.split == "train"]
    for (column, level), parts in gaps.groupby(["group_column", "level"]):
        group = train[train[column] == level]
        assert len(parts) == 10 and (parts.n == len(group)).all()
        gap = group[wages.TARGET].mean() - train[wages.TARGET].mean()
        np.testing.assert_allclose(parts.gap, gap, atol=1e-9)
        np.testing.assert_allclose(parts.contribution.sum(), gap, atol=1e-6)
    assert gaps.groupby("group_column")["level"].nunique().sum() == sum(train[c].nunique() for c in audits.WAGE_CATEGORICAL)

    model, _, features, _ = wages.fit_wage_ridge(spark, tiny)
    terms = audits.raw_terms(model, features)
    table = wages.wage_split_rows(spark, tiny).select("split", wages.TARGET, *[x.alias(c) for c, x in terms.items()]).toPandas()
    x = {s: table[table.split == s][list(terms)].to_numpy(float) for s in ("train", "test")}
    y = table[table.split == "test"][wages.TARGET].to_numpy()
    average, own = x["train"].mean(axis=0), x["test"]

    def loss(used):
        mixed = np.where(np.isin(np.arange(10), used), own, average)
        return ((y - model.raw_weights()[0] - mixed.sum(axis=1)) ** 2).mean()

    got = audits.wage_error_attribution(spark, tiny).toPandas().set_index("column")
    for j in (0, 9):
        others = [c for c in range(10) if c != j]
        want = sum(factorial(k) * factorial(9 - k) / factorial(10) * (loss(s) - loss((*s, j))) for k in range(10) for s in combinations(others, k))
        np.testing.assert_allclose(got.loss_reduction.iloc[j], want, atol=1e-9)
    np.testing.assert_allclose([got.base_loss.iloc[0], got.model_loss.iloc[0]], [loss(()), loss(range(10))], atol=1e-9)
    np.testing.assert_allclose(got.loss_reduction.sum(), loss(()) - loss(range(10)), atol=1e-9)


def test_parts_of_a_row_are_named(spark):
    row = spark.range(1).select(audits._longest({"a": F.lit(1), "b": F.lit(2)}, "name", "value")).collect()
    assert [tuple(r) for r in row] == [("a", 1), ("b", 2)]


def test_persons_are_joined_before_they_are_dealt_to_groups(spark, tiny):
    plan = audits.census_group_audit(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate ") < plan.index("Join ")


def test_splits_and_folds_read_stored_rows(spark, tiny, monkeypatch):
    """Finding the latest versions takes a shuffle, so it happens once."""
    from glassbox.plans import census

    census.census_stored_rows(spark, tiny)
    monkeypatch.setattr(census, "census_model_rows", lambda spark, data_dir: spark.createDataFrame([], "person_id long"))
    assert census.census_split_rows(spark, tiny).count() > 100
    assert census.census_logit_cross_validate(spark, tiny).count() == 25
