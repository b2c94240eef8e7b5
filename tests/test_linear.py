"""Ridge fits from moments against NumPy refits on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from glassbox.operators.linear import Moments, fit_ridge, min_norm_ridge, r2_from_moments
from glassbox.plans import wages
from glassbox.plans.reference import _SQL_DIR

from .helpers import duckdb_frame


def _moments(x: np.ndarray, names: list[str]) -> Moments:
    return Moments(names, float(len(x)), np.zeros(x.shape[1]), x.sum(axis=0), x.T @ x)


def test_min_norm_ridge_on_exactly_collinear_design():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(200, 3))
    x = np.column_stack([a, a[:, 0] + a[:, 1]])  # exact collinearity
    y = a @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=200) * 0.1
    xc, yc = x - x.mean(0), y - y.mean()
    w = min_norm_ridge(xc.T @ xc, xc.T @ yc, 1e-10)
    np.testing.assert_allclose(w, np.linalg.pinv(xc) @ yc, rtol=1e-7, atol=1e-9)


def test_fit_and_r2_from_moments_match_direct_computation():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) * [1, 10, 100, 0.1] + [5, -3, 40, 0]
    y = x @ np.array([0.3, -0.1, 0.02, 4.0]) + rng.normal(size=300)
    names = ["a", "b", "c", "d", "y"]
    m = _moments(np.column_stack([x, y]), names)
    model = fit_ridge(m, names[:4], "y", 2.5, standardize=["a", "b", "c", "d"])
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / sd
    zc, yc = z - z.mean(0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + 2.5 * np.eye(4), zc.T @ yc)
    np.testing.assert_allclose(model.coef, w, rtol=1e-9)
    pred = y.mean() + z @ w
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2_from_moments(model, m, "y") == pytest.approx(r2, rel=1e-10)


def _prelude() -> str:
    text = (_SQL_DIR / "wage_valid_split.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def _wage_rows(data_dir):
    sql = f"""WITH {_prelude()},
    keyed AS (
        SELECT *, r, ('0x' || substr(md5('0:kfold:' || CAST(r AS VARCHAR) || ':' || CAST(respondent_id AS VARCHAR)), 1, 13))::BIGINT AS hf
        FROM ok, range(0, 5) t(r)
    )
    SELECT *, CAST(r AS INTEGER) AS repeat,
           CAST((row_number() OVER (PARTITION BY r ORDER BY hf, respondent_id) - 1) % 5 AS INTEGER) AS fold
    FROM keyed"""
    return duckdb_frame(sql, data_dir)


def test_cross_validated_fold_matches_numpy_refit(spark, tiny):
    fits = wages.cross_validated_ridge(spark, tiny, wages.WAGE_NUMERIC)
    folds = _wage_rows(tiny)
    fit = next(f for f in fits if f["repeat"] == 1 and f["fold"] == 2)
    rep = folds[folds.repeat == 1]
    train, test = rep[rep.fold != 2], rep[rep.fold == 2]
    cols, xs = [], []
    for c in wages.WAGE_CATEGORICAL:
        levels = sorted(train[c].unique())
        if len(levels) == 2:
            levels = levels[1:]
        for lv in levels:
            cols.append(f"{c}_{lv}")
    def design(df):
        out = []
        for name in cols:
            c, lv = name.split("_", 1)
            out.append((df[c] == lv).astype(float).to_numpy())
        return out
    mu = train[wages.WAGE_NUMERIC].mean().to_numpy()
    sd = train[wages.WAGE_NUMERIC].std(ddof=0).to_numpy()
    xtr = np.column_stack(design(train) + [((train[wages.WAGE_NUMERIC].to_numpy() - mu) / sd)[:, i] for i in range(3)])
    xte = np.column_stack(design(test) + [((test[wages.WAGE_NUMERIC].to_numpy() - mu) / sd)[:, i] for i in range(3)])
    ytr, yte = np.log10(train.WAGE.to_numpy()), np.log10(test.WAGE.to_numpy())
    xc = xtr - xtr.mean(0)
    w = np.linalg.pinv(xc) @ (ytr - ytr.mean())
    assert fit["model"].features == cols + wages.WAGE_NUMERIC
    np.testing.assert_allclose(fit["model"].coef, w, rtol=1e-6, atol=1e-8)
    b = ytr.mean() - xtr.mean(0) @ w
    r2_test = 1 - ((yte - b - xte @ w) ** 2).sum() / ((yte - yte.mean()) ** 2).sum()
    assert fit["test_r2"] == pytest.approx(r2_test, rel=1e-8)


def test_leave_one_out_matches_explicit_refits(spark, tiny):
    rows, best = wages.penalty_search(spark, tiny)
    loo = {a: v for a, v, _ in rows}
    split = duckdb_frame(f"WITH {_prelude()} SELECT * FROM split", tiny)
    train = split[split.split == "train"]
    cols = []
    mats = []
    for c in wages.WAGE_CATEGORICAL:
        levels = sorted(train[c].unique())
        for lv in levels[1:] if len(levels) == 2 else levels:
            cols.append(f"{c}_{lv}")
            mats.append((train[c] == lv).astype(float).to_numpy())
    num = train[wages.WAGE_NUMERIC].to_numpy()
    num = (num - num.mean(0)) / num.std(0)
    x = np.column_stack(mats + [num[:, i] for i in range(3)])
    y = np.log10(train.WAGE.to_numpy())
    for alpha in (1e-2, 1.0, 100.0):
        errs = []
        for i in range(len(y)):
            keep = np.arange(len(y)) != i
            xk, yk = x[keep], y[keep]
            xm, ym = xk.mean(0), yk.mean()
            xc = xk - xm
            w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (yk - ym))
            errs.append(y[i] - ym - (x[i] - xm) @ w)
        assert loo[alpha] == pytest.approx(np.mean(np.square(errs)), rel=1e-6)
    assert [a for a, _, chosen in rows if chosen] == [best]
