"""Chart statistics against NumPy and their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.operators import charts
from glassbox.plans import wages


def _train(spark, data_dir):
    return wages.wage_split_rows(spark, data_dir).where(F.col("split") == "train")


def test_kde_matches_numpy(spark, tiny):
    train = _train(spark, tiny)
    got = charts.gaussian_kde(train, ["EDUCATION", "WAGE"], 200).toPandas()
    pdf = train.select("EDUCATION", "WAGE").toPandas()
    for col in ("EDUCATION", "WAGE"):
        v = pdf[col].to_numpy(float)
        bw = v.std(ddof=1) * len(v) ** -0.2
        part = got[got.column == col].sort_values("point")
        assert len(part) == 200
        x = part.x.to_numpy()
        assert x[0] == pytest.approx(v.min() - 3 * bw) and x[-1] == pytest.approx(v.max() + 3 * bw)
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / bw) ** 2).mean(1) / (bw * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(part.density.to_numpy(), dens, rtol=1e-9, atol=1e-12)


def test_pairwise_regression_matches_numpy(spark, tiny):
    train = _train(spark, tiny)
    got = {(r.x, r.y): r for r in charts.pairwise_regression(train, ["EDUCATION", "AGE", "WAGE"]).collect()}
    pdf = train.select("EDUCATION", "AGE", "WAGE").toPandas()
    assert len(got) == 6
    for (x, y), r in got.items():
        slope, intercept = np.polyfit(pdf[x], pdf[y], 1)
        assert r.slope == pytest.approx(slope, rel=1e-9)
        assert r.intercept == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert r.corr == pytest.approx(np.corrcoef(pdf[x], pdf[y])[0, 1], rel=1e-9)


def test_regression_band_brackets_the_line(spark, small):
    band = wages.wage_regression_band(spark, small).toPandas().sort_values("x")
    pdf = _train(spark, small).select("EDUCATION", "log10_wage").toPandas()
    x, y = pdf.EDUCATION.to_numpy(float), pdf.log10_wage.to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - intercept - slope * x
    s2 = (resid**2).sum() / (len(x) - 2)
    sxx = ((x - x.mean()) ** 2).sum()
    for _, r in band.iterrows():
        assert r.fitted == pytest.approx(intercept + slope * r.x, rel=1e-9)
        assert r.lower <= r.fitted <= r.upper
        se = math.sqrt(s2 * (1 / len(x) + (r.x - x.mean()) ** 2 / sxx))
        for half in (r.fitted - r.lower, r.upper - r.fitted):
            assert abs(half - 1.96 * se) <= 0.25 * 1.96 * se


def test_histogram_densities_integrate_to_one(spark, small):
    h = wages.wage_histogram(spark, small).toPandas()
    assert list(h.bin) == list(range(30))
    assert ((h.hi - h.lo) * h.density).sum() == pytest.approx(1.0)
