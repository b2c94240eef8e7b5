"""Ridge regression from distributed moments.

A ridge fit only needs the count, means and centred cross-product matrix of
the design columns and the target. Those are sums, so Spark computes them in
one aggregation with map-side combine, grouped by any split/fold columns,
and the driver only ever sees a (p+1) x (p+1) matrix per group.

* Many fits share one pass: moments of a union of groups are the sum of the
  groups' moments, so the 25 training sets of a 5 x 5 cross-validation are
  merged from the 25 (repeat, fold) groups without another scan.
* Test scores (R^2) of a linear predictor also follow from the test group's
  moments, because squared residuals expand into first and second moments.
* Penalties are solved by eigendecomposition, dropping null directions, so
  an exactly collinear design (full one-hot blocks plus an intercept) gives
  the minimum-norm solution instead of rounding noise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.partials import grouped_vector_sums

# Eigenvalues below this fraction of the largest are treated as exact zeros.
NULL_DIRECTION_TOL = 1e-9


@dataclass
class Moments:
    """Shifted raw sums of a set of variables: n, sum(v - c), sum((v-c)(v-c)')."""

    names: list[str]
    n: float
    shift: np.ndarray
    s1: np.ndarray
    s2: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        assert self.names == other.names and np.array_equal(self.shift, other.shift)
        return Moments(self.names, self.n + other.n, self.shift, self.s1 + other.s1, self.s2 + other.s2)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s1 / self.n

    @property
    def scatter(self) -> np.ndarray:
        """Centred sums of squares and cross-products."""
        return self.s2 - np.outer(self.s1, self.s1) / self.n

    def index(self, name: str) -> int:
        return self.names.index(name)


def moments_from_long(rows, names: list[str], group_cols: list[str], shift: np.ndarray | None = None) -> dict[tuple, Moments]:
    """Assemble :class:`Moments` per group from long (group, _slot, _value) rows."""
    p = len(names)
    c = np.zeros(p) if shift is None else np.asarray(shift, dtype=float)
    upper = np.triu_indices(p)
    slots: dict[tuple, np.ndarray] = {}
    for r in rows:
        key = tuple(r[g] for g in group_cols)
        vec = slots.setdefault(key, np.zeros(1 + p + len(upper[0])))
        vec[int(r["_slot"])] += r["_value"]
    out = {}
    for key, vec in slots.items():
        s2 = np.zeros((p, p))
        s2[upper] = vec[1 + p :]
        s2 = s2 + np.triu(s2, 1).T
        out[key] = Moments(list(names), float(vec[0]), c.copy(), vec[1 : 1 + p].copy(), s2)
    return out


def moments_table(
    df: DataFrame,
    variables: dict[str, Column],
    group_cols: list[str],
    shift: np.ndarray | None = None,
) -> DataFrame:
    """Grouped moment sums as long rows (group..., _slot, _value).

    The variables are evaluated by Spark; each task then folds its rows
    into per-group Gram matrices with NumPy (``mapInPandas``), and Spark sums
    the per-task partials in a grouped aggregate whose input is only
    tasks x groups x slots rows, so the shuffle stays tiny at any scale.
    """
    names = list(variables)
    p = len(names)
    c = np.zeros(p) if shift is None else np.asarray(shift, dtype=float)
    cols = [f"_v{i}" for i in range(p)]
    upper = np.triu_indices(p)
    projected = df.select(
        *[F.col(f"`{g}`") for g in group_cols], *[variables[n].cast("double").alias(cols[i]) for i, n in enumerate(names)]
    )
    group_fields = [f for f in projected.schema.fields if f.name in group_cols]

    def partials(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols].itertuples(index=False, name=None) if group_cols else None
            x = pdf[cols].to_numpy(dtype=float) - c
            if group_cols:
                codes, uniques = pd.factorize(pd.Series(list(keys)))
                for g_idx, key in enumerate(uniques):
                    block = x[codes == g_idx]
                    _accumulate(acc, key, block)
            else:
                _accumulate(acc, (), x)
        out = []
        for key, (n, s1, s2) in acc.items():
            values = np.concatenate([[n], s1, s2[upper]])
            for slot, v in enumerate(values):
                out.append((*key, slot, float(v)))
        yield pd.DataFrame(out, columns=[*group_cols, "_slot", "_value"])

    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    schema = StructType([*group_fields, StructField("_slot", IntegerType()), StructField("_value", DoubleType())])
    return projected.mapInPandas(partials, schema).groupBy(*group_cols, "_slot").agg(F.sum("_value").alias("_value"))


def _accumulate(acc: dict, key, block: np.ndarray) -> None:
    n0, s10, s20 = acc.get(key, (0.0, 0.0, 0.0))
    acc[key] = (n0 + block.shape[0], s10 + block.sum(axis=0), s20 + block.T @ block)


def grouped_moments(
    df: DataFrame,
    variables: dict[str, Column],
    group_cols: list[str],
    shift: np.ndarray | None = None,
) -> dict[tuple, Moments]:
    """:class:`Moments` of ``variables`` per group, in one pass.

    Rows with a NULL in any variable must be filtered out by the caller.
    """
    rows = moments_table(df, variables, group_cols, shift).collect()
    return moments_from_long(rows, list(variables), group_cols, shift)


def min_norm_ridge(gram: np.ndarray, rhs: np.ndarray, alpha: float, tol: float = NULL_DIRECTION_TOL) -> np.ndarray:
    """Solve (G + alpha I) w = r, dropping eigen-directions of G whose
    eigenvalue is below ``tol`` times the largest (the minimum-norm limit)."""
    if gram.size == 0:
        return np.zeros(0)
    lam, vec = np.linalg.eigh(gram)
    top = max(float(lam.max()), 0.0)
    keep = lam > tol * top if top > 0 else np.zeros_like(lam, dtype=bool)
    proj = vec[:, keep].T @ rhs
    return vec[:, keep] @ (proj / (lam[keep] + alpha))


@dataclass
class LinearModel:
    """y = intercept + sum_j coef_j * (x_j - center_j) / scale_j."""

    features: list[str]
    coef: np.ndarray
    intercept: float
    center: np.ndarray = field(default=None)
    scale: np.ndarray = field(default=None)

    def __post_init__(self):
        p = len(self.features)
        if self.center is None:
            self.center = np.zeros(p)
        if self.scale is None:
            self.scale = np.ones(p)

    def raw_weights(self) -> tuple[float, np.ndarray]:
        """Intercept and weights on the unscaled inputs."""
        a = self.coef / self.scale
        return float(self.intercept - np.dot(a, self.center)), a

    def predict_expr(self, inputs: dict[str, Column] | None = None) -> Column:
        """The linear predictor as a column expression over the inputs."""
        expr = F.lit(float(self.intercept))
        for j, name in enumerate(self.features):
            x = inputs[name] if inputs is not None else F.col(f"`{name}`")
            if self.coef[j] != 0.0:
                expr = expr + F.lit(float(self.coef[j])) * ((x - F.lit(float(self.center[j]))) / F.lit(float(self.scale[j])))
        return expr


def fit_ridge(
    m: Moments,
    features: list[str],
    target: str,
    alpha: float,
    standardize: list[str] | None = None,
) -> LinearModel:
    """Ridge with an unpenalised intercept on the moments ``m``.

    Columns in ``standardize`` are first scaled by the mean and population
    standard deviation of these same rows (a zero deviation scales by 1).
    """
    xi = [m.index(f) for f in features]
    yi = m.index(target)
    mean, scatter = m.mean, m.scatter
    center = np.zeros(len(features))
    scale = np.ones(len(features))
    for j, f in enumerate(features):
        if standardize and f in standardize:
            center[j] = mean[xi[j]]
            sd = np.sqrt(max(scatter[xi[j], xi[j]], 0.0) / m.n)
            scale[j] = sd if sd > 0 else 1.0
    sxx = scatter[np.ix_(xi, xi)] / np.outer(scale, scale)
    sxy = scatter[xi, yi] / scale
    w = min_norm_ridge(sxx, sxy, alpha)
    zbar = (mean[xi] - center) / scale
    b = float(mean[yi] - np.dot(w, zbar))
    return LinearModel(list(features), w, b, center, scale)


def r2_from_moments(model: LinearModel, m: Moments, target: str) -> float | None:
    """1 - SSE/SST of ``model`` on the rows summarised by ``m``."""
    if m.n == 0:
        return None
    a0, a = model.raw_weights()
    xi = [m.index(f) for f in model.features]
    yi = m.index(target)
    mean, scatter = m.mean, m.scatter
    resid_mean = mean[yi] - a0 - np.dot(a, mean[xi])
    sxx = scatter[np.ix_(xi, xi)]
    sxy = scatter[xi, yi]
    syy = scatter[yi, yi]
    sse = m.n * resid_mean**2 + syy - 2 * np.dot(a, sxy) + a @ sxx @ a
    if syy <= 0:
        return None
    return float(1.0 - sse / syy)


def loo_mse_by_alpha(
    df: DataFrame,
    inputs: dict[str, Column],
    target: Column,
    m: Moments,
    features: list[str],
    target_name: str,
    alphas: list[float],
    standardize: list[str] | None = None,
) -> dict[float, float]:
    """Exact leave-one-out mean squared error of ridge fits for many
    penalties in one pass over the rows.

    With centred design rows x_i, G = sum x_i x_i' = U diag(l) U' and
    t_i = U' x_i, the fit's residual and leverage are
    e_i = y_i - ybar - sum_k t_ik b_k / (l_k + a) and
    h_i = 1/n + sum_k t_ik^2 / (l_k + a), with b = U' X'y. The error is
    mean((e_i / (1 - h_i))^2). Each task projects its rows once with NumPy
    and sums the squared errors of every penalty; only one vector per task
    is shuffled.
    """
    base = fit_ridge(m, features, target_name, 0.0, standardize)
    xi = [m.index(f) for f in features]
    yi = m.index(target_name)
    mean, scatter = m.mean, m.scatter
    sxx = scatter[np.ix_(xi, xi)] / np.outer(base.scale, base.scale)
    sxy = scatter[xi, yi] / base.scale
    lam, vec = np.linalg.eigh(sxx)
    top = max(float(lam.max()), 0.0)
    keep = np.where(lam > NULL_DIRECTION_TOL * top)[0]
    beta = vec[:, keep].T @ sxy
    zbar = (mean[xi] - base.center) / base.scale
    basis = vec[:, keep]
    denom = lam[keep][None, :] + np.asarray(alphas, dtype=float)[:, None]
    center, scale, ybar, n = base.center, base.scale, float(mean[yi]), m.n
    cols = [f"_x{j}" for j in range(len(features))]
    projected = df.select(*[inputs[f].cast("double").alias(cols[j]) for j, f in enumerate(features)], target.alias("_y"))

    def squared_loo_errors(_key, x):
        t = (((x[:, :-1] - center) / scale) - zbar) @ basis
        y = x[:, -1] - ybar
        fitted = t @ (beta[None, :] / denom).T
        lev = 1.0 / n + (t * t) @ (1.0 / denom).T
        err = (y[:, None] - fitted) / (1.0 - lev)
        return (err * err).sum(axis=0)

    sums = grouped_vector_sums(projected, [*cols, "_y"], [], squared_loo_errors, len(alphas)).get((), np.zeros(len(alphas)))
    return {alpha: float(sums[i] / n) for i, alpha in enumerate(alphas)}
