"""L2-penalised logistic regression by distributed Newton steps.

Each Newton iteration is one pass: tasks compute the gradient and Hessian
of their rows with NumPy, Spark sums the (p+1) + (p+1)^2 partials per fit,
and the driver solves a (p+1) x (p+1) system. Grouping by a fit column
lets one pass advance every fold of a cross-validation at once. Newton
converges in a handful of passes to the exact optimum of

    sum_i logloss_i + (l2 / 2) * ||w||^2   (intercept unpenalised)

on features standardised per fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.partials import grouped_vector_sums

MAX_ITER = 100
TOL = 1e-10


@dataclass
class LogisticModel:
    """log-odds = intercept + sum_j coef_j * (x_j - center_j) / scale_j."""

    features: list[str]
    intercept: float
    coef: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    iterations: int = 0

    def z_exprs(self, inputs: dict[str, Column] | None = None) -> list[Column]:
        out = []
        for j, f in enumerate(self.features):
            x = inputs[f] if inputs is not None else F.col(f"`{f}`")
            out.append((x - F.lit(float(self.center[j]))) / F.lit(float(self.scale[j])))
        return out

    def log_odds_expr(self, inputs: dict[str, Column] | None = None) -> Column:
        expr = F.lit(float(self.intercept))
        for j, z in enumerate(self.z_exprs(inputs)):
            expr = expr + F.lit(float(self.coef[j])) * z
        return expr

    def predicted_class_expr(self, inputs: dict[str, Column] | None = None) -> Column:
        """1 when the probability exceeds 0.5, i.e. the log-odds exceed 0."""
        return F.when(self.log_odds_expr(inputs) > 0, 1).otherwise(0)


def _sigmoid(eta: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * eta))


def fit_logistic(
    df: DataFrame,
    features: list[str],
    label: str,
    scalers: dict[tuple, tuple[np.ndarray, np.ndarray]],
    group_cols: list[str] | None = None,
    l2: float = 1.0,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> dict[tuple, LogisticModel]:
    """Fit one binary logistic model per group of ``group_cols``.

    ``scalers[key] = (center, scale)`` standardises each group's features;
    ``label`` holds 0/1. Returns ``{key: LogisticModel}``.
    """
    group_cols = list(group_cols or [])
    p = len(features)
    theta = {key: np.zeros(p + 1) for key in scalers}
    done: dict[tuple, int] = {}
    penalty = np.full(p + 1, l2)
    penalty[0] = 0.0
    for it in range(1, max_iter + 1):
        active = {k: v for k, v in theta.items() if k not in done}
        if not active:
            break
        params = {k: (scalers[k][0], scalers[k][1], v) for k, v in active.items()}

        def grad_hess(key, x, params=params, p=p):
            if key not in params:
                return np.zeros((p + 1) * (p + 2))
            center, scale, th = params[key]
            z = np.hstack([np.ones((x.shape[0], 1)), (x[:, :p] - center) / scale])
            prob = _sigmoid(z @ th)
            g = z.T @ (prob - x[:, p])
            h = (z * (prob * (1.0 - prob))[:, None]).T @ z
            return np.concatenate([g, h.ravel()])

        sums = grouped_vector_sums(df, [*features, label], group_cols, grad_hess, (p + 1) * (p + 2))
        for key, th in active.items():
            vec = sums.get(key)
            if vec is None:
                done[key] = it
                continue
            g = vec[: p + 1] + penalty * th
            h = vec[p + 1 :].reshape(p + 1, p + 1) + np.diag(penalty)
            step = np.linalg.lstsq(h, g, rcond=None)[0]
            theta[key] = th - step
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(theta[key]))):
                done[key] = it
    if len(done) < len(theta):
        raise RuntimeError(f"{len(theta) - len(done)} of {len(theta)} fits did not converge in {max_iter} Newton steps")
    return {
        key: LogisticModel(list(features), float(th[0]), th[1:].copy(), scalers[key][0], scalers[key][1], done.get(key, max_iter))
        for key, th in theta.items()
    }


@dataclass
class MultinomialModel:
    """Class scores s_k = intercept_k + sum_j coef_kj x_j; softmax probabilities."""

    features: list[str]
    classes: list[int]
    intercept: np.ndarray
    coef: np.ndarray

    def score_exprs(self, inputs: dict[str, Column] | None = None) -> list[Column]:
        out = []
        for k in range(len(self.classes)):
            expr = F.lit(float(self.intercept[k]))
            for j, f in enumerate(self.features):
                x = inputs[f] if inputs is not None else F.col(f"`{f}`")
                expr = expr + F.lit(float(self.coef[k, j])) * x
            out.append(expr)
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of each class for each row of ``x``."""
        scores = x @ self.coef.T + self.intercept
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predicted_class_expr(self, inputs: dict[str, Column] | None = None) -> Column:
        """Class with the highest probability; the lowest class wins exact ties."""
        scores = self.score_exprs(inputs)
        expr = None
        for k in range(len(scores)):
            cond = F.lit(True)
            for l_ in range(len(scores)):
                if l_ < k:
                    cond = cond & (scores[k] > scores[l_])
                elif l_ > k:
                    cond = cond & (scores[k] >= scores[l_])
            val = F.lit(int(self.classes[k]))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr


def fit_multinomial(
    df: DataFrame,
    features: list[str],
    label: str,
    classes: list[int],
    l2: float = 1.0,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> MultinomialModel:
    """Softmax regression minimising summed log-loss + (l2/2) * sum of squared
    weights, intercepts unpenalised. Weights are identified by the penalty;
    intercepts are centred to sum to zero across classes."""
    p, k = len(features), len(classes)
    size = k * (p + 1)
    theta = np.zeros((k, p + 1))
    penalty = np.full((k, p + 1), l2)
    penalty[:, 0] = 0.0
    penalty = penalty.ravel()
    class_index = {c: i for i, c in enumerate(classes)}
    it = 0
    for it in range(1, max_iter + 1):

        def grad_hess(key, x, th=theta.copy()):
            z = np.hstack([np.ones((x.shape[0], 1)), x[:, :p]])
            s = z @ th.T
            s -= s.max(axis=1, keepdims=True)
            prob = np.exp(s)
            prob /= prob.sum(axis=1, keepdims=True)
            y = np.zeros_like(prob)
            idx = np.array([class_index.get(int(v), -1) for v in x[:, p]])
            ok = idx >= 0
            y[np.where(ok)[0], idx[ok]] = 1.0
            g = ((prob - y).T @ z).ravel()
            w = prob[:, :, None] * (np.eye(k)[None, :, :] - prob[:, None, :])
            h = np.einsum("ikl,ia,ib->kalb", w, z, z).reshape(size, size)
            return np.concatenate([g, h.ravel()])

        vec = grouped_vector_sums(df, [*features, label], [], grad_hess, size + size * size)[()]
        th = theta.ravel()
        g = vec[:size] + penalty * th
        h = vec[size:].reshape(size, size) + np.diag(penalty)
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        theta = (th - step).reshape(k, p + 1)
        if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(theta))):
            break
    else:
        raise RuntimeError(f"the fit did not converge in {max_iter} Newton steps")
    intercept = theta[:, 0] - theta[:, 0].mean()
    coef = theta[:, 1:] - theta[:, 1:].mean(axis=0, keepdims=True)
    return MultinomialModel(list(features), list(classes), intercept, coef)
