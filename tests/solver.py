"""A small exact solver for L2-penalized logistic regression, used to check the Spark fit.

Minimizes 0.5 * |w|^2 + sum(log-loss) with an unpenalized intercept by Newton's method.
"""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, iters: int = 100) -> tuple[float, np.ndarray]:
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    penalty = np.eye(d + 1)
    penalty[0, 0] = 0.0
    for _ in range(iters):
        z = a @ beta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = a.T @ (p - y) + penalty @ beta
        hess = (a * (p * (1 - p))[:, None]).T @ a + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return float(beta[0]), beta[1:]


def design(df, numeric: str, categoricals: list[str]):
    """Feature matrix as the models build it: standardized numeric input, then sorted indicators."""
    x_num = df[numeric].astype(float)
    mean, std = x_num.mean(), x_num.std(ddof=0)
    std = 1.0 if std == 0 else std
    cols = [((x_num - mean) / std).to_numpy()]
    names = [numeric]
    for c in categoricals:
        values = sorted(v for v in df[c].dropna().unique())
        for v in values:
            cols.append((df[c] == v).fillna(False).astype(float).to_numpy())
            names.append(f"{c}={v}")
    return np.column_stack(cols), names
