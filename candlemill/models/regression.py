"""Regressions on a small number of features, fitted exactly from Spark aggregates.

With few features, the full second-moment matrix fits in one small row of aggregates. Least squares then takes one pass
over the data and logistic regression takes a few, whereas gradient descent takes dozens.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-7


def linear_predictor_sql(weights: np.ndarray, features: Sequence[str]) -> str:
    """Build SQL for the intercept, ``weights[0]``, plus the weighted sum of the features."""
    terms = zip(weights.tolist(), ["1", *features], strict=True)
    return f"({' + '.join(f'{weight!r}D * {feature}' for weight, feature in terms)})"


def sigmoid_sql(log_odds: str) -> str:
    """Build SQL that converts ``log_odds`` to a probability."""
    return f"(1 / (1 + exp(-{log_odds})))"


def compute_second_moments(df: DataFrame, columns: Sequence[str]) -> np.ndarray | None:
    """Return the matrix of mean pairwise products of ``columns``, or None if ``df`` is empty."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    aliased = df.selectExpr(
        *[f"double({column}) AS c{i}" for i, column in enumerate(columns)]
    )
    means = aliased.selectExpr(*[f"avg(c{i} * c{j})" for i, j in index_pairs]).first()
    if means[0] is None:
        return None
    matrix = np.empty((len(columns), len(columns)))
    for (i, j), mean in zip(index_pairs, means):
        matrix[i, j] = matrix[j, i] = mean
    return matrix


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> np.ndarray | None:
    """Return the ordinary least squares intercept and weights for ``target``, or None if ``df`` is empty."""
    moments = compute_second_moments(df, ["1", *features, target])
    if moments is None:
        return None
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-13)[0]


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> np.ndarray | None:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the sum of squared weights.

    Uses Newton's method, halving the step whenever the loss increases. Returns None unless both classes are present.
    """
    positive_rate = df.selectExpr(f"avg(double({label}))").first()[0]
    if positive_rate in (None, 0, 1):
        return None
    ridge = np.array([0.0] + [2 * penalty] * len(features))
    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate))] + [0.0] * len(features)
    )
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_PASSES):
        trial_weights = weights + step
        loss, gradient, hessian = _log_loss(df, features, label, trial_weights)
        loss += ridge @ trial_weights**2 / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * weights)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _log_loss(
    df: DataFrame, features: Sequence[str], label: str, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at ``weights``."""
    inputs = ["1", *features]
    loss_sql = (
        f"avg(greatest(score, 0) + log1p(exp(-abs(score))) - IF({label}, score, 0))"
    )
    gradient_exprs = [f"avg((p - double({label})) * {x})" for x in inputs]
    hessian_exprs = [f"avg(p * (1 - p) * ({x} * {y}))" for x in inputs for y in inputs]
    means = (
        df.selectExpr("*", f"{linear_predictor_sql(weights, features)} AS score")
        .selectExpr("*", f"{sigmoid_sql('score')} AS p")
        .selectExpr(
            loss_sql,
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    return (
        means[0],
        np.array(means[1]),
        np.reshape(means[2], (len(inputs), len(inputs))),
    )
