"""Empirical Bayes smoothing of contact rates, for stable estimates on pairs with few attempts.

Each pair's true rate is assumed to follow a shared beta prior, fitted to all pairs by maximum likelihood. The
smoothed rate shrinks the observed rate toward the prior mean, with stronger shrinkage for pairs with fewer attempts.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reachline.functions.sql import literal
from reachline.scratch import materialize

_LOG_ODDS_RANGE = (-30.0, 30.0)
_LOG_CONCENTRATION_RANGE = (-14.0, 16.0)
_TOLERANCE = 1e-10


def with_smoothed_rate(pairs: DataFrame) -> DataFrame:
    """Add the prior's ``alpha`` and ``beta`` and the ``smoothed_rate`` to rows with ``n_attempts`` and ``n_direct``."""
    pairs = materialize(pairs)
    alpha, beta = fit_beta_prior(pairs)
    return pairs.selectExpr(
        "*", f"{literal(alpha)} AS alpha", f"{literal(beta)} AS beta"
    ).selectExpr(
        "*", "(n_direct + alpha) / (n_attempts + alpha + beta) AS smoothed_rate"
    )


def fit_beta_prior(pairs: DataFrame) -> tuple[float, float]:
    """Fit ``alpha`` and ``beta`` by beta-binomial maximum likelihood, using the search bound if no optimum is finite.

    The likelihood depends only on the histograms of hit, miss and attempt counts, which are computed in Spark.
    With N total attempts there are fewer than sqrt(2N) + 1 distinct counts, so the histograms are safe to collect.
    """
    unpivot_expr = "stack(3, 'hits', n_direct, 'misses', n_attempts - n_direct, 'attempts', n_attempts) AS (part, n)"
    histograms = (
        pairs.selectExpr(unpivot_expr)
        .groupBy("part", "n")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("n")
    )
    hits_grad, misses_grad, attempts_grad = (
        _make_log_gamma_derivative(histograms[histograms["part"] == part])
        for part in ("hits", "misses", "attempts")
    )

    def to_shape_params(log_odds: float, concentration: float) -> tuple[float, float]:
        return concentration / (1 + np.exp(-log_odds)), concentration / (
            1 + np.exp(log_odds)
        )

    def fit_shape_params(concentration: float) -> tuple[float, float]:
        def mean_gradient(log_odds: float) -> float:
            alpha, beta = to_shape_params(log_odds, concentration)
            return hits_grad(alpha) - misses_grad(beta)

        return to_shape_params(
            _maximize_by_bisection(mean_gradient, *_LOG_ODDS_RANGE), concentration
        )

    def concentration_gradient(log_concentration: float) -> float:
        alpha, beta = fit_shape_params(np.exp(log_concentration))
        return (
            alpha * hits_grad(alpha)
            + beta * misses_grad(beta)
            - (alpha + beta) * attempts_grad(alpha + beta)
        )

    alpha, beta = fit_shape_params(
        np.exp(
            _maximize_by_bisection(concentration_gradient, *_LOG_CONCENTRATION_RANGE)
        )
    )
    return float(alpha), float(beta)


def _make_log_gamma_derivative(histogram: pd.DataFrame) -> Callable[[float], float]:
    """Return the derivative with respect to x of the sum of log(Gamma(x + n) / Gamma(x)) over a histogram of n."""
    counts = np.concatenate([[0.0], histogram["n"].to_numpy(float)])
    weights = histogram["count"].to_numpy(float)

    def derivative(x: float) -> float:
        values = _digamma(x + counts)
        return weights @ (values[1:] - values[0])

    return derivative


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with its asymptotic series, using the recurrence relation to shift the argument by 10."""
    shifted = x + 10
    inverse_square = shifted**-2
    tail = inverse_square * np.polyval(
        [-1 / 240, 1 / 252, -1 / 120, 1 / 12], inverse_square
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - tail
        - (1 / np.add.outer(x, np.arange(10))).sum(axis=1)
    )


def _maximize_by_bisection(
    gradient: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function by bisection on the sign of its gradient."""
    while high - low > _TOLERANCE:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return (low + high) / 2
