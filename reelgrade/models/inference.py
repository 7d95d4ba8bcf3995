"""Logistic regression for statistical inference on coefficients rather than prediction.

Spark's ``GeneralizedLinearRegression`` also gives standard errors, but it takes full Newton steps
and diverges on long-tailed columns such as budgets. Here a step is halved until the fit improves.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal
from reelgrade.operators.rows import alias_expressions

INTERCEPT = "intercept"

# The fit has converged when the next step is shorter than this many standard errors.
_STEP_TOLERANCE = 1e-8
# Relative tolerance, well above the floating-point error caused by summation order.
_SUM_TOLERANCE = 1e-12
# Predictors are treated as collinear at or above this condition number.
_MAX_CONDITION_NUMBER = 1e13


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its scan limit without converging or detecting separation."""


class Estimate(NamedTuple):
    coefficient: float | None = None
    std_error: float | None = None


class _FitState(NamedTuple):
    """The log-likelihood, gradient and Fisher information matrix at the given coefficients."""

    coefficients: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def logistic_estimates(
    df: DataFrame, label: str, predictors: Mapping[str, str], max_scans: int = 500
) -> dict[str, Estimate]:
    """Return maximum-likelihood estimates for each predictor expression and the intercept.

    Newton's method needs about a dozen scans of ``df``, each aggregated to a small matrix.
    Collinear predictors yield one of the equivalent solutions, without standard errors. Under
    perfect separation there is no finite maximum, so the fit stops at coefficients that separate
    the classes, with infinite standard errors. Unconverged coefficients are never returned.
    """
    if df.isEmpty():
        return {}
    terms = {**predictors, INTERCEPT: "1D"}
    design_df = df.selectExpr(f"{label} = 1 AS _positive", *alias_expressions(terms))
    best = _evaluate_likelihood(design_df, list(terms), np.zeros(len(terms)))
    damping, last_gain = 1.0, math.inf
    for _ in range(max_scans):
        # Perfect separation: a single misclassified row would add at least log(2) to the loss.
        if best.log_likelihood > -math.log(2):
            return _build_estimates(terms, best, repeat(math.inf))
        covariance, is_full_rank = _pseudo_inverse(best.information)
        step = covariance @ best.gradient
        gain = step @ best.gradient
        is_rounding_noise = last_gain <= gain < -best.log_likelihood * _SUM_TOLERANCE
        if gain < _STEP_TOLERANCE**2 or is_rounding_noise:
            std_errors = (
                np.sqrt(covariance.diagonal()).tolist()
                if is_full_rank
                else repeat(None)
            )
            return _build_estimates(terms, best, std_errors)
        trial = _evaluate_likelihood(
            design_df, list(terms), best.coefficients + damping * step
        )
        improves = trial.log_likelihood >= best.log_likelihood * (1 + _SUM_TOLERANCE)
        best, damping, last_gain = (
            (trial, 1.0, gain) if improves else (best, damping / 2, gain)
        )
    raise ConvergenceError(f"the logistic fit did not converge in {max_scans} scans")


def _build_estimates(
    terms: Iterable[str], fit: _FitState, std_errors: Iterable
) -> dict[str, Estimate]:
    return dict(zip(terms, map(Estimate, fit.coefficients.tolist(), std_errors)))


def _evaluate_likelihood(
    df: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> _FitState:
    log_odds = " + ".join(
        f"{term} * {literal(value)}" for term, value in zip(terms, coefficients)
    )
    # Use the wrong class's log-odds to keep loss, residual and weight numerically stable in the tails.
    loss_df = df.selectExpr(
        "*", f"if(_positive, -1, 1) * ({log_odds}) AS _wrong"
    ).selectExpr(
        "*",
        "greatest(_wrong, 0) + log1p(exp(-abs(_wrong))) AS _loss",
        "if(_positive, 1, -1) / (1 + exp(-_wrong)) AS _residual",
        "1 / (2 + 2 * cosh(_wrong)) AS _weight",
    )
    hessian_row = ", ".join(f"sum(_weight * _value * {term})" for term in terms)
    agg_exprs = (
        "sum(_loss)",
        "sum(_residual * _value)",
        f"array({hessian_row}) AS curvatures",
    )
    term_stats_df = (
        loss_df.selectExpr(
            "*", f"posexplode(array({', '.join(terms)})) AS (_term, _value)"
        )
        .groupBy("_term")
        .agg(*map(F.expr, agg_exprs))
    )
    _, losses, gradient, information = zip(*sorted(term_stats_df.collect()))
    return _FitState(
        coefficients, -losses[0], np.array(gradient), np.array(information)
    )


def _pseudo_inverse(information: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the pseudo-inverse and a full-rank flag, scaling to a unit diagonal for precision."""
    diagonal = information.diagonal()
    norms = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    scale = np.outer(norms, norms)
    scaled_matrix = information / scale
    inverse = np.linalg.pinv(scaled_matrix, 1 / _MAX_CONDITION_NUMBER) / scale
    return inverse, np.linalg.cond(scaled_matrix) < _MAX_CONDITION_NUMBER
