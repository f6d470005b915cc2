"""Poisson regression for a small number of groups at once.

Each Newton step is one aggregation that sums every group's gradient and Hessian. Only those
per-group aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.measures import map_lookup

MAX_PASSES = 200

# Convergence is quadratic: the error after a Newton step is about the square of the step size.
_CONVERGENCE_TOLERANCE = 1e-6
# Measured in standard deviations of the features; a larger step risks overflowing the mean.
_MAX_STEP_SIZE = 3.0
_ZERO_VARIANCE_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-11


class ConvergenceError(ArithmeticError):
    """Raised when a fit that has a maximum does not converge within `MAX_PASSES` iterations."""


class SlopeEstimates(NamedTuple):
    """Fitted slopes with their standard errors and z-scores."""

    values: list[float]
    errors: list[float]
    significances: list[float]


@dataclass
class _NewtonSolver:
    """Newton-Raphson state for maximising one group's log-likelihood."""

    position: np.ndarray
    step: np.ndarray | None = None
    likelihood: float = -np.inf
    finished: bool = False

    def trial(self) -> np.ndarray:
        return self.position if self.step is None else self.position + self.step

    def advance(
        self, log_likelihood: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Accept `trial()` and compute the next step, or halve the step if the fit got worse.

        The arguments must be evaluated at `trial()`.
        """
        if not log_likelihood >= self.likelihood - 1e-12 * abs(self.likelihood):
            self.step = self.step / 2
            return
        self.position, self.likelihood = self.trial(), log_likelihood
        step = np.linalg.lstsq(hessian, gradient)[0]
        step_size = np.abs(step).max()
        self.step = step * _MAX_STEP_SIZE / max(step_size, _MAX_STEP_SIZE)
        self.finished = step_size < _CONVERGENCE_TOLERANCE


def fit_poisson_regression(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> dict[str, list[float] | None]:
    """Fit each group's intercept and slopes in `events ~ Poisson(exposure * exp(linear term))`.

    `events` and `exposure` must be positive. A group without a unique maximum maps to None. `df` is
    scanned on every iteration, so it should be materialized and pre-aggregated by feature values.
    """
    stats_df = df.groupBy(group_col).agg(
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
        F.log(F.sum("events") / F.sum("exposure")),
    )
    coefficients: dict[str, list[float] | None] = {}
    scaling_params, solvers = {}, {}
    for group, means, stddevs, log_rate in stats_df.collect():
        coefficients[group] = None
        if np.all(np.array(stddevs) > _ZERO_VARIANCE_TOLERANCE * np.abs(means)):
            scaling_params[group] = np.array(means), np.array(stddevs)
            solvers[group] = _NewtonSolver(
                np.array([log_rate, *np.zeros(len(features))])
            )

    def evaluate_objective(trials: Mapping[str, np.ndarray]) -> Iterable[tuple]:
        constants = {
            group: np.concatenate([*scaling_params[group], trials[group]])
            for group in trials
        }
        for group, log_likelihood, gradient, triangle in _aggregate_likelihood(
            df, group_col, features, constants
        ):
            hessian = _symmetric_from_triangle(triangle, len(gradient))
            if (
                solvers[group].step is None
                and np.linalg.cond(hessian) > 1 / _COLLINEARITY_TOLERANCE
            ):
                del solvers[group]
            else:
                yield group, log_likelihood, np.array(gradient), hessian

    _run_solvers(solvers, evaluate_objective)
    for group, solver in solvers.items():
        (means, stddevs), (intercept, *standardised_slopes) = (
            scaling_params[group],
            solver.trial(),
        )
        slopes = standardised_slopes / stddevs
        coefficients[group] = [float(intercept - slopes @ means), *slopes.tolist()]
    return coefficients


def fit_fixed_effects_poisson(
    df: DataFrame, group_col: str, level_col: str, features: Sequence[str], ridge: float
) -> dict[str, SlopeEstimates]:
    """Fit each group's slopes in `events ~ Poisson(fixed effect * exposure * exp(linear term))`.

    Each value of `level_col` has its own fixed effect. Given the slopes, its optimum is a ratio of
    two sums, so there can be any number of levels. Rows are weighted by `weight` and may have zero
    events. `ridge` is an L2 penalty on the slopes, which keeps them finite and unique.

    Standard errors are scaled by the observed dispersion. An effect that eliminates all events
    leaves a flat likelihood, so the z-score uses the standard error at zero slopes if it is smaller.
    """
    weighted_df = df.filter("weight > 0")
    group_rows = weighted_df.filter("events > 0").select(group_col).distinct().collect()
    solvers = {group: _NewtonSolver(np.zeros(len(features))) for (group,) in group_rows}
    variances: dict[str, list[np.ndarray]] = {group: [] for group in solvers}
    dispersions = {}

    def evaluate_objective(trials: Mapping[str, np.ndarray]) -> Iterable[tuple]:
        aggregates = _aggregate_profile_likelihood(
            weighted_df, group_col, level_col, features, trials
        )
        for group, log_likelihood, gradient, triangle, dispersion in aggregates:
            slopes, dispersions[group] = trials[group], dispersion
            hessian = _symmetric_from_triangle(triangle, len(slopes)) + ridge * np.eye(
                len(slopes)
            )
            variances[group].append(np.diag(np.linalg.pinv(hessian)))
            yield group, log_likelihood - ridge * slopes @ slopes / 2, gradient - ridge * slopes, hessian

    def build_estimates(group: str) -> SlopeEstimates:
        stderr_at_zero, stderr_at_optimum = np.sqrt(
            dispersions[group] * np.array(variances[group])[[0, -1]]
        )
        slopes = solvers[group].trial()
        z_scores = slopes / np.minimum(stderr_at_zero, stderr_at_optimum)
        return SlopeEstimates(
            slopes.tolist(), stderr_at_optimum.tolist(), z_scores.tolist()
        )

    _run_solvers(solvers, evaluate_objective)
    return {group: build_estimates(group) for group in solvers}


def _run_solvers(
    solvers: dict[str, _NewtonSolver],
    objective_fn: Callable[[Mapping[str, np.ndarray]], Iterable[tuple]],
) -> None:
    """Iterate all solvers together until each has converged."""
    num_passes = 0
    while trials := {
        group: solver.trial()
        for group, solver in solvers.items()
        if not solver.finished
    }:
        num_passes += 1
        if num_passes > MAX_PASSES:
            raise ConvergenceError(
                f"No maximum after {MAX_PASSES} passes for {', '.join(trials)}"
            )
        for group, *aggregates in objective_fn(trials):
            solvers[group].advance(*aggregates)


def _aggregate_profile_likelihood(
    df: DataFrame,
    group_col: str,
    level_col: str,
    features: Sequence[str],
    trials: Mapping[str, np.ndarray],
) -> list[Row]:
    """Like `_aggregate_likelihood`, with fixed effects profiled out and Pearson dispersion appended."""
    terms = list(enumerate(features))
    pairs = [(i, j, f"{a} * {b}") for i, a in terms for j, b in terms[: i + 1]]
    level_aggs = [
        "count(*) AS n",
        "sum(weight * events) AS y",
        "sum(weight * events * linear) AS y_linear",
        "sum(IF(events > 0, weight * events * try_divide(events, rate), 0)) AS y_squared",
        "sum(weight * rate) AS m",
        *(f"sum(weight * events * {name}) AS y{i}" for i, name in terms),
        *(f"sum(weight * rate * {name}) AS m{i}" for i, name in terms),
        *(f"sum(weight * rate * {product}) AS m{i}_{j}" for i, j, product in pairs),
    ]
    gradient = (f"sum(y{i} - y * m{i} / m)" for i, _ in terms)
    hessian = (f"sum(y / m * (m{i}_{j} - m{i} * m{j} / m))" for i, j, _ in pairs)
    return (
        _with_constants(df, group_col, trials)
        .selectExpr(
            "*",
            " + ".join(f"{name} * constants[{i}]" for i, name in terms) + " AS linear",
        )
        .selectExpr("*", "exposure * exp(linear) AS rate")
        .groupBy(group_col, level_col)
        .agg(*map(F.expr, level_aggs))
        .filter("y > 0")
        .groupBy(group_col)
        .agg(
            F.expr("sum(y_linear - y * ln(m))"),
            F.expr(f"array({', '.join(gradient)})"),
            F.expr(f"array({', '.join(hessian)})"),
            F.expr("(sum(y_squared * m / y - y) + 1) / (sum(n - 1) + 1)"),
        )
        .collect()
    )


def _aggregate_likelihood(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    constants: Mapping[str, np.ndarray],
) -> list[Row]:
    """Compute the log-likelihood, gradient and Hessian lower triangle for each group in `constants`.

    A group's `constants` are the feature means, their standard deviations and the trial coefficients.
    """
    num_features = len(features)
    standardised_exprs = [
        f"({name} - constants[{i}]) / constants[{num_features + i}] AS z{i + 1}"
        for i, name in enumerate(features)
    ]
    terms = range(num_features + 1)
    linear_predictor = " + ".join(
        f"z{i} * constants[{2 * num_features + i}]" for i in terms
    )
    gradient = (f"sum((events - mean) * z{i})" for i in terms)
    hessian = (f"sum(mean * z{i} * z{j})" for i in terms for j in range(i + 1))
    return (
        _with_constants(df, group_col, constants)
        .selectExpr("*", "1D AS z0", *standardised_exprs)
        .selectExpr("*", f"{linear_predictor} AS linear")
        .selectExpr("*", "exposure * exp(linear) AS mean")
        .groupBy(group_col)
        .agg(
            F.expr("sum(events * linear - mean)"),
            F.expr(f"array({', '.join(gradient)})"),
            F.expr(f"array({', '.join(hessian)})"),
        )
        .collect()
    )


def _with_constants(
    df: DataFrame, group_col: str, constants: Mapping[str, np.ndarray]
) -> DataFrame:
    group_constants = map_lookup(
        group_col, {group: values.tolist() for group, values in constants.items()}
    )
    return df.filter(F.col(group_col).isin(*constants)).withColumn(
        "constants", group_constants
    )


def _symmetric_from_triangle(triangle: Sequence[float], size: int) -> np.ndarray:
    lower = np.zeros((size, size))
    lower[np.tril_indices(size)] = triangle
    return lower + np.tril(lower, -1).T
