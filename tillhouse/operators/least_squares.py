"""Ordinary least squares for any number of groups at once, in a single pass over the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the preceding features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11
# Variance below this threshold, relative to the squared mean, is floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-26
# A fit is perfect if it leaves less than this fraction of the target's variance unexplained.
_PERFECT_FIT_TOLERANCE = 1e-13
# A small sample can have zero variance by chance, so the ridge penalty always assumes some noise.
_MIN_VARIATION = 1e-1


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target: str,
    features: Sequence[str],
    levels: Sequence[str] = (),
    prior_stddev: float | None = None,
) -> DataFrame:
    """Regress `target` on `features` within each group. These columns must not contain nulls.

    Each combination of `levels` within a group has its own intercept (a fixed effect). If given,
    `prior_stddev` sets a zero-mean prior on the slopes (a ridge penalty), which shrinks them more
    the noisier the group's target is. The result has one row per group with:

    - `observation_count` and `level_count`;
    - one slope per feature, in a column named after the feature;
    - `intercept`, averaged over the observations, and `rmse`.

    Everything except the counts is null where the fit has no unique solution.
    """
    target_index = len(features)
    products_df = _compute_centred_cross_products(
        df, group_cols, [*features, target], levels
    )
    noise_variance = f"({_cross_product_name(target_index, target_index)} + {_MIN_VARIATION}) / observation_count"
    ridge = "0" if prior_stddev is None else f"{noise_variance} / {prior_stddev**2}D"
    matrix_exprs = (
        f"{_cross_product_name(i, j)} + {ridge if i == j < target_index else 0} AS cell_{i}_{j}"
        for i, j in product(range(target_index + 1), repeat=2)
    )
    matrix_df = products_df.selectExpr("*", *matrix_exprs)
    for pivot in range(target_index):
        matrix_df = matrix_df.selectExpr("*", _pivot_or_null(pivot))
        matrix_df = matrix_df.selectExpr(
            *products_df.columns, *_eliminate_pivot(pivot, target_index)
        )

    explained_mean = " + ".join(
        f"cell_{i}_{target_index} * mean_{i}" for i in range(target_index)
    )
    residual_ss = f"cell_{target_index}_{target_index}"
    squared_error = f"IF({residual_ss} <= {_PERFECT_FIT_TOLERANCE} * {_cross_product_name(target_index, target_index)}, 0, {residual_ss})"
    return matrix_df.selectExpr(
        *group_cols,
        "observation_count",
        "level_count",
        *(f"cell_{i}_{target_index} AS {name}" for i, name in enumerate(features)),
        f"mean_{target_index} - ({explained_mean}) AS intercept",
        f"sqrt({squared_error} / observation_count) AS rmse",
    )


def _compute_centred_cross_products(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str],
    levels: Sequence[str],
) -> DataFrame:
    """Compute each group's variable means and cross products, centred within each level."""
    means = {f"mean_{i}": f"avg({name})" for i, name in enumerate(variables)}
    covariances = {
        _cross_product_name(i, j): f"covar_pop({left_col}, {right_col})"
        for (i, left_col), (j, right_col) in combinations_with_replacement(
            enumerate(variables), 2
        )
    }
    level_stats_df = df.groupBy(*group_cols, *levels).agg(
        F.count("*").alias("weight"),
        *(
            F.expr(f"{expression} AS {name}")
            for name, expression in (means | covariances).items()
        ),
    )
    return level_stats_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("observation_count"),
        F.count("*").alias("level_count"),
        *(F.expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in means),
        *(F.expr(f"sum({name} * weight) AS {name}") for name in covariances),
    )


def _pivot_or_null(pivot: int) -> str:
    """Build the SQL for the pivot element. A near-zero pivot becomes null, which nulls the fit."""
    collinearity_threshold = (
        f"{_COLLINEARITY_TOLERANCE} * {_cross_product_name(pivot, pivot)}"
    )
    variance_threshold = f"{_ZERO_VARIANCE_TOLERANCE} * observation_count * (1 + mean_{pivot} * mean_{pivot})"
    diagonal = f"cell_{pivot}_{pivot}"
    return f"IF({diagonal} > greatest({collinearity_threshold}, {variance_threshold}), {diagonal}, NULL) AS divisor"


def _eliminate_pivot(pivot: int, target_index: int) -> Iterator[str]:
    """Yield SQL for the normal-equation entries right of the pivot after one Gauss-Jordan step."""
    for i, j in product(range(target_index + 1), range(pivot + 1, target_index + 1)):
        scaled = f"cell_{pivot}_{j} / divisor"
        value = scaled if i == pivot else f"cell_{i}_{j} - cell_{i}_{pivot} * {scaled}"
        yield f"{value} AS cell_{i}_{j}"


def _cross_product_name(i: int, j: int) -> str:
    return f"product_{min(i, j)}_{max(i, j)}"
