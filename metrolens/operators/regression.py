"""Standardization, correlation and linear regression using moments aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is treated as collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rescale columns to mean 0 and population standard deviation 1. Nulls and constant columns become 0."""
    moments = [
        F.struct(
            F.avg(name).alias("mean"),
            F.when(_is_non_constant(name), F.stddev_pop(name)).alias("spread"),
        ).alias(name)
        for name in columns
    ]
    z_scores = {
        name: F.coalesce(
            F.try_divide(F.col(name) - F.col(f"_of.{name}.mean"), f"_of.{name}.spread"),
            F.lit(0.0),
        )
        for name in columns
    }
    return (
        df.withColumn("_of", df.agg(F.struct(*moments)).scalar())
        .withColumns(z_scores)
        .drop("_of")
    )


def _is_non_constant(name: str) -> Column:
    # Compare min and max because floating-point error can give a constant column a tiny nonzero variance.
    return F.min(name) != F.max(name)


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant. Expects non-null pairs."""
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def fit_least_squares(
    df: DataFrame,
    outcome_col: str,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
    ridge: float = 0.0,
) -> DataFrame:
    """Regress ``outcome_col`` on ``feature_cols`` with an intercept, per group. These columns must be non-null.

    Returns ``cases``, ``intercept``, a ``slopes`` array and ``r_squared``; all but ``cases`` are null if there is
    no unique solution. ``ridge`` is an L2 penalty added to each feature's variance, which makes the solution unique.
    """
    columns = [*feature_cols, outcome_col]
    num_features = len(feature_cols)

    def covariance(row: int, column: int) -> Column:
        cov = F.covar_pop(columns[min(row, column)], columns[max(row, column)])
        return cov + ridge if row == column else cov

    moments = df.groupBy(*by).agg(
        F.count("*").alias("cases"),
        F.array(*map(F.avg, feature_cols)).alias("means"),
        F.avg(outcome_col).alias("outcome_mean"),
        F.when(_is_non_constant(outcome_col), F.var_pop(outcome_col)).alias(
            "outcome_variance"
        ),
        F.array(
            *[
                F.array(*[covariance(i, j) for j in range(num_features + 1)])
                for i in range(num_features)
            ]
        ).alias("equations"),
    )

    def eliminate(equations: Column, pivot_idx: Column) -> Column:
        tolerance = _COLLINEARITY_TOLERANCE * F.col("equations")[pivot_idx][
            pivot_idx
        ] + F.pow(_COLLINEARITY_TOLERANCE * F.col("means")[pivot_idx], 2)
        pivot = F.when(
            equations[pivot_idx][pivot_idx] > tolerance, equations[pivot_idx][pivot_idx]
        )
        pivot_row = F.transform(equations[pivot_idx], lambda x: x / pivot)
        return F.transform(
            equations,
            lambda row, i: F.when(i == pivot_idx, pivot_row).otherwise(
                F.zip_with(row, pivot_row, lambda x, y: x - row[pivot_idx] * y)
            ),
        )

    def get_rhs(equations: Column) -> Column:
        return F.transform(equations, lambda row: row[num_features])

    solved = F.aggregate(
        F.sequence(F.lit(0), F.lit(num_features - 1)), F.col("equations"), eliminate
    )
    slopes = F.col("slopes")
    return moments.withColumn("slopes", get_rhs(solved)).select(
        *by,
        "cases",
        (F.col("outcome_mean") - dot(slopes, F.col("means"))).alias("intercept"),
        slopes,
        F.try_divide(
            dot(slopes, get_rhs(F.col("equations"))), "outcome_variance"
        ).alias("r_squared"),
    )
