"""Ordinary least squares regression in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def fit_least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> Column:
    """Fit ``target`` with an intercept, and return the prediction as a column expression.

    Target and predictors are SQL expressions. Rows where any is null are excluded from training.
    The prediction is null if any predictor is null or if there were no training rows.

    Spark aggregates the table to means and covariances. Solving from those stays exact for constant
    or collinear predictors, where MLlib's solver falls back to an approximation.
    """
    terms = [f"double({term})" for term in (*predictors, target)]
    means_sql = ", ".join(f"avg({term})" for term in terms)
    covariances_sql = ", ".join(
        f"covar_pop({x}, {y})" for x in terms[:-1] for y in terms
    )
    train_df = df.filter(" AND ".join(f"{term} IS NOT NULL" for term in terms))
    n_rows, means, flat_covariances = train_df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    ).first()
    if not n_rows:
        return lit(None).cast("double")

    covariances = np.reshape(flat_covariances, (len(predictors), len(terms)))
    prediction = lit(means[-1])
    for term, mean, coef in zip(
        terms, means, _solve_coefficients(covariances[:, :-1], covariances[:, -1])
    ):
        prediction += (expr(term) - mean) * coef
    return prediction


def _solve_coefficients(cov_xx: np.ndarray, cov_xy: np.ndarray) -> list[float]:
    # Standardise so that differences in scale are not mistaken for collinearity.
    stddev = np.sqrt(np.diag(cov_xx))
    stddev[stddev == 0] = 1
    correlations = cov_xx / np.outer(stddev, stddev)
    scaled_coefficients = np.linalg.lstsq(correlations, cov_xy / stddev, rcond=1e-12)[0]
    return (scaled_coefficients / stddev).tolist()
