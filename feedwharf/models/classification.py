"""Linear discriminant analysis (LDA) with support for null predictors.

Like logistic regression, LDA has linear decision boundaries, but it needs only the class means and
covariances. Fitting therefore takes one scan rather than dozens of passes over a cached table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr, lit

from feedwharf.functions.text import quoted
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.sources.rows import from_rows

# Limits the size of the collected sums and broadcast weights, which have a row per null pattern.
MAX_PREDICTORS = 12

# Keeps the weights finite for predictors that are collinear or constant within a class.
_MIN_VARIANCE = 0.01

# Below this ratio of stddev to mean, a predictor is constant apart from floating-point error.
_MIN_RELATIVE_STDDEV = 1e-5


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted LDA model: class sizes, class means and pooled within-class covariances."""

    predictors: Sequence[Column]
    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def add_chances(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array of class probabilities, or null if there was no training data.

        Nulls are not imputed. Each row is scored using only its non-null predictors.
        """
        if not self.sizes.any():
            return df.withColumn("chances", lit(None).cast("array<double>"))
        features = _alias_predictors(self.predictors)
        masks = enumerate(
            _decode_bitmasks(np.arange(2 ** len(features)), len(features))
        )
        weights_df = from_rows(
            df.sparkSession,
            [
                (bitmask, self._weights(observed).tolist())
                for bitmask, observed in masks
            ],
            "_pattern int, _weights array<array<double>>",
        )
        terms = ["1", *(f"coalesce({name}, 0)" for name in features)]
        scores = {
            f"_score_{k}": " + ".join(
                f"_weights[{k}][{i}] * {x}" for i, x in enumerate(terms)
            )
            for k in range(len(self.sizes))
        }
        exp_scores = [
            f"exp({name} - array_max(array({', '.join(scores)})))" for name in scores
        ]
        probabilities = array(
            *(expr(f"{x} / ({' + '.join(exp_scores)})") for x in exp_scores)
        )
        return (
            df.withColumns(features)
            .withColumn("_pattern", _non_null_bitmask(features))
            .join(broadcast(weights_df), "_pattern", "left")
            .withColumns({name: expr(score) for name, score in scores.items()})
            .withColumn("chances", probabilities)
            .drop(*features, *weights_df.columns, *scores)
        )

    def _weights(self, observed: np.ndarray) -> np.ndarray:
        """Compute each class's intercept and coefficients using only the observed predictors."""
        mean = np.average(self.means, axis=0, weights=self.sizes)
        offsets = self.means - mean
        between_class_variance = np.average(offsets**2, axis=0, weights=self.sizes)
        stddev = np.sqrt(np.abs(np.diag(self.covariances)) + between_class_variance)
        usable = observed & (stddev > _MIN_RELATIVE_STDDEV * np.abs(mean))
        scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=usable)

        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariances * np.outer(scale, scale)
        )
        precision = (
            eigenvectors / np.maximum(eigenvalues, _MIN_VARIANCE)
        ) @ eigenvectors.T
        coefficients = offsets @ (precision * np.outer(scale, scale))
        with np.errstate(divide="ignore"):
            intercepts = np.log(self.sizes) - (coefficients * (mean + offsets / 2)).sum(
                axis=1
            )
        return np.column_stack([intercepts, coefficients])


def fit_discriminant(
    df: DataFrame, label: Column, n_classes: int, predictors: Sequence[Column]
) -> DiscriminantModel:
    """Fit an LDA model on the rows whose ``label`` is between 0 and ``n_classes - 1``."""
    if len(predictors) > MAX_PREDICTORS:
        raise ValueError(
            f"a model takes up to {MAX_PREDICTORS} predictors, not {len(predictors)}"
        )
    features = _alias_predictors(predictors)
    products = [
        f"{left} * {right}"
        for left, right in combinations_with_replacement(features, 2)
    ]
    sums = [expr(f"coalesce(sum({term}), 0)") for term in ["1", *features, *products]]
    stats_df = (
        df.withColumns({**features, "_label": label.cast("int")})
        .filter(col("_label").between(0, n_classes - 1))
        .groupBy("_label", _non_null_bitmask(features))
        .agg(*sums)
    )
    stats = np.array(sorted(stats_df.collect()), dtype=float).reshape(
        -1, len(stats_df.columns)
    )
    moments = [
        _compute_moments(stats[stats[:, 0] == k, 1:], len(features))
        for k in range(n_classes)
    ]
    sizes, means, covariances = map(np.array, zip(*moments))
    # If a predictor is always null in a class, fall back to the other classes' pooled moments.
    means = np.where(np.isnan(means), _pool_moments(means, sizes), means)
    return DiscriminantModel(
        predictors, sizes, means, _pool_moments(covariances, sizes)
    )


def fit_target_encoding(df: DataFrame, category_col: str, target: Column) -> DataFrame:
    """Target-encode a column: per category, the ``share`` of rows where ``target`` is true.

    Laplace smoothing shrinks rare categories towards 0.5. When the result is joined to other data,
    unseen categories get null and are treated as missing.
    """
    smoothed_rate = (count_if("_outcome") + 1) / (count("*") + 2)
    train_df = df.select(quoted(category_col), target.alias("_outcome")).dropna()
    return materialize_intermediate(
        train_df.groupBy(quoted(category_col)).agg(smoothed_rate.alias("share"))
    )


def _alias_predictors(predictors: Sequence[Column]) -> dict[str, Column]:
    return {
        f"_x{i}": predictor.cast("double") for i, predictor in enumerate(predictors)
    }


def _non_null_bitmask(columns: Iterable[str]) -> Column:
    """Build a bitmask with one bit set for each non-null column."""
    bits = [
        f"IF({name} IS NULL, 0, {1 << position})"
        for position, name in enumerate(columns)
    ]
    return expr(" + ".join(bits))


def _decode_bitmasks(bitmasks: np.ndarray, n_predictors: int) -> np.ndarray:
    """Decode each bitmask into a row of booleans marking the non-null predictors."""
    return (bitmasks.astype(int)[:, None] >> np.arange(n_predictors)) & 1 == 1


def _compute_moments(
    stats: np.ndarray, n_predictors: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute one class's size, means and covariances, using pairwise deletion for nulls.

    Each row of ``stats`` holds a non-null bitmask and its row count, sums and sums of products.
    """
    observed = _decode_bitmasks(stats[:, 0], n_predictors)
    counts = stats[:, 1]
    sums, upper_triangle = np.hsplit(stats[:, 2:], [n_predictors])
    products = np.zeros((n_predictors, n_predictors))
    rows, columns = np.triu_indices(n_predictors)
    products[rows, columns] = products[columns, rows] = upper_triangle.sum(axis=0)
    pairwise_counts = (observed.T * counts) @ observed
    with np.errstate(invalid="ignore"):
        pairwise_means = sums.T @ observed / pairwise_counts
        covariances = products / pairwise_counts - pairwise_means * pairwise_means.T
    return counts.sum(), np.diag(pairwise_means), covariances


def _pool_moments(moments: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Average each moment, weighted by class size, ignoring missing values; 0 if all are missing."""
    return np.ma.average(np.ma.masked_invalid(moments), axis=0, weights=sizes).filled(0)
