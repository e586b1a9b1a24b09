"""K-means with quantile-based initialisation that stops when cluster assignments stabilise.

MLlib initialises randomly and tests convergence on centroid movement. Initialising from quantile
buckets of one feature makes the result reproducible, and each iteration can only improve on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
)

from feedwharf.errors import ConvergenceError
from feedwharf.functions.text import quoted

# Coordinates keyed by scaled feature column name.
Centroid = Mapping[str, float]

# Squared distances below this are just floating-point error from computing a mean.
_SQUARED_DISTANCE_EPSILON = 1e-18


class _Cluster(NamedTuple):
    label: int
    n_rows: int
    n_newcomers: int
    centre: Centroid


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    order_by: str,
    n_segments: int,
    tolerance: float = 0.005,
    max_iter: int = 10_000,
) -> DataFrame:
    """Drop rows with null features and add each remaining row's cluster as ``segment``.

    Features are scaled to unit variance, and constant features are ignored. Clusters are numbered
    from 1 by their mean of ``order_by``, which must be a feature. No cluster is empty unless there
    are too few distinct points. Each iteration is one aggregation returning a row per cluster.
    Iteration stops once the fraction of rows that would be reassigned is at most ``tolerance``.

    Raises:
        ConvergenceError: If this takes more than ``max_iter`` iterations, which can only happen
            when rounding errors make assignments oscillate.
    """
    scaled_cols = [f"_scaled_{i}" for i in range(len(feature_cols))]
    non_null_df = df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in feature_cols)
    )
    scaled_df = _standardise(non_null_df, dict(zip(scaled_cols, feature_cols)))
    order_col = scaled_cols[feature_cols.index(order_by)]
    initial_df = _with_quantile_bucket(scaled_df, order_col, n_segments)
    labelled_df, clusters = _run_kmeans(
        initial_df, scaled_cols, n_segments, tolerance, max_iter
    )

    clusters.sort(key=lambda cluster: cluster.centre[order_col])
    sorted_labels = lit([cluster.label for cluster in clusters]).cast("array<int>")
    cluster_id = array_position(sorted_labels, col("_label")).cast("int")
    return labelled_df.withColumn("segment", cluster_id).drop(*scaled_cols, "_label")


def _standardise(df: DataFrame, features_by_alias: Mapping[str, str]) -> DataFrame:
    """Add a copy of each feature scaled to unit variance."""
    stddevs = df.agg(
        *(stddev_pop(quoted(name)) for name in features_by_alias.values())
    ).first()
    scaled = {
        alias: col(quoted(name)) * (1 / stddev if stddev else 0.0)
        for (alias, name), stddev in zip(features_by_alias.items(), stddevs)
    }
    return df.withColumns(scaled)


def _with_quantile_bucket(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Add ``_label``, the 1-based quantile bucket of ``column``."""
    quantiles = [bucket / n_buckets for bucket in range(1, n_buckets + 1)]
    bounds = df.agg(percentile_approx(column, quantiles)).first()[0] or []
    exceeds_bound = [(col(column) > bound).cast("int") for bound in bounds[:-1]]
    return df.withColumn("_label", sum(exceeds_bound, lit(1)))


def _run_kmeans(
    df: DataFrame,
    scaled_cols: Sequence[str],
    n_segments: int,
    tolerance: float,
    max_iter: int,
) -> tuple[DataFrame, list[_Cluster]]:
    """Update ``_label`` until convergence, and return the labelled rows and their clusters."""
    labelled_df = df
    clusters = _summarise_clusters(
        df.withColumn("_nearest", col("_label")), scaled_cols
    )
    if not clusters:
        return labelled_df, clusters
    n_rows = sum(cluster.n_rows for cluster in clusters)
    for _ in range(max_iter):
        centroids = _reseed_empty_clusters(
            df, [cluster.centre for cluster in clusters], n_segments
        )
        updated = _summarise_clusters(
            _with_nearest_centroid(labelled_df, centroids, "_nearest"), scaled_cols
        )
        n_reassigned = sum(cluster.n_newcomers for cluster in updated)
        if len(centroids) == len(clusters) and n_reassigned <= tolerance * n_rows:
            return labelled_df, clusters
        labelled_df, clusters = _with_nearest_centroid(df, centroids, "_label"), updated
    raise ConvergenceError(f"the segments had not settled after {max_iter} passes")


def _summarise_clusters(df: DataFrame, scaled_cols: Sequence[str]) -> list[_Cluster]:
    """Aggregate clusters by ``_nearest``. ``n_newcomers`` counts rows whose ``_label`` differs."""
    summary_df = df.groupBy("_nearest").agg(
        count("*"),
        expr("count_if(_nearest != _label)"),
        expr(f"array({', '.join(f'avg({name})' for name in scaled_cols)})"),
    )
    return [
        _Cluster(label, n_rows, n_reassigned, dict(zip(scaled_cols, means)))
        for label, n_rows, n_reassigned, means in sorted(summary_df.collect())
    ]


def _reseed_empty_clusters(
    df: DataFrame, centroids: list[Centroid], n_segments: int
) -> list[Centroid]:
    """Reseed empty clusters at the point farthest from all centroids, while distinct ones remain."""
    scaled_cols = list(centroids[0])
    while len(centroids) < n_segments:
        min_distance = (
            f"array_min(array({', '.join(map(_squared_distance, centroids))})) AS _gap"
        )
        farthest = (
            df.selectExpr(min_distance, *scaled_cols)
            .orderBy(desc("_gap"), *scaled_cols)
            .first()
        )
        if farthest["_gap"] <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, {name: farthest[name] for name in scaled_cols}]
    return centroids


def _with_nearest_centroid(
    df: DataFrame, centroids: Sequence[Centroid], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based index of each row's nearest centroid."""
    distances = expr(f"array({', '.join(map(_squared_distance, centroids))})")
    return (
        df.withColumn("_distances", distances)
        .withColumn(
            output_col, expr("int(array_position(_distances, array_min(_distances)))")
        )
        .drop("_distances")
    )


def _squared_distance(centre: Centroid) -> str:
    deltas = [f"({name} - {value!r}D)" for name, value in centre.items()]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)
