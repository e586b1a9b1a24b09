"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from feedwharf.functions.text import quoted

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# With k counters over n values, a sketch overestimates a count by at most this factor times n / k.
_SKETCH_ERROR_FACTOR = 3
_MERGE_GROUPS = 100


def group_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return the exact ``n_values`` and one column per named approximate quantile for each group.

    Each quantile is one of the group's values, with a rank within ``rank_error`` times
    ``n_values`` of the true rank. Rows with a null group or value are excluded.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_cols = [
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        df.filter(isnotnull(group_col) & isnotnull(value_col))
        .groupBy(group_col)
        .agg(count("*").alias("n_values"), estimates.alias("_estimates"))
        .select(group_col, "n_values", *quantile_cols)
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null values.

    Builds a Misra-Gries sketch in a single scan, so the long tail is never shuffled. There are no
    false negatives. ``approx_rows`` never underestimates, and overestimates by at most a tenth of
    ``min_share`` times the non-null count.
    """
    return frequent_shares(df, column, min_share, tolerance=0.1).drop("approx_share")


def frequent_shares(
    df: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return ``frequent_values`` with an ``approx_share`` accurate to ``tolerance * min_share``."""
    max_frequent = math.ceil(1 / min_share)
    n_counters = round(_SKETCH_ERROR_FACTOR / tolerance) * max_frequent
    sketches_df = _group_for_merge(df.filter(isnotnull(quoted(column)))).agg(
        count("*").alias("n_values"),
        expr(f"approx_top_k_accumulate({quoted(column)}, {n_counters}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {2 * max_frequent})"
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no groups.
    return (
        sketches_df.groupBy(lit("all"))
        .agg(F.sum("n_values").alias("n_values"), expr(top_k_expr).alias("top"))
        .select("n_values", inline("top"))
        .select(
            col("item").alias(column),
            col("count").alias("approx_rows"),
            (col("count") / col("n_values")).alias("approx_share"),
        )
        .filter(col("approx_share") >= min_share)
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``n_values`` and its HyperLogLog estimate ``approx_distinct``."""
    hash_exprs, partial_aggs, final_aggs = [], [], []
    for index, name in enumerate(df.columns):
        # Hash first: the sketch doesn't support every type and would skip empty strings.
        hash_exprs.append(
            f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)})) AS hash_{index}"
        )
        partial_aggs += [
            expr(f"count(hash_{index}) AS n_{index}"),
            expr(
                f"hll_sketch_agg(hash_{index}, {_DISTINCT_SKETCH_BITS}) AS sketch_{index}"
            ),
        ]
        final_aggs.append(
            struct(
                lit(name).alias("column_name"),
                expr(f"coalesce(sum(n_{index}), 0) AS n_values"),
                expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch_{index})) AS approx_distinct"
                ),
            )
        )
    sketches_df = _group_for_merge(df.selectExpr(*hash_exprs)).agg(*partial_aggs)
    return sketches_df.agg(array(*final_aggs).alias("totals")).select(inline("totals"))


def _group_for_merge(df: DataFrame) -> GroupedData:
    """Bucket rows by partition ID so that no single task has to merge every sketch."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
