"""Aggregate by high-cardinality keys while bounding the number of keys per task.

Spark runs a map-side partial aggregation before the shuffle. With few duplicates, this saves
nothing and holds the task's entire input in memory, at many times its compressed size. This module
repartitions by key first, deriving the partition count from the row count. Only hot keys, which
would overload a single task, still use map-side aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedwharf.functions.text import quoted
from feedwharf.operators.joins import build_hot_key_lookup

ROWS_PER_TASK_CONF = "spark.feedwharf.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 2_000_000


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)``, where ``aggregate`` must process each key independently.

    ``df`` is scanned more than once, so materialise it first if it is expensive to compute.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    n_partitions = math.ceil(df.count() / rows_per_task)
    if n_partitions <= 1:
        return aggregate(df)
    is_hot_key = build_hot_key_lookup(df, keys, lambda key: 1).isNotNull()
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    repartitioned_df = df.filter(~is_hot_key).repartition(
        n_partitions, *map(quoted, keys)
    )
    return aggregate(repartitioned_df).union(aggregate(df.filter(is_hot_key)))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows using ``reduce_by_key``."""
    return reduce_by_key(df, df.columns, lambda subset_df: subset_df.distinct())
