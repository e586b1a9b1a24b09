"""Order rows within each key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from feedwharf.functions.text import quoted
from feedwharf.operators.joins import lookup_join, materialise_unless_small
from feedwharf.sinks.files import materialize_intermediate


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add a 1-based ``position`` and the ``previous`` and ``next`` ``value`` within each key.

    Equivalent to ``row_number``, ``lag`` and ``lead``, but avoids putting a hot key in a single
    window partition. The data is range-partitioned, and only a summary per key and range is
    exchanged across partition boundaries. ``order_by`` must have no ties within a key.
    """
    key_cols = list(map(quoted, keys))
    order_cols = list(map(quoted, order_by))
    partitioned_df = df.repartitionByRange(*key_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize_intermediate(partitioned_df)
    key_window = Window.partitionBy(*key_cols).orderBy("_range")
    row_count = count("*")
    boundaries_df = partitioned_df.groupBy(*key_cols, "_range").agg(
        count("*").over(Window.partitionBy(*key_cols)).alias("_n_parts"),
        (F.sum(row_count).over(key_window) - row_count).alias("_n_before"),
        lag(max_by(value, struct(*order_cols))).over(key_window).alias("_before"),
        lead(min_by(value, struct(*order_cols))).over(key_window).alias("_after"),
    )
    range_window = Window.partitionBy(*key_cols, "_range").orderBy(*order_cols)
    split_keys_df = materialise_unless_small(boundaries_df.filter("_n_parts > 1"))
    return lookup_join(partitioned_df, split_keys_df, [*keys, "_range"], "left").select(
        *map(quoted, df.columns),
        (zeroifnull("_n_before") + row_number().over(range_window)).alias("position"),
        call_function("lag", value, lit(1), "_before")
        .over(range_window)
        .alias("previous"),
        call_function("lead", value, lit(1), "_after").over(range_window).alias("next"),
    )
