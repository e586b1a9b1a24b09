"""Reproducible stratified sampling in which every stratum is represented."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from feedwharf.functions.digests import row_hash
from feedwharf.functions.text import quoted
from feedwharf.operators.joins import lookup_join
from feedwharf.sinks.files import materialize_intermediate

_RANDOM_BITS = 52
_BUCKET_BITS = 10
_DUPLICATES_PER_CHUNK = 10_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, without replacement.

    Each row is hashed from the seed, its values and its index among its duplicates. The same rows
    therefore give the same sample, regardless of row order or file layout.

    The rows with the lowest hashes are kept. The threshold comes from a histogram of at most 1,024
    buckets per stratum, so no stratum is sorted or shuffled to a single task. Only the bucket
    containing the threshold is interpolated: every stratum yields at least one row, and a stratum
    of n rows typically misses its target size by less than sqrt(n / 4,096).
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    numbered_df = _number_duplicates(df)
    sample_hash = xxhash64(expr(row_hash(df.columns, seed)), "_copy_no")
    hashed_df = numbered_df.withColumn(
        "_draw", shiftrightunsigned(sample_hash, 64 - _RANDOM_BITS)
    )
    with_threshold_df = lookup_join(
        hashed_df,
        materialize_intermediate(_compute_thresholds(hashed_df, strata, fraction)),
        strata,
    )
    return with_threshold_df.filter("_draw <= _cut_off").select(
        *map(quoted, df.columns)
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``_copy_no`` column that distinguishes duplicate rows.

    Duplicates are counted and then regenerated in chunks, so a heavily duplicated row can't skew
    a single task.
    """
    counts_df = materialize_intermediate(
        df.groupBy(*map(quoted, df.columns)).agg(expr("count(*) _n"))
    )
    chunks_df = counts_df.withColumn("_first", lit(1))
    chunk_starts = sequence(
        lit(1 + _DUPLICATES_PER_CHUNK), "_n", lit(_DUPLICATES_PER_CHUNK)
    )
    extra_chunks_df = counts_df.filter(col("_n") > _DUPLICATES_PER_CHUNK).withColumn(
        "_first", explode(chunk_starts)
    )
    if not extra_chunks_df.isEmpty():
        chunks_df = chunks_df.union(
            extra_chunks_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
    copy_numbers = sequence(
        "_first", least(col("_first") + _DUPLICATES_PER_CHUNK - 1, "_n")
    )
    return chunks_df.withColumn("_copy_no", explode(copy_numbers))


def _compute_thresholds(
    hashed_df: DataFrame, strata: Sequence[str], fraction: float
) -> DataFrame:
    bucket = shiftright("_draw", _RANDOM_BITS - _BUCKET_BITS).alias("_bucket")
    histogram_df = hashed_df.groupBy(*strata, bucket).agg(
        count("*").alias("_size"),
        F.min("_draw").alias("_low"),
        F.max("_draw").alias("_high"),
    )
    stratum_window = Window.partitionBy(*strata)
    target_size = ceil(
        F.sum("_size").over(stratum_window) * lit(Decimal(str(fraction)))
    )
    preceding_count = F.sum("_size").over(stratum_window.orderBy("_bucket")) - col(
        "_size"
    )
    threshold_expr = (
        "_low + (_high - _low) * ((_wanted - 1) / greatest(_size - 1, 1)) AS _cut_off"
    )
    return (
        histogram_df.withColumn("_wanted", target_size.cast("bigint") - preceding_count)
        .filter("_wanted BETWEEN 1 AND _size")
        .select(*strata, expr(threshold_expr))
    )
