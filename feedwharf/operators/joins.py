"""Skew-aware many-to-one joins that avoid sending all rows of a hot key to one task.

The lookup side is broadcast if it fits within the session's broadcast threshold, avoiding a
shuffle. Otherwise, a sketch identifies the keys that would fill a shuffle partition on their own,
and those keys are salted. Adaptive query execution (AQE) handles any remaining skew. AQE alone is
not enough because it measures compressed bytes, so it misses hot keys whose near-identical rows
compress well.

All joins in this module use null-safe equality.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from feedwharf.functions.text import quoted
from feedwharf.operators.sketches import frequent_shares
from feedwharf.sinks.files import materialize_intermediate

# The lowest relative frequency that Spark's largest sketch can distinguish from zero.
_MIN_DETECTABLE_FREQUENCY = 2e-5
_SKETCHED_ROWS_PER_PARTITION = 1000
_SALTS_PER_PARTITION = 4


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return _skew_aware_join(df, other_df.select(*map(quoted, keys)), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other_df``."""
    return _skew_aware_join(df, other_df.select(*map(quoted, keys)), keys, "left_anti")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df``, joining on ``keys``.

    Use ``how="left"`` to keep unmatched rows.
    """
    return _skew_aware_join(df, lookup_df, keys, how)


def materialise_unless_small(aggregated_df: DataFrame) -> DataFrame:
    """Materialise an aggregate before a join, unless it already fits the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input. Materialising gives its real size.
    """
    return (
        aggregated_df
        if _fits_broadcast(aggregated_df)
        else materialize_intermediate(aggregated_df)
    )


def build_hot_key_lookup(
    df: DataFrame, keys: Sequence[str], value_fn: Callable[[Row], float]
) -> Column:
    """Build a column mapping hot keys to a value rounded up to a power of two, and others to null.

    A key is hot if it would fill a shuffle partition. ``value_fn`` receives its ``approx_rows`` and
    ``approx_share``. These are estimated to within a few percent by a sketch of a thousand rows per
    partition, which stays small regardless of how many tasks contribute to it.
    """
    n_rows = df.count()
    n_partitions = _get_shuffle_partitions(df)
    fraction = min(_SKETCHED_ROWS_PER_PARTITION * n_partitions / max(n_rows, 1), 1.0)
    key_hash = xxhash64(*map(quoted, keys))
    sample_df = df.sample(fraction=fraction, seed=0).select(key_hash.alias("key_hash"))
    min_frequency = max(1 / n_partitions, _MIN_DETECTABLE_FREQUENCY)
    hot_keys_df = frequent_shares(sample_df, "key_hash", min_frequency, tolerance=0.3)
    hashes_by_value = defaultdict(list)
    for key in hot_keys_df.withColumn(
        "approx_rows", F.round(col("approx_share") * n_rows)
    ).collect():
        hashes_by_value[2 ** math.ceil(math.log2(value_fn(key)))].append(key.key_hash)
    cases = [
        when(key_hash.isin(hashes), value) for value, hashes in hashes_by_value.items()
    ]
    return coalesce(*cases, lit(None).cast("int"))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if _fits_broadcast(lookup_df):
        return _join_on(df, lookup_df, keys, how)
    return _join_on(*_salt_hot_keys(df, lookup_df, keys), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return n_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across ``_salt`` values and replicate its lookup row for each."""
    max_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    hot_key_salts = build_hot_key_lookup(
        df, keys, lambda key: key.approx_share * max_salts
    )
    n_salts = coalesce(hot_key_salts, lit(1))
    # The partition ID spreads even identical rows and, unlike a random number, is stable across
    # task retries. Wide columns are excluded because hashing them would prevent column pruning.
    numeric_cols = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, NumericType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *numeric_cols), n_salts).cast("int")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return df.withColumn("_salt", salt), lookup_df.withColumn("_salt", all_salts)


def _join_on(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [equal_null(quoted(key), alias) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
