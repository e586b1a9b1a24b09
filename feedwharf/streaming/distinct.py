"""Deduplicate a stream, emitting each distinct row once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from feedwharf.functions.text import quoted
from feedwharf.sinks.versioned import VersionedTable
from feedwharf.streaming.sinks import append_to_table

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_distinct(
    stream: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each row to ``table``, using null-safe equality.

    Duplicates can arrive at any time, so state never expires. It is stored off-heap in RocksDB
    unless the session configures another state store. The number of state partitions is fixed by
    the session's shuffle partition count when the query first starts.
    """
    spark = stream.sparkSession
    with _override_settings(
        spark, {_STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB)}
    ):
        return append_to_table(_deduplicate_stream(stream), table, interval)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Return the distinct rows not seen in earlier micro-batches. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. ``current_timestamp()`` is constant within a micro-batch and
    unchanged when that batch is replayed.
    """
    columns = [quoted(name) for name in stream.columns]
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _override_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
