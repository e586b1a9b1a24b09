"""Streaming sinks that write each micro-batch exactly once.

Without an ``interval``, a query processes all available data and stops, which suits scheduled jobs.
With a trigger interval such as ``"1 minute"``, it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwharf.sinks.versioned import MergedTable, VersionedTable


def append_to_folder(
    stream: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append to a Parquet directory. Its Spark metadata log hides files from failed attempts."""
    writer = _build_writer(stream, path, interval).format("parquet")
    return writer.start(path, partitionBy=list(partition_by) or None)


def append_to_table(
    stream: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new or updated rows as one version of ``table``."""
    return _commit_each_batch(stream, table, table.append, interval)


def merge_into_table(
    stream: DataFrame, table: MergedTable, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into ``table``.

    The table is the only state, so no watermark is needed and late data is never dropped.
    """
    return _commit_each_batch(stream, table.versions, table.merge, interval)


def _commit_each_batch(
    stream: DataFrame,
    table: VersionedTable,
    commit: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Commit micro-batch n as version n. The stream must be the table's only writer."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.n_versions():
            commit(batch_df)
        else:
            # Already committed, but Spark must still process the batch to update its state store.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = _build_writer(stream, table.path, interval).outputMode("update")
    return writer.foreachBatch(commit_batch).start()


def _build_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    # Keep the checkpoint inside the output directory so both are moved or reset together.
    writer = stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)
