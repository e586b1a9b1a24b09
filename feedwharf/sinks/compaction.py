"""Compact the small files of a partitioned table without a shuffle.

Partitions are rewritten, verified and committed in batches of one partition per core, so an
interrupted job keeps its completed batches and readers never see a row twice. Old files are not
deleted, since a reader may still be using them. The table's ``superseded_folders`` lists what a
retention job can delete.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, lit, max_by

from feedwharf.errors import ConvergenceError, VerificationError
from feedwharf.operators.compare import fingerprints_match
from feedwharf.operators.rows import union_by_position
from feedwharf.sinks.partitioned import PartitionedTable
from feedwharf.sinks.versioned import Version

TARGET_BYTES = 128 * 2**20

_MAX_ATTEMPTS = 5

# A row group cannot be split between tasks, so a large file needs several to be read in parallel.
_WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20}


class PartitionStats(NamedTuple):
    """File count and total size of a partition, plus the size and row count of its largest file."""

    value: int | None
    n_files: int
    n_bytes: int
    largest_bytes: int
    largest_rows: int

    def is_compact(self, target_bytes: int) -> bool:
        """Check whether the partition's file sizes are close enough to the target.

        The average size, with one file left out of the count, must be at least a quarter of the
        target, and no file may exceed twice the target.
        """
        meets_min_avg_size = (self.n_files - 1) * target_bytes <= 4 * self.n_bytes
        return meets_min_avg_size and self.largest_bytes <= 2 * target_bytes


def compact(table: PartitionedTable, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the partitions that need compaction, leaving the others untouched."""
    partitions = find_partitions_to_compact(table, target_bytes)
    n_cores = table.spark.sparkContext.defaultParallelism
    for start in range(0, len(partitions), n_cores):
        batch = partitions[start : start + n_cores]
        try:
            table.commit(_stage_batch(table, batch, target_bytes))
        except ConvergenceError:
            # A write has one maxRecordsPerFile, which cannot suit every row width, so retry each
            # partition separately.
            if len(batch) == 1:
                raise
            for partition in batch:
                table.commit(stage_compaction(table, partition, target_bytes))


def find_partitions_to_compact(
    table: PartitionedTable, target_bytes: int
) -> list[PartitionStats]:
    """Return the partitions that need compaction, sorted by descending file count."""
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    partitions = (
        stats
        for stats in _collect_partition_stats(table, table.files())
        if not stats.is_compact(target_bytes)
    )
    return sorted(partitions, key=lambda stats: -stats.n_files)


def stage_compaction(
    table: PartitionedTable, partition: PartitionStats, target_bytes: int
) -> Version:
    """Write and verify the compacted files of one partition without committing them.

    Estimates based on small files overstate the compacted size. If the estimate is far off, the
    write is retried using the file sizes from the previous attempt.

    Raises:
        ConvergenceError: If the target size cannot be met, e.g. when a single row is too large.
        VerificationError: If the compacted rows differ from the original rows.
    """
    return _stage_batch(table, [partition], target_bytes)


def _stage_batch(
    table: PartitionedTable, batch: Sequence[PartitionStats], target_bytes: int
) -> Version:
    estimates = {partition.value: partition for partition in batch}
    partition_values = list(estimates)
    partition_filter = table.is_among(estimates)
    source_df = table.read().filter(partition_filter)
    for _ in range(_MAX_ATTEMPTS):
        rows_per_byte = min(
            stats.largest_rows / stats.largest_bytes for stats in estimates.values()
        )
        staged = table.stage_partitions(
            partition_values,
            _repartition_by_target_size(
                source_df, table.column, estimates.values(), target_bytes
            ),
            maxRecordsPerFile=math.ceil(1.5 * target_bytes * rows_per_byte),
            **_WRITE_OPTIONS,
        )
        if not fingerprints_match(
            source_df, table.read(staged).filter(partition_filter)
        ):
            raise VerificationError(
                f"compacting {table.column} in {partition_values} changed its rows"
            )
        staged_stats = _collect_partition_stats(
            table, table.files(staged).filter(partition_filter)
        )
        unconverged = {
            stats.value: stats
            for stats in staged_stats
            if not stats.is_compact(target_bytes)
        }
        if not unconverged:
            return staged
        estimates |= unconverged
    raise ConvergenceError(
        f"{table.column} in {[*unconverged]} fits no files of {target_bytes} bytes"
    )


def _repartition_by_target_size(
    df: DataFrame,
    column: str,
    partitions: Collection[PartitionStats],
    target_bytes: int,
) -> DataFrame:
    """Coalesce each table partition to one task per target-sized file and union the results."""

    def coalesce_partition(partition: PartitionStats) -> DataFrame:
        partition_df = df.filter(equal_null(column, lit(partition.value)))
        return partition_df.coalesce(math.ceil(partition.n_bytes / target_bytes))

    # Spark runs a union as one task if every input has a single partition. Adding an input with
    # zero partitions prevents that.
    spark = df.sparkSession
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema)
    return union_by_position(*map(coalesce_partition, partitions), empty_df)


def _collect_partition_stats(
    table: PartitionedTable, files_df: DataFrame
) -> list[PartitionStats]:
    agg_exprs = (
        count("*"),
        F.sum("n_bytes"),
        F.max("n_bytes"),
        max_by("n_rows", "n_bytes"),
    )
    return [
        PartitionStats(*row)
        for row in files_df.groupBy(table.column).agg(*agg_exprs).collect()
    ]
