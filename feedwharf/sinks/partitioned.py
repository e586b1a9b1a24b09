"""A versioned table that supports atomic replacement of individual partitions."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedwharf import storage
from feedwharf.sinks.layout import files_behind
from feedwharf.sinks.versioned import Version, VersionedTable

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table partitioned by a nullable integer column.

    The first version contains all partitions; later versions contain only those they replace.
    Existing files are never modified, so a job that fails midway leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        self._versions = VersionedTable(spark, path)
        self.spark = spark
        self.column = column

    def exists(self) -> bool:
        return self._versions.n_versions() > 0

    def create(self, df: DataFrame) -> None:
        self.commit(self._stage(df, None))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest.

        Filtering on the partition column enables partition pruning.
        """
        return reduce(DataFrame.unionByName, self._scans(version))

    def files(self, version: Version | None = None) -> DataFrame:
        """List a version's data files: partition, ``file_path``, ``n_bytes`` and ``n_rows``."""
        listings = (files_behind(scan, [self.column]) for scan in self._scans(version))
        return reduce(DataFrame.unionByName, listings)

    def is_among(self, values: Collection[int | None]) -> Column:
        """Return a null-safe predicate matching rows in the given partitions."""
        non_null_values = [value for value in values if value is not None]
        column = col(self.column)
        return when(column.isNull(), None in values).otherwise(
            column.isin(non_null_values)
        )

    def replace_partitions(self, values: Sequence[int | None], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table."""
        self.commit(self.stage_partitions(values, df))

    def stage_partitions(
        self, values: Sequence[int | None], df: DataFrame, **options: object
    ) -> Version:
        """Write replacement partitions without committing. ``options`` go to Spark's writer."""
        latest = self._versions.latest()
        staged = self._stage(df, latest, **options)
        partition_versions = _get_partition_versions(latest) | dict.fromkeys(
            values, staged.number
        )
        return replace(staged, mark=json.dumps(list(partition_versions.items())))

    def commit(self, version: Version) -> None:
        self._versions.commit(version)

    def superseded_folders(self) -> list[str]:
        """List the partition directories referenced only by earlier versions."""
        folders = (
            f"{self._versions.folder(number)}/{self.column}={_NULL_PARTITION_NAME if key is None else key}"
            for key, last_version in _get_partition_versions(
                self._versions.latest()
            ).items()
            for number in range(last_version)
        )
        return [folder for folder in folders if storage.exists(self.spark, folder)]

    def _stage(
        self, df: DataFrame, previous: Version | None, **options: object
    ) -> Version:
        return self._versions.stage(
            df, previous, append=True, partition_by=[self.column], **options
        )

    def _scans(self, version: Version | None) -> Iterator[DataFrame]:
        """Yield a scan of each directory a version references, filtered to active partitions."""
        version = version or self._versions.current()
        partition_versions = _get_partition_versions(version)
        yield self._written_by(0, version).filter(~self.is_among(partition_versions))
        for number in sorted(set(partition_versions.values())):
            active = [
                key for key, latest in partition_versions.items() if latest == number
            ]
            yield self._written_by(number, version).filter(self.is_among(active))

    def _written_by(self, number: int, version: Version) -> DataFrame:
        source_version = (
            version if number == version.number else self._versions.version(number)
        )
        return self._versions.read(replace(source_version, base=number))


def _get_partition_versions(version: Version | None) -> dict[int | None, int]:
    """Map each replaced partition to the number of the version that last replaced it."""
    return dict(json.loads(version.mark)) if version and version.mark else {}
