"""A catalog of named datasets that decouples jobs from storage locations and formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwharf import storage
from feedwharf.errors import UnknownDatasetError
from feedwharf.feeds import Feed, Options
from feedwharf.sources.files import read_files
from feedwharf.sources.records import ParseMode, load_feed


@dataclass(frozen=True)
class FeedDataset:
    """A dataset backed by the files of a declared feed."""

    location: str
    feed: Feed
    mode: ParseMode = ParseMode.PERMISSIVE

    def load(self, spark: SparkSession) -> DataFrame:
        return load_feed(spark, self.location, self.feed, self.mode)


@dataclass(frozen=True)
class FileDataset:
    """A generic file dataset: Parquet, plain text, or JSON and CSV with an inferred schema."""

    location: str
    file_format: str = "parquet"
    schema: StructType | str | None = None
    options: Options = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        return read_files(
            spark, self.location, self.file_format, self.schema, **self.options
        )


@dataclass(frozen=True)
class Catalog:
    """A fixed registry of named input datasets."""

    datasets: Mapping[str, FeedDataset | FileDataset]

    @property
    def names(self) -> list[str]:
        return sorted(self.datasets)

    def resolve(self, spark: SparkSession, name: str) -> FeedDataset | FileDataset:
        """Look up a dataset by ``name``. Raises if it is unknown or its location does not exist."""
        if name not in self.datasets:
            raise UnknownDatasetError(
                f"no data set {name!r}; known are {', '.join(self.names)}"
            )
        storage.require_exists(spark, self.datasets[name].location)
        return self.datasets[name]

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return self.resolve(spark, name).load(spark)
