"""Streaming tables updated incrementally from the line archives as deliveries arrive.

Each table provides ``start``, which consumes streams of archived lines, and ``read``, which returns
its current contents. Results are independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, try_divide
from pyspark.sql.streaming import StreamingQuery

from feedwharf.feeds import MOVIES, STOCKS, Feed
from feedwharf.functions.measures import is_good_comedy, total_profit
from feedwharf.operators.merge import DELIVERY_ORDER, latest_per_key
from feedwharf.operators.rows import union_with_source_label
from feedwharf.operators.verdicts import filter_valid_records, rejection_reason
from feedwharf.sinks.quarantine import (
    OUTCOME,
    ValidationResult,
    split_by_outcome,
    with_outcome,
)
from feedwharf.sinks.versioned import MergedTable
from feedwharf.sources import records
from feedwharf.sources.rows import from_rows
from feedwharf.sources.tables import LINE_SCHEMA
from feedwharf.streaming.sinks import append_to_folder, merge_into_table


@dataclass(frozen=True)
class TypedRecords:
    """A typed Parquet table of a feed's valid records, with invalid records quarantined."""

    spark: SparkSession
    path: str
    feed: Feed

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Write both outputs through one sink, so that they stay consistent across restarts."""
        return append_to_folder(self._route(lines_df), self.path, [OUTCOME], interval)

    def read(self) -> ValidationResult:
        schema = self._route(from_rows(self.spark, [], LINE_SCHEMA)).schema
        return split_by_outcome(
            self.spark.read.schema(schema).parquet(self.path), self._columns
        )

    @property
    def _columns(self) -> list[str]:
        return ["line_id", "file_name", *self.feed.columns]

    def _route(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = records.parse_records(lines_df, self.feed)
        return with_outcome(parsed_df, self._columns, rejection_reason(self.feed))


@dataclass(frozen=True)
class GoodComedies:
    """Highly rated comedies and their total profit, from well-formed movie records."""

    spark: SparkSession
    path: str

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        comedies_df = records.parse_well_formed_records(lines_df, MOVIES).filter(
            is_good_comedy()
        )
        profits_df = comedies_df.select(
            "line_id",
            "title",
            "release_date",
            "imdb_rating",
            total_profit().alias("total_profit"),
        )
        return append_to_folder(profits_df, self.path, interval=interval)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class DailyPrices:
    """Quote count and low, high and mean price per symbol and date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, self._combine)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        partial_aggregates_df = filter_valid_records(lines_df, STOCKS).selectExpr(
            "symbol",
            "date",
            "1L AS n_quotes",
            "price AS low_price",
            "price AS high_price",
            "double(price) AS price_sum",
        )
        return merge_into_table(partial_aggregates_df, self._table, interval)

    def read(self) -> DataFrame:
        mean_price = col("price_sum") / col("n_quotes")
        return self._table.read().withColumn("mean_price", mean_price).drop("price_sum")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "date").agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
            F.sum("price_sum").alias("price_sum"),
        )


class LatestPrices:
    """The latest quote per symbol by date, with ties going to the most recent delivery."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, self._combine)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        quotes_df = filter_valid_records(lines_df, STOCKS).select(
            *STOCKS.columns, *DELIVERY_ORDER
        )
        return merge_into_table(quotes_df, self._table, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["symbol"], ["date", *DELIVERY_ORDER])


class FeedHealth:
    """Counts of records, malformed lines and unreadable lines per feed and landing date."""

    def __init__(self, spark: SparkSession, path: str, feeds: Sequence[Feed]) -> None:
        self._table = MergedTable(spark, path, self._combine)
        self._feeds = feeds

    def start(
        self, *line_streams: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from one stream per feed, passed in the same order as ``feeds``."""
        line_counts_by_feed = {
            feed.name: self._count_each(records.classify_lines(stream, feed))
            for feed, stream in zip(self._feeds, line_streams, strict=True)
        }
        return merge_into_table(
            union_with_source_label(line_counts_by_feed, "dataset"),
            self._table,
            interval,
        )

    def read(self) -> DataFrame:
        malformed_share = try_divide("n_malformed", "n_records")
        return self._table.read().withColumn("malformed_share", malformed_share)

    @staticmethod
    def _count_each(classified_df: DataFrame) -> DataFrame:
        flags = [
            condition.cast("bigint").alias(name)
            for name, condition in records.line_count_conditions().items()
        ]
        return classified_df.select(to_date("landed_at").alias("landed_date"), *flags)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        group_keys = ["dataset", "landed_date"]
        sums = [
            F.sum(name).alias(name) for name in df.columns if name not in group_keys
        ]
        return df.groupBy(*group_keys).agg(*sums)
