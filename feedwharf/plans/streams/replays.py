"""Populate the streaming tables by replaying stored input.

Each job processes its input in several micro-batches, stops once and resumes from its checkpoint.
A rerun with the same ``out_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwharf.feeds import ALL_FEEDS, CARS, MOVIES, STOCKS
from feedwharf.operators.rows import union_by_name
from feedwharf.sinks.versioned import VersionedTable
from feedwharf.sources.tables import lines_path, table_path
from feedwharf.storage import output_folder
from feedwharf.streaming import tables
from feedwharf.streaming.distinct import append_distinct
from feedwharf.streaming.sources import replay


def stream_cars_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming car JSON into a typed Parquet table, quarantining invalid records."""
    output_path = output_folder(spark, out_dir, "stream_cars_json_ingest")
    table = tables.TypedRecords(spark, f"{output_path}/cars", CARS)
    replay(spark, [lines_path(data_dir, CARS)], f"{output_path}/inbox", table.start)
    return table.read().accepted


def stream_movies_comedy_profit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish incoming comedies rated above 6, with their total profit."""
    output_path = output_folder(spark, out_dir, "stream_movies_comedy_profit")
    table = tables.GoodComedies(spark, f"{output_path}/comedies")
    replay(spark, [lines_path(data_dir, MOVIES)], f"{output_path}/inbox", table.start)
    return table.read()


def stream_stocks_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily price statistics per symbol, accepting arbitrarily late quotes."""
    output_path = output_folder(spark, out_dir, "stream_stocks_daily_summary")
    table = tables.DailyPrices(spark, f"{output_path}/daily_prices")
    replay(spark, [lines_path(data_dir, STOCKS)], f"{output_path}/inbox", table.start)
    return table.read()


def stream_stocks_latest_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest price, applying corrections but ignoring late, older quotes."""
    output_path = output_folder(spark, out_dir, "stream_stocks_latest_price")
    table = tables.LatestPrices(spark, f"{output_path}/latest_prices")
    replay(spark, [lines_path(data_dir, STOCKS)], f"{output_path}/inbox", table.start)
    return table.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track daily counts of records, malformed lines and unreadable lines for all incoming feeds."""
    output_path = output_folder(spark, out_dir, "stream_feed_health")
    table = tables.FeedHealth(spark, f"{output_path}/health", ALL_FEEDS)
    replay(
        spark,
        [lines_path(data_dir, feed) for feed in ALL_FEEDS],
        f"{output_path}/inbox",
        table.start,
    )
    return table.read()


def stream_cars_union_distinct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union and deduplicate both car tables as streams, emitting each distinct car exactly once."""
    output_path = output_folder(spark, out_dir, "stream_cars_union_distinct")
    table = VersionedTable(spark, f"{output_path}/distinct_cars")
    paths = [table_path(data_dir, name) for name in ("cars", "more_cars")]

    def start_query(*car_streams: DataFrame) -> StreamingQuery:
        return append_distinct(union_by_name(*car_streams), table)

    replay(spark, paths, f"{output_path}/inbox", start_query)
    return table.read()
