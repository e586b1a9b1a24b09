"""Summarise the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwharf.feeds import STOCKS
from feedwharf.operators.grouping import deduplicate_rows
from feedwharf.operators.prices import (
    daily_trend,
    find_anomalous_quotes,
    monthly_summary,
)
from feedwharf.operators.sketches import frequent_values, group_quantiles
from feedwharf.operators.verdicts import filter_valid_records
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.sources.tables import read_lines_to_parse, read_table

DEFAULT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def stocks_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote history with exact duplicates removed."""
    return deduplicate_rows(read_table(spark, data_dir, "stocks"))


def stocks_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stored and delivered quotes by symbol and month, counting duplicates once."""
    delivered_df = filter_valid_records(
        read_lines_to_parse(spark, data_dir, STOCKS), STOCKS
    )
    stored_df = read_table(spark, data_dir, "stocks")
    return monthly_summary(
        stored_df.unionByName(
            materialize_intermediate(delivered_df.select(*STOCKS.columns))
        )
    )


def stocks_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily price, change and 30-day moving average from positive quotes."""
    return daily_trend(
        read_table(spark, data_dir, "stocks").filter("price > 0F"), days=30
    )


def stocks_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles for each symbol."""
    quotes_df = read_table(spark, data_dir, "stocks")
    quantiles_df = group_quantiles(quotes_df, "symbol", "price", DEFAULT_QUANTILES)
    return quantiles_df.withColumnRenamed("n_values", "n_quotes")


def stocks_anomalous_quotes(
    spark: SparkSession, data_dir: str, factor: float = 20
) -> DataFrame:
    """Find likely data entry errors: prices that are zero, negative or outliers for their month."""
    return find_anomalous_quotes(read_table(spark, data_dir, "stocks"), factor)


def stocks_frequent_symbols(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find symbols with at least ``min_share`` of all quotes, which would cause partition skew."""
    return frequent_values(read_table(spark, data_dir, "stocks"), "symbol", min_share)
