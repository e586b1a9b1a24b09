"""Aggregations over quotes with ``symbol``, ``date`` and ``price`` columns.

Quotes are deduplicated on all three columns, which spreads a high-volume symbol across all tasks.
Later per-symbol steps process at most one row per day, regardless of quote volume.

The input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    trunc,
    try_divide,
    unix_date,
    when,
)

from feedwharf.operators.grouping import deduplicate_rows
from feedwharf.operators.joins import lookup_join, materialise_unless_small


def monthly_summary(quotes_df: DataFrame) -> DataFrame:
    """Return distinct quote and day counts and min, max and mean price per symbol and month."""
    # Count days with a bitmask (one bit per day of the month) to avoid a distinct-count shuffle.
    n_days = expr("bigint(bit_count(bit_or(shiftleft(1L, day(date)))))")
    return (
        deduplicate_rows(_drop_incomplete_quotes(quotes_df))
        .groupBy("symbol", trunc("date", "month").alias("quote_month"))
        .agg(
            count("*").alias("n_quotes"),
            n_days.alias("n_days"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            avg("price").alias("mean_price"),
        )
    )


def daily_trend(quotes_df: DataFrame, days: int = 30) -> DataFrame:
    """Return each symbol's daily mean price, its ratio to the previous one and a moving average.

    The moving average spans ``days`` calendar days. Days without quotes aren't filled in.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    return (
        deduplicate_rows(_drop_incomplete_quotes(quotes_df))
        .groupBy("symbol", "date")
        .agg(avg("price").alias("day_price"))
        .withColumn("day_no", unix_date("date"))
        .select(
            "symbol",
            "date",
            "day_price",
            lag("date").over(symbol_window).alias("previous_date"),
            try_divide("day_price", lag("day_price").over(symbol_window)).alias(
                "price_ratio"
            ),
            avg("day_price")
            .over(symbol_window.rangeBetween(1 - days, 0))
            .alias(f"mean_{days}d"),
        )
    )


def find_anomalous_quotes(quotes_df: DataFrame, factor: float) -> DataFrame:
    """Return quotes that are non-positive or over ``factor`` times above/below ``typical_price``.

    ``typical_price`` is the lower median of the symbol's positive prices in the same month, so it
    is robust to outliers as long as they are a minority. Its relative rank error is at most
    1/10,000. Only months with an anomalous min or max price are joined back to their quotes.
    """
    month_keys = ["symbol", "quote_month"]
    with_month_df = _drop_incomplete_quotes(quotes_df).withColumn(
        "quote_month", trunc("date", "month")
    )
    anomalous_months_df = (
        with_month_df.groupBy(*month_keys)
        .agg(
            expr(
                "percentile_approx(IF(price > 0, double(price), NULL), 0.5) AS typical_price"
            ),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .filter(
            coalesce(
                _classify_price_anomaly("low_price", factor),
                _classify_price_anomaly("high_price", factor),
            ).isNotNull()
        )
    )
    return (
        lookup_join(
            with_month_df, materialise_unless_small(anomalous_months_df), month_keys
        )
        .select(
            "symbol",
            "date",
            "price",
            "typical_price",
            _classify_price_anomaly("price", factor).alias("fault"),
        )
        .filter(isnotnull("fault"))
    )


def _classify_price_anomaly(price_column: str, factor: float) -> Column:
    price = col(price_column)
    typical_price = col("typical_price")
    return (
        when(price <= 0, "not_positive")
        .when(price > typical_price * factor, "too_high")
        .when(price < typical_price / factor, "too_low")
    )


def _drop_incomplete_quotes(quotes_df: DataFrame) -> DataFrame:
    is_complete = "symbol IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL"
    return quotes_df.filter(is_complete).select("symbol", "date", "price")
