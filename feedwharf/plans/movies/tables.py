"""Query, rank and profile the movie table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    year,
)

from feedwharf.functions.measures import PROFIT_COLUMNS, is_good_comedy, total_profit
from feedwharf.operators.columns import derive_columns, fill_nulls, select_matching
from feedwharf.operators.profile import column_profile
from feedwharf.operators.ranking import get_top_n, get_top_n_per_group
from feedwharf.operators.rows import keep_rows
from feedwharf.operators.sketches import approximate_distinct_counts
from feedwharf.sources.tables import read_table

NULL_DEFAULTS = {
    "US_Gross": 0,
    "Worldwide_Gross": 0,
    "US_DVD_Sales": 0,
    "Major_Genre": "Unknown",
}

REVENUE_METRICS = {
    "reported_total": "us_gross + worldwide_gross + us_dvd_sales",
    "budget_multiple": "worldwide_gross / production_budget",
}


def movies_select_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "title|.*_gross|.*_rating"
) -> DataFrame:
    """Select the columns whose names fully match a regular expression."""
    return select_matching(read_table(spark, data_dir, "movies"), pattern)


def movies_text_expressions(
    spark: SparkSession,
    data_dir: str,
    condition: str = "production_budget > 10000000",
    expressions: Mapping[str, str] = REVENUE_METRICS,
) -> DataFrame:
    """Filter movies and derive columns with SQL expressions. Invalid SQL fails before any read."""
    return (
        read_table(spark, data_dir, "movies")
        .transform(keep_rows, condition)
        .transform(derive_columns, expressions)
    )


def movies_fill_nulls(
    spark: SparkSession, data_dir: str, defaults: Mapping[str, object] = NULL_DEFAULTS
) -> DataFrame:
    """Fill nulls with per-column defaults, leaving all other values unchanged."""
    return fill_nulls(read_table(spark, data_dir, "movies"), defaults)


def movies_top_profit(
    spark: SparkSession, data_dir: str, n_places: int = 100
) -> DataFrame:
    """Return the movie records with the highest total profit, breaking ties deterministically."""
    profits_df = read_table(spark, data_dir, "movies").select(
        "title", "release_date", total_profit().alias("total_profit")
    )
    return get_top_n(profits_df, _profit_sort_order(), n_places)


def movies_top_comedies_by_distributor(
    spark: SparkSession, data_dir: str, n_places: int = 3
) -> DataFrame:
    """Return each distributor's most profitable comedies rated above 6.

    A movie with multiple records counts once, with its highest profit.
    """
    comedies_df = (
        read_table(spark, data_dir, "movies")
        .filter(isnotnull("distributor") & is_good_comedy())
        .groupBy("distributor", "title", "release_date")
        .agg(F.max(total_profit()).alias("total_profit"))
    )
    ranked_df = get_top_n_per_group(
        comedies_df, ["distributor"], _profit_sort_order(), n_places
    )
    return ranked_df.select(
        "distributor", "place", "title", "release_date", "total_profit"
    )


def movies_profit_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum profit over distinct records by genre and year, and count those with a null amount."""
    has_null_amount = expr(
        " OR ".join(f"{column} IS NULL" for column in PROFIT_COLUMNS)
    )
    return (
        read_table(spark, data_dir, "movies")
        .distinct()
        .groupBy("major_genre", year("release_date").alias("release_year"))
        .agg(
            count("*").alias("n_movies"),
            F.sum(total_profit()).alias("total_profit"),
            count_if(has_null_amount).alias("n_incomplete"),
        )
    )


def movies_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's position, type, null count, distinct count and maximum text length."""
    return column_profile(read_table(spark, data_dir, "movies"))


def movies_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return approximate_distinct_counts(read_table(spark, data_dir, "movies"))


def _profit_sort_order() -> list[Column]:
    return [
        desc("total_profit"),
        asc_nulls_last("title"),
        asc_nulls_last("release_date"),
    ]
