"""Business metrics and rules shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from feedwharf.functions.text import equals_ignoring_ascii_case, quoted

POUNDS_PER_KILOGRAM = 2.2
HORSEPOWER_THRESHOLD = 150
GOOD_RATING_THRESHOLD = 6
PROFIT_COLUMNS = ("us_dvd_sales", "worldwide_gross", "us_gross")


def pounds_to_kg(pounds_col: str) -> Column:
    """Convert pounds to kilograms in double precision."""
    return col(quoted(pounds_col)) / POUNDS_PER_KILOGRAM


def pounds_to_kg_decimal(pounds_col: str) -> Column:
    """Convert integer pounds to kilograms using decimal arithmetic, rounded to six places."""
    return expr(f"{quoted(pounds_col)} / {POUNDS_PER_KILOGRAM}BD")


def is_powerful() -> Column:
    return col("horsepower") > HORSEPOWER_THRESHOLD


def total_profit() -> Column:
    """Sum DVD sales, worldwide gross and US gross, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({column}, 0)" for column in PROFIT_COLUMNS))


def is_well_rated() -> Column:
    return col("imdb_rating") > GOOD_RATING_THRESHOLD


def is_good_comedy() -> Column:
    """Match well-rated comedies, ignoring genre case. Padded and mixed genres don't match."""
    return is_well_rated() & equals_ignoring_ascii_case(col("major_genre"), "comedy")
