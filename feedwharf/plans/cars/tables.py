"""Query, union and aggregate the car tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, year
from pyspark.sql.types import StructType

from feedwharf.feeds import CARS
from feedwharf.functions.measures import pounds_to_kg_decimal, is_powerful, pounds_to_kg
from feedwharf.operators import columns, rows
from feedwharf.operators.columns import Expression
from feedwharf.operators.profile import schema_violations
from feedwharf.operators.sampling import stratified_sample
from feedwharf.sources.records import parse_well_formed_records
from feedwharf.sources.tables import read_lines_to_parse, read_table

# Schema for manually entered cars: no nulls, and all measurements but acceleration are integers.
STRICT_CAR_SCHEMA = (
    StructType()
    .add("name", "string", nullable=False)
    .add("miles_per_gallon", "integer", nullable=False)
    .add("cylinders", "integer", nullable=False)
    .add("displacement", "integer", nullable=False)
    .add("horsepower", "integer", nullable=False)
    .add("weight_in_lbs", "integer", nullable=False)
    .add("acceleration", "double", nullable=False)
    .add("year", "string", nullable=False)
    .add("origin", "string", nullable=False)
)

# Fields added in later deliveries.
NEWER_FIELDS = (
    StructType()
    .add("Body_Style", "string")
    .add("Doors", "long")
    .add("Turbo", "boolean")
)

OVERVIEW_COLUMNS = (
    "Name",
    "Acceleration",
    "Origin",
    "Miles_per_Gallon",
    "Displacement",
)


def cars_preview(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return a few arbitrary cars. Use ``operators.rows.Preview`` to print or collect them."""
    return rows.Preview(read_table(spark, data_dir, "cars"), n_rows).as_frame()


def cars_select_columns(
    spark: SparkSession,
    data_dir: str,
    expressions: Sequence[Expression] = OVERVIEW_COLUMNS,
) -> DataFrame:
    """Select a list of column names, ``Column`` objects and SQL expressions from ``cars``."""
    return columns.select_columns(read_table(spark, data_dir, "cars"), expressions)


def cars_weight_in_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's weight in kilograms, both in floating point and as an exact decimal."""
    return read_table(spark, data_dir, "cars").select(
        "name",
        "weight_in_lbs",
        pounds_to_kg("weight_in_lbs").alias("weight_in_kg"),
        pounds_to_kg_decimal("weight_in_lbs").alias("weight_in_kg_2"),
    )


def cars_spec_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cars for display: weight in pounds and kg under readable names, no engine size."""
    return (
        read_table(spark, data_dir, "cars")
        .transform(columns.rename_columns, {"weight_in_lbs": "Weight in pounds"})
        .transform(
            columns.derive_columns, {"Weight in kg": pounds_to_kg("Weight in pounds")}
        )
        .transform(columns.drop_columns, ["cylinders", "displacement"])
    )


def cars_from_europe(
    spark: SparkSession, data_dir: str, origin: str = "Europe"
) -> DataFrame:
    """Return the cars whose origin exactly matches ``origin``."""
    return read_table(spark, data_dir, "cars").filter(col("origin") == origin)


def cars_usa_powerful(
    spark: SparkSession, data_dir: str, condition: Expression | None = None
) -> DataFrame:
    """Return the origin and horsepower of American cars above 150 horsepower.

    Pass ``condition`` as a ``Column`` or a SQL string to override the default filter.
    """
    if condition is None:
        condition = (col("origin") == "USA") & is_powerful()
    filtered_df = rows.keep_rows(read_table(spark, data_dir, "cars"), condition)
    return filtered_df.select("origin", "horsepower")


def cars_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origins without normalizing them. Null counts as a distinct value."""
    return read_table(spark, data_dir, "cars").select("origin").distinct()


def cars_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both batches of cars, keeping duplicates."""
    batches = [read_table(spark, data_dir, name) for name in ("cars", "more_cars")]
    return rows.union_by_position(*batches)


def cars_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``cars`` with well-formed delivered records, including their newly added columns."""
    feed = CARS.with_extras(NEWER_FIELDS)
    delivered_df = parse_well_formed_records(
        read_lines_to_parse(spark, data_dir, feed), feed
    )
    return rows.union_by_name(
        read_table(spark, data_dir, "cars"), delivered_df.select(*feed.columns)
    )


def cars_summary_by_origin_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate across both batches and compute counts and averages by origin and model year."""
    return (
        cars_union_all(spark, data_dir)
        .distinct()
        .groupBy("origin", year("year").alias("model_year"))
        .agg(
            count("*").alias("n_cars"),
            count_if(is_powerful()).alias("n_powerful"),
            avg(pounds_to_kg("weight_in_lbs")).alias("mean_weight_kg"),
            avg("miles_per_gallon").alias("mean_mpg"),
        )
    )


def cars_required_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of ``STRICT_CAR_SCHEMA`` in each column of ``cars``."""
    return schema_violations(read_table(spark, data_dir, "cars"), STRICT_CAR_SCHEMA)


def cars_sample_by_origin(
    spark: SparkSession, data_dir: str, seed: int = 0, fraction: float = 0.1
) -> DataFrame:
    """Return a reproducible sample (10% by default), stratified by origin, for testing jobs."""
    return stratified_sample(
        read_table(spark, data_dir, "cars"), ["origin"], fraction, seed
    )


def add_entered_cars(cars_df: DataFrame, new_rows: Iterable[tuple]) -> DataFrame:
    """Append manually entered cars, rejecting any that violate ``STRICT_CAR_SCHEMA``."""
    return rows.add_rows(cars_df, new_rows, STRICT_CAR_SCHEMA)
