"""Machine learning jobs on the car table: MPG imputation, origin classification and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    ln,
    year,
)

from feedwharf.models.classification import fit_discriminant
from feedwharf.models.clustering import assign_clusters
from feedwharf.models.regression import fit_least_squares
from feedwharf.sources.tables import read_table

ORIGINS = ["USA", "Europe", "Japan"]
NUMERIC_FEATURES = [
    "miles_per_gallon",
    "cylinders",
    "displacement",
    "horsepower",
    "weight_in_lbs",
    "acceleration",
]


def cars_mpg_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing MPG with a linear regression on weight, horsepower and model year."""
    cars_df = read_table(spark, data_dir, "cars")
    predicted_mpg = fit_least_squares(
        cars_df, "miles_per_gallon", ["weight_in_lbs", "horsepower", "year(year)"]
    )
    return (
        cars_df.select(
            "name", "year", "weight_in_lbs", "horsepower", "miles_per_gallon"
        )
        .withColumn("predicted_mpg", predicted_mpg)
        .withColumn("filled_mpg", coalesce("miles_per_gallon", "predicted_mpg"))
    )


def cars_origin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the numeric features and year of ``cars``, and predict origins for ``more_cars``."""
    origins = lit(ORIGINS)
    model = fit_discriminant(
        read_table(spark, data_dir, "cars"),
        label=array_position(origins, col("origin")) - 1,
        n_classes=len(ORIGINS),
        # Log-transform, as a feature's spread scales with its size. Zeros become null (missing).
        predictors=[*map(ln, NUMERIC_FEATURES), year("year")],
    )
    predicted_index = array_position("chances", array_max("chances")).cast("int")
    return (
        model.add_chances(read_table(spark, data_dir, "more_cars"))
        .withColumn("predicted_origin", element_at(origins, predicted_index))
        .drop("chances")
    )


def cars_segments(spark: SparkSession, data_dir: str, n_segments: int = 4) -> DataFrame:
    """Cluster cars with no missing features by size, power and MPG. Segment 1 is the lightest."""
    cars_df = read_table(spark, data_dir, "cars").select("name", *NUMERIC_FEATURES)
    return assign_clusters(
        cars_df, NUMERIC_FEATURES, order_by="weight_in_lbs", n_segments=n_segments
    )
