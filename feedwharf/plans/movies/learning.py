"""Train and apply a classifier on the movie table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln, trim

from feedwharf.functions.measures import is_well_rated
from feedwharf.models.classification import fit_target_encoding, fit_discriminant
from feedwharf.operators.joins import lookup_join
from feedwharf.sources.tables import read_table


def movies_rating_classifier(
    spark: SparkSession, data_dir: str, newer_from: str = "2015-01-01"
) -> DataFrame:
    """Train on older movies and predict each newer movie's probability of a rating above 6."""
    movies_df = read_table(spark, data_dir, "movies").withColumn(
        "genre", trim("major_genre")
    )
    is_newer = col("release_date") >= lit(newer_from).cast("date")
    genre_encoding_df = fit_target_encoding(
        movies_df.filter(~is_newer), "genre", is_well_rated()
    )
    movies_df = lookup_join(movies_df, genre_encoding_df, ["genre"], "left")
    train_df = movies_df.filter(~is_newer)
    predictors = [
        col("share"),
        col("rotten_tomatoes_rating"),
        col("running_time_min"),
        # Log-transform amounts, which span orders of magnitude. Non-positive values become null.
        ln("production_budget"),
        ln("us_gross"),
    ]
    model = fit_discriminant(
        train_df, is_well_rated(), n_classes=2, predictors=predictors
    )
    return model.add_chances(movies_df.filter(is_newer)).select(
        "title", "release_date", "imdb_rating", col("chances")[1].alias("p_good")
    )
