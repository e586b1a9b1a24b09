"""Test jobs with no SQL equivalent against exact computations and held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwharf.plans.cars import learning as car_learning
from feedwharf.plans.cars.learning import NUMERIC_FEATURES, ORIGINS
from feedwharf.plans.cars.tables import cars_preview, cars_sample_by_origin
from feedwharf.plans.movies.json_files import movies_sampled_schema
from feedwharf.plans.movies.learning import movies_rating_classifier
from feedwharf.plans.movies.tables import movies_approx_distinct
from feedwharf.plans.stocks.statistics import DEFAULT_QUANTILES, stocks_price_quantiles
from tests import tables
from tests.support import row_multiset, read_parquet_rows


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name):
    return read_parquet_rows(f"{data_dir}/{name}.parquet")


def cells(rows, columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def squared_distances(points, labels):
    """Return the squared distance from each point to each cluster centroid, ordered by label."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_preview_returns_up_to_ten_cars(spark, data):
    cars = cells(table(data, "cars"), tables.SCHEMAS["cars"])
    preview = row_multiset(cars_preview(spark, data))
    assert preview <= cars
    assert preview.total() == min(10, cars.total())


def test_stratified_sample_has_about_ten_percent_of_each_origin(spark, data):
    cars = table(data, "cars")
    sample = cars_sample_by_origin(spark, data, seed=3).collect()
    assert Counter(map(tuple, sample)) <= cells(cars, tables.SCHEMAS["cars"])
    sample_counts = cells(sample, ["origin"])
    for origin, size in cells(cars, ["origin"]).items():
        assert sample_counts[origin] >= 1
        assert abs(sample_counts[origin] - math.ceil(size / 10)) <= math.sqrt(size)


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    movies = table(data, "movies")
    actual = {
        name: counts for name, *counts in movies_approx_distinct(spark, data).collect()
    }
    assert list(actual) == list(tables.SCHEMAS["movies"])
    for name, counts in actual.items():
        non_null = [row[name] for row in movies if row[name] is not None]
        assert counts == [len(non_null), pytest.approx(len(set(non_null)), rel=0.05)]


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    prices = defaultdict(list)
    for row in table(data, "stocks"):
        if None not in (row["symbol"], row["price"]):
            prices[row["symbol"]].append(row["price"])

    actual = stocks_price_quantiles(spark, data).collect()

    assert Counter(row.symbol for row in actual) == Counter(list(prices))
    for row in actual:
        ranked = sorted(prices[row.symbol])
        assert row.n_quotes == len(ranked)
        for name, quantile in DEFAULT_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(ranked)), 1)
            assert (
                row[name]
                in ranked[min_rank - 1 : math.ceil((quantile + 0.01) * len(ranked))]
            )


def test_sampled_schema_includes_common_fields_that_appear_late(spark, tmp_path):
    lines = ['{"Title":"a","Votes":1}'] * 9_000 + ['{"Title":"b","Newer":1.5}'] * 1_000
    data_dir = tables.write_tables(
        tmp_path, movie_lines=tables.line_rows({"bulk": lines})
    )
    assert movies_sampled_schema(spark, data_dir).collect() == [
        ("Newer", 1, "double", True),
        ("Title", 2, "string", True),
        ("Votes", 3, "bigint", True),
    ]


def test_fraction_controls_schema_sample_size(spark, tmp_path):
    lines = [f'{{"field {i}":1}}' for i in range(400)]
    data_dir = tables.write_tables(
        tmp_path, movie_lines=tables.line_rows({"bulk": lines})
    )
    assert 20 <= movies_sampled_schema(spark, data_dir).count() <= 60
    assert movies_sampled_schema(spark, data_dir, fraction=1).count() == 400


def test_sampled_schema_is_empty_for_empty_input(spark, empty_data):
    assert movies_sampled_schema(spark, empty_data).isEmpty()


def test_mpg_imputation_matches_least_squares_fit(spark, sample_data):
    imputed_df = car_learning.cars_mpg_fill(spark, sample_data)
    rows = imputed_df.collect()
    input_columns = imputed_df.columns[:5]
    assert cells(rows, input_columns) == cells(
        table(sample_data, "cars"), input_columns
    )

    terms = [
        (1, row.weight_in_lbs, row.horsepower, row.year and row.year.year)
        for row in rows
    ]
    design = np.array(terms, dtype=float)
    observed, predicted, imputed = np.array([row[4:] for row in rows], dtype=float).T
    is_complete = ~np.isnan(design.sum(axis=1) + observed)
    expected = (
        design
        @ np.linalg.lstsq(design[is_complete], observed[is_complete], rcond=None)[0]
    )
    np.testing.assert_allclose(predicted, expected, atol=1e-7)
    np.testing.assert_allclose(
        imputed, np.where(np.isnan(observed), expected, observed), atol=1e-7
    )


def test_segments_converge_and_are_tighter_than_weight_quartiles(spark, sample_data):
    rows = car_learning.cars_segments(spark, sample_data).collect()
    complete_cars = [
        car
        for car in table(sample_data, "cars")
        if None not in map(car.get, NUMERIC_FEATURES)
    ]
    assert cells(rows, ["name", *NUMERIC_FEATURES]) == cells(
        complete_cars, ["name", *NUMERIC_FEATURES]
    )

    points = np.array([[row[name] for name in NUMERIC_FEATURES] for row in rows])
    points /= points.std(axis=0)
    weights = points[:, NUMERIC_FEATURES.index("weight_in_lbs")]
    segments = np.array([row.segment - 1 for row in rows])
    assert np.all(
        np.diff([weights[segments == segment].mean() for segment in range(4)]) > 0
    )

    distances = squared_distances(points, segments)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.99
    quartiles = weights.argsort().argsort() * 4 // len(weights)
    baseline_inertia = np.choose(
        quartiles, squared_distances(points, quartiles).T
    ).sum()
    assert np.choose(segments, distances.T).sum() <= baseline_inertia


def test_origin_classifier_halves_majority_class_baseline_errors(spark, sample_data):
    [(majority_class, _)] = Counter(
        car["origin"] for car in table(sample_data, "cars")
    ).most_common(1)
    rows = car_learning.cars_origin_classifier(spark, sample_data).collect()
    columns = tables.SCHEMAS["more_cars"]
    assert cells(rows, columns) == cells(table(sample_data, "more_cars"), columns)
    assert {row.predicted_origin for row in rows} == set(ORIGINS)

    labelled_rows = [row for row in rows if row.origin in ORIGINS]
    n_errors = sum(row.predicted_origin != row.origin for row in labelled_rows)
    assert n_errors <= sum(row.origin != majority_class for row in labelled_rows) / 2


def test_rating_classifier_beats_base_rate_brier_score(spark, sample_data):
    dated = [movie for movie in table(sample_data, "movies") if movie["release_date"]]
    holdout = [movie for movie in dated if movie["release_date"].year >= 2015]
    train_ratings = [
        movie["imdb_rating"] for movie in dated if movie["release_date"].year < 2015
    ]
    base_rate = np.mean([rating > 6 for rating in train_ratings if rating is not None])

    scored_df = movies_rating_classifier(spark, sample_data)
    rows = scored_df.collect()
    input_columns = scored_df.columns[:3]
    assert cells(rows, input_columns) == cells(holdout, input_columns)
    assert all(0 <= row.p_good <= 1 for row in rows)

    rated = [
        (row.p_good, row.imdb_rating > 6) for row in rows if row.imdb_rating is not None
    ]
    probabilities, is_good = np.array(rated).T
    assert np.mean((probabilities - is_good) ** 2) <= 0.8 * np.mean(
        (base_rate - is_good) ** 2
    )


@pytest.mark.parametrize(
    "job, answers",
    [
        (car_learning.cars_mpg_fill, {None, 18.0, 2.0**31}),
        (car_learning.cars_segments, {1}),
        (car_learning.cars_origin_classifier, {"USA", "Europe"}),
        (movies_rating_classifier, {None}),
    ],
)
def test_ml_jobs_handle_edge_cases_and_empty_input(
    spark, odd_data, empty_data, job, answers
):
    predictions = {row[-1] for row in job(spark, odd_data).collect()}
    assert predictions and predictions <= answers
    assert job(spark, empty_data).isEmpty()
