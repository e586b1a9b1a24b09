"""Tests for the side effects of jobs."""

import json
from datetime import date

import pytest

from feedwharf.errors import DeliveryError
from feedwharf.plans.cars.outputs import cars_upsert
from feedwharf.plans.cars.tables import add_entered_cars
from feedwharf.plans.deliveries.audits import input_manifest_audit
from feedwharf.plans.movies.json_files import movies_row_count
from feedwharf.sources.tables import read_table
from tests import tables
from tests.support import data_files, values


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Create a data directory with sample files for each feed. Malformed lines are synthetic."""
    cars = {
        "clean": ['{"Name":"a","Year":"1981-02-03","Doors":4}'],
        "damaged": ['{"Name":"b"}', '{"Cylinders":"four"}', '{"Name":'],
    }
    movies = {"films": ['{"Title":"a\\tb","Release_Date":"7-Aug-98","Source":""}', "{"]}
    stocks = {"quotes": ["symbol,date,price", "A,Mar 7 2024,1.5", "B;2024-03-07;-"]}
    return tables.write_tables(
        tmp_path_factory.mktemp("deliveries"),
        car_lines=tables.line_rows(cars),
        movie_lines=tables.line_rows(movies),
        stock_lines=tables.line_rows(stocks),
    )


def read_output_lines(directory):
    return [
        line for file in data_files(directory) for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("job, field", [(movies_row_count, "Title")])
def test_inferred_schemas_are_printed_as_trees(spark, deliveries, capsys, job, field):
    job(spark, deliveries)
    assert f" |-- {field}" in capsys.readouterr().out


def test_audit_gate_raises_on_incomplete_delivery(spark, odd_data):
    with pytest.raises(DeliveryError, match="cars/sound .*cars/unreadable"):
        input_manifest_audit(spark, odd_data, gate=True)


def test_entered_cars_are_validated_and_cast_to_table_schema(spark, empty_data):
    cars_df = read_table(spark, empty_data, "cars")
    new_row = ("a", 31, 4, 98, 76, 2140, 16.5, "1981-01-01", "Europe")

    result_df = add_entered_cars(cars_df, [new_row])

    assert result_df.dtypes == cars_df.dtypes
    assert result_df.collect() == [(*new_row[:7], date(1981, 1, 1), "Europe")]
    with pytest.raises(ValueError, match="origin"):
        add_entered_cars(cars_df, [(*new_row[:8], None)])
    with pytest.raises(TypeError, match="acceleration"):
        add_entered_cars(cars_df, [(*new_row[:6], 16, *new_row[7:])])
