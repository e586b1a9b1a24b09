"""Tests for loading and parsing feed records. Malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import types as T

from feedwharf.feeds import CARS, STOCKS
from feedwharf.modes import ParseMode
from feedwharf.sources.records import STATUS, load_feed, parse_records
from feedwharf.sources.tables import read_lines
from tests.support import initial_physical_plan, write_lines

MOSTLY_MALFORMED_LINES = {
    "cars": [
        '{"Name":"a"}',
        '{"Name":"b","Cylinders":"4"}',
        '{"Year":"1981-02-30"}',
        '{"Name":',
    ],
    "stocks": [
        "header",
        "A,Mar 7 2024,1",
        "B,Mar 7 2024,n/a",
        "C,Feb 30 2024,1",
        "D,Mar 7 2024",
    ],
}


@pytest.fixture(params=[CARS, STOCKS], ids=["json", "csv"])
def feed(request):
    return request.param


@pytest.fixture
def delivery(tmp_path, feed):
    return write_lines(tmp_path / "delivery", MOSTLY_MALFORMED_LINES[feed.name])


def test_permissive_mode_keeps_all_records(spark, feed, delivery):
    assert load_feed(spark, delivery, feed).count() == 4


def test_drop_malformed_is_unaffected_by_column_pruning(spark, feed, delivery):
    df = load_feed(spark, delivery, feed, ParseMode.DROP_MALFORMED)
    assert df.count() == len(df.select(feed.columns[0]).collect()) == 1


def test_fail_fast_raises_even_for_count_only_query(spark, feed, delivery):
    df = load_feed(spark, delivery, feed, "failFast")
    with pytest.raises(
        SparkRuntimeException, match=f"Malformed record of {feed.name}.*delivery"
    ):
        df.count()


def test_filters_on_parsed_fields_do_not_reparse_lines(spark, odd_data):
    df = parse_records(read_lines(spark, odd_data, STOCKS), STOCKS)
    assert (
        initial_physical_plan(df.filter("price > 1 AND symbol = 'A'")).count(
            "from_csv("
        )
        == 1
    )
