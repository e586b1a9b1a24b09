"""Tests for reading and listing files. Malformed lines are synthetic."""

from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from feedwharf.errors import MissingLocationError
from feedwharf.sources.files import list_files, read_files
from tests.support import row_multiset, values, write_lines

SCHEMA = "name string, year date"
CAR = ("a", date(1981, 2, 3))


@pytest.fixture
def cars(tmp_path):
    return write_lines(
        tmp_path / "cars.json", ['{"year":"1981-02-03","name":"a","doors":4}']
    )


def test_schema_inference_sorts_fields_and_keeps_dates_as_strings(spark, cars):
    df = read_files(spark, cars, "json")
    assert df.dtypes == [("doors", "bigint"), ("name", "string"), ("year", "string")]


def test_explicit_schema_sets_column_order_and_types(spark, cars):
    df = read_files(spark, cars, "json", f"{SCHEMA}, absent int")
    assert df.collect() == [(*CAR, None)]


def test_accepts_schema_from_another_dataframe(spark, cars):
    reference_df = spark.createDataFrame([], SCHEMA)
    assert read_files(spark, cars, "json", reference_df.schema).collect() == [CAR]


def test_accepts_path_and_options_in_one_dict(spark, tmp_path):
    path = write_lines(tmp_path / "cars.json", ["{'name':'a','year':'03-02-1981'}"])
    options = {"path": path, "dateFormat": "dd-MM-yyyy", "allowSingleQuotes": True}
    assert read_files(
        spark, file_format="json", schema=SCHEMA, **options
    ).collect() == [CAR]

    strict_options = {**options, "allowSingleQuotes": False}
    assert read_files(
        spark, file_format="json", schema=SCHEMA, **strict_options
    ).first() == (None, None)


def test_parse_mode_controls_malformed_record_handling(spark, tmp_path):
    path = write_lines(tmp_path / "numbers.json", ['{"n":1}', "{oops"])

    def read(mode):
        return row_multiset(read_files(spark, path, "json", "n int", mode=mode))

    assert read("permissive") == Counter([(1,), (None,)])
    assert read("dropMalformed") == Counter([(1,)])
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read("failFast")


def test_csv_supports_header_separator_null_value_and_date_format(spark, tmp_path):
    path = write_lines(tmp_path / "cars.csv", ["name;year", "a;Feb 3 1981", "?;?"])
    options = {"header": True, "sep": ";", "nullValue": "?", "dateFormat": "MMM d yyyy"}
    assert row_multiset(read_files(spark, path, "csv", SCHEMA, **options)) == Counter(
        [CAR, (None, None)]
    )


def test_text_returns_one_row_per_line_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "notes.txt").write_bytes(b"a\r\nb\rc\n\nd")
    assert values(read_files(spark, str(tmp_path), "text"), "value") == [
        "",
        "a",
        "b",
        "c",
        "d",
    ]


def test_lists_data_files_recursively(spark, tmp_path):
    for name in ["top.txt", "below/deep.txt", "_SUCCESS", ".top.txt.draft"]:
        write_lines(tmp_path / name, ["four"])
    listing = dict(list_files(spark, str(tmp_path)).collect())
    assert listing == {
        f"file:{tmp_path}/top.txt": 5,
        f"file:{tmp_path}/below/deep.txt": 5,
    }


def test_listing_missing_directory_raises(spark, out):
    with pytest.raises(MissingLocationError):
        list_files(spark, out)
