"""Tests for custom feed definitions."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType
from feedwharf.feeds import Feed
from feedwharf.sources.records import parse_records
from feedwharf.sources.strict import load_clean_files
from tests.support import write_lines

ORDERS = Feed(
    name="orders",
    file_format="json",
    schema=StructType()
    .add("Order no.", "integer")
    .add("Status", "string")
    .add("Paid", "boolean")
    .add("Total", DecimalType(9, 2))
    .add("Due", "date")
    .add("Sent", TimestampNTZType()),
    date_pattern="d.M.yyyy",
)


def test_string_only_feed_validates_syntax_only(spark, tmp_path, out):
    write_lines(tmp_path / "inbox" / "clean", ['{"note":1}'])
    # The truncated line is synthetic test data.
    write_lines(tmp_path / "inbox" / "cut-off", ['{"note":"a"}', '{"note":'])
    notes_feed = Feed("notes", "json", StructType().add("note", "string"))
    assert load_clean_files(
        spark, str(tmp_path / "inbox"), notes_feed, out
    ).collect() == [("1",)]


def test_feed_rejects_unsupported_file_format():
    with pytest.raises(ValueError):
        replace(ORDERS, file_format="xml")
