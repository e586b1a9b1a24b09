"""Recover records that don't match the schema but can still be parsed unambiguously."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, DateType, NumericType

from feedwharf.feeds import Feed
from feedwharf.functions.dates import parse_date
from feedwharf.functions.text import parse_value, strip_currency_formatting, quoted
from feedwharf.operators.rows import keep_rows
from feedwharf.sources.records import (
    STATUS,
    is_schema_mismatch,
    classify_lines,
    parse_lines,
)


def recover_mismatched_records(
    lines_df: DataFrame, feed: Feed, date_patterns: Sequence[str]
) -> DataFrame:
    """Return the ``line_id``, ``file_name`` and columns of fully recoverable mismatched records.

    Numbers may be quoted and contain a dollar sign or comma thousands separators. Dates may match
    any of ``date_patterns``. No value is rounded, guessed or dropped: a record is excluded if a
    value still fails to parse or a required one is missing. Only mismatched lines are reparsed.
    """
    mismatched_df = (
        classify_lines(lines_df, feed).filter(is_schema_mismatch()).drop(STATUS)
    )
    raw_df = parse_lines(mismatched_df, feed.with_text_for(feed.schema.names))
    parsed_cols, checks = [], []
    for column, field in zip(feed.columns, feed.schema):
        raw_value = col(quoted(column))
        parsed_value = _parse_leniently(
            raw_value, field.dataType, date_patterns, feed.last_year
        )
        parsed_cols.append(parsed_value.alias(column))
        checks.append(
            parsed_value.isNotNull() | (raw_value.isNull() & lit(field.nullable))
        )
    return keep_rows(raw_df, *checks).select("line_id", "file_name", *parsed_cols)


def _parse_leniently(
    text: Column, data_type: DataType, date_patterns: Sequence[str], last_year: int
) -> Column:
    if data_type == DateType():
        return coalesce(
            *(parse_date(text, pattern, last_year) for pattern in date_patterns)
        )
    if isinstance(data_type, NumericType):
        text = strip_currency_formatting(text)
    return parse_value(text, data_type)
