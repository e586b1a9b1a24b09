"""Detect the quote styles, line endings, field types and date formats of delivered files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode_outer,
    isnotnull,
    lit,
    nullif,
    regexp_count,
    right,
    schema_of_variant,
    to_date,
    trunc,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from feedwharf.feeds import Feed
from feedwharf.functions.dates import parse_date
from feedwharf.functions.json import (
    is_json_object,
    parse_json_fields,
    extract_big_integer_fields,
    value_kind,
)
from feedwharf.functions.text import is_blank, quoted
from feedwharf.operators.joins import lookup_join, materialise_unless_small
from feedwharf.operators.verdicts import fails_strict_read
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.sources.records import (
    STATUS,
    is_well_formed,
    parse_lines,
    parse_well_formed_records,
)


def detect_quote_dialects(lines: DataFrame) -> DataFrame:
    """Count the standard, single-quoted and malformed JSON lines in each file."""
    line = col("line")
    dialect = (
        when(line.isNull() | is_blank(line), None)
        .when(is_json_object(line, single_quotes=False), "standard")
        .when(is_json_object(line, single_quotes=True), "single_quoted")
        .otherwise("broken")
    )
    counts = [
        count_if(col("dialect") == name).alias(f"n_{name}")
        for name in ("standard", "single_quoted", "broken")
    ]
    return (
        lines.select("file_name", dialect.alias("dialect"))
        .groupBy("file_name")
        .agg(*counts)
    )


def count_line_endings(files_df: DataFrame) -> DataFrame:
    """Count each text file's line endings by type, and flag an unterminated last line.

    The counts and the flag are null for unreadable files.
    """
    body = col("body")
    patterns = {"n_lf": r"(?<!\r)\n", "n_crlf": r"\r\n", "n_cr": r"\r(?!\n)"}
    return files_df.select(
        "file_id",
        "file_name",
        *(
            regexp_count(body, lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        ),
        (~right(body, lit(1)).isin("", "\n", "\r")).alias("ends_mid_line"),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Explode JSON objects to a row per top-level field, with ``field_name`` and ``value_kind``."""
    line = col("line")
    big_integer = col("_numerals")[col("field_name")]
    # A plain explode would make Spark add a filter that parses each line two more times.
    return (
        lines.withColumns(
            {
                "_fields": parse_json_fields(line),
                "_numerals": extract_big_integer_fields(line),
            }
        )
        .select("*", explode_outer("_fields").alias("field_name", "_value"))
        .filter(isnotnull("field_name"))
        .withColumn("value_kind", value_kind(col("_value"), big_integer))
        .drop("_fields", "_numerals", "_value")
    )


def field_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report schema drift as record and file counts by landing month, JSON field and value type."""
    return (
        infer_field_types(
            lines.withColumn("landed_month", trunc(to_date("landed_at"), "month"))
        )
        .groupBy("landed_month", "field_name", "value_kind")
        .agg(
            count("*").alias("n_records"), count_distinct("file_name").alias("n_files")
        )
        .withColumn("declared", col("field_name").isin(feed.schema.names))
    )


def repair_dates(
    lines: DataFrame, feed: Feed, field: str, patterns: Sequence[str]
) -> DataFrame:
    """Parse a date field using the first matching pattern.

    Returns ``line_id``, ``date_text``, ``date_pattern`` and ``date`` for each syntactically valid
    record, regardless of the values in its other fields.
    """
    dates_df = parse_well_formed_records(
        lines, _make_untyped_feed(feed, field, StringType())
    )
    dates_df = dates_df.select("line_id", col(quoted(field.lower())).alias("date_text"))
    parsed_dates = {
        fmt: parse_date(col("date_text"), fmt, feed.last_year) for fmt in patterns
    }
    matching_patterns = [when(isnotnull(quoted(fmt)), fmt) for fmt in patterns]
    return dates_df.withColumns(parsed_dates).select(
        *dates_df.columns,
        coalesce(*matching_patterns).alias("date_pattern"),
        coalesce(*map(quoted, patterns)).alias("date"),
    )


def detect_date_patterns(
    lines: DataFrame, feed: Feed, field: str, patterns: Sequence[str]
) -> DataFrame:
    """Find the ``date_pattern`` that matches the most of each file's ``n_dates`` date strings.

    ``n_matching`` is the number of matches. Ties go to the earlier pattern, and the pattern is
    null if nothing matches. Only non-empty strings in syntactically valid records are counted.
    """
    value = col(quoted(field.lower()))
    is_string = (
        is_well_formed() & (schema_of_variant(value) == "STRING")
        if feed.is_json
        else is_well_formed()
    )
    date_text = when(is_string, nullif(value.cast("string"), lit("")))
    dates_df = parse_lines(
        lines, _make_untyped_feed(feed, field, VariantType())
    ).withColumn("_text", date_text)
    match_counts = [
        count(parse_date(col("_text"), fmt, feed.last_year)) for fmt in patterns
    ]
    max_count = array_max("matches")
    best_pattern = element_at(
        lit(list(patterns)), array_position("matches", max_count).cast("int")
    )
    return (
        dates_df.groupBy("file_name")
        .agg(count("_text").alias("n_dates"), array(*match_counts).alias("matches"))
        .withColumns(
            {"date_pattern": when(max_count > 0, best_pattern), "n_matching": max_count}
        )
        .drop("matches")
    )


def load_with_detected_date_pattern(
    lines: DataFrame, feed: Feed, field: str, patterns: Sequence[str]
) -> DataFrame:
    """Run a strict load in which each file may use any one of the date ``patterns``.

    Returns ``file_name``, ``date_pattern`` and the feed's columns. Each file uses the first pattern
    matching all its dates. Files without one, or with any other invalid line, are rejected entirely.
    """
    date_col = field.lower()
    parsed_df = parse_lines(lines, feed.with_dates_as_text())
    parsed_df = materialize_intermediate(
        parsed_df.select("file_name", STATUS, *map(quoted, feed.columns))
    )
    date_text = col(quoted(date_col))
    parsed_dates = {fmt: parse_date(date_text, fmt, feed.last_year) for fmt in patterns}
    matches = [
        when(count(date) == count(date_text), fmt) for fmt, date in parsed_dates.items()
    ]
    valid_files_df = (
        parsed_df.groupBy("file_name")
        .agg(
            when(~bool_or(fails_strict_read()), coalesce(*matches)).alias(
                "date_pattern"
            )
        )
        .filter(isnotnull("date_pattern"))
    )
    date_cases = [
        when(col("date_pattern") == fmt, date) for fmt, date in parsed_dates.items()
    ]
    return (
        lookup_join(
            parsed_df.filter(is_well_formed()),
            materialise_unless_small(valid_files_df),
            ["file_name"],
        )
        .withColumn(date_col, coalesce(*date_cases))
        .select("file_name", "date_pattern", *map(quoted, feed.columns))
    )


def _make_untyped_feed(feed: Feed, field: str, json_type: DataType) -> Feed:
    """Build a feed that reads ``field`` without type errors. CSV is positional, so keeps all fields."""
    if feed.is_json:
        return replace(feed, schema=StructType().add(field, json_type))
    return feed.with_text_for(feed.schema.names)
