"""Parse a feed's files or archived lines into typed records.

Spark's built-in JSON and CSV parsers extract the fields. Dates and CSV numbers are read as strings
and converted afterwards, because those parsers are too lenient with both and cannot resolve the
century of two-digit years. Every record gets a ``parse_status``:

``sound``
    Well-formed: every declared field is absent, null or matches its declared type and format.
``misfit``
    Schema mismatch: a value does not match its declared type or format. It is set to null and the
    other fields keep their values.
``broken``
    Corrupt: not a single JSON object, in which case all fields are null; or a CSV line with the
    wrong number of fields, which are still mapped by position.
``ignored``
    A blank line or a header. Only archived lines have this status.
``unreadable``
    A line that could not be read. Only archived lines have this status.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from feedwharf.feeds import Feed
from feedwharf.functions.dates import parse_date
from feedwharf.functions.json import (
    CORRUPT_RECORD_COL,
    is_json_object,
    may_contain_reformatted_number,
    quote_numbers,
)
from feedwharf.functions.text import is_blank, parse_value, quoted
from feedwharf.modes import ParseMode
from feedwharf.operators.columns import evaluate_together, require_unreserved_names
from feedwharf.sources.files import read_files

STATUS = "parse_status"
SOUND = "sound"
MISFIT = "misfit"
BROKEN = "broken"
IGNORED = "ignored"
UNREADABLE = "unreadable"

# Prefix of the error message raised by a fail-fast read.
MALFORMED_RECORD = "Malformed record"

_FIELDS = "_fields"


def is_well_formed() -> Column:
    return col(STATUS) == SOUND


def is_schema_mismatch() -> Column:
    return col(STATUS) == MISFIT


def is_corrupt() -> Column:
    return col(STATUS) == BROKEN


def is_malformed() -> Column:
    return col(STATUS).isin(MISFIT, BROKEN)


def is_unreadable() -> Column:
    return col(STATUS) == UNREADABLE


def line_count_conditions() -> dict[str, Column]:
    """Map each line count metric used in reports to the predicate for the lines it counts."""
    return {
        "n_records": is_well_formed() | is_malformed(),
        "n_malformed": is_malformed(),
        "n_unreadable": is_unreadable(),
    }


def is_record_line(feed: Feed) -> Column:
    """Return a predicate matching archived lines that are readable, non-blank and not a header."""
    line = col("line")
    has_content = line.isNotNull() & ~is_blank(line)
    return has_content & (col("line_no") != 1) if feed.has_header else has_content


def text_column(column: str) -> str:
    """Return the name of the column that holds the raw text of a date or CSV number."""
    return f"{column}_text"


def converted_fields(feed: Feed) -> list[StructField]:
    """Return the declared fields that are converted from strings and have a ``text_column``."""
    if feed.is_json:
        return [field for field in feed.schema if field.dataType == DateType()]
    return [field for field in feed.schema if field.dataType != StringType()]


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's columns, their raw text columns and ``parse_status`` to each archived line.

    Each line is parsed once, regardless of downstream filters or projections. Supports streaming.
    """
    parse = _parse_json if feed.is_json else _parse_csv
    status = coalesce(STATUS, when(isnull("line"), UNREADABLE).otherwise(IGNORED))
    records = _to_typed_columns(parse(lines, feed), feed).withColumn(STATUS, status)
    return evaluate_together(records, except_for=lines.columns)


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add only ``parse_status`` to each archived line. Cheaper than ``parse_lines``."""
    return parse_lines(lines, feed.without_free_text()).select(*lines.columns, STATUS)


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``parse_lines`` and drop blank, header and unreadable lines."""
    return parse_lines(lines, feed).filter(~col(STATUS).isin(IGNORED, UNREADABLE))


def parse_well_formed_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``parse_lines`` and keep only well-formed records."""
    return parse_lines(lines, feed).filter(is_well_formed())


def read_records(
    spark: SparkSession,
    path: str,
    feed: Feed,
    mode: ParseMode | str = ParseMode.PERMISSIVE,
) -> DataFrame:
    """Read a feed's files into ``file_path``, the feed's columns, raw text columns and a status.

    ``raw_text`` holds the whole line if Spark could not fully parse it.

    ``drop_malformed`` keeps only well-formed records, and ``fail_fast`` raises on the first action
    that hits a malformed one. Both validate every declared field, even for a plain ``count()``.
    """
    mode = ParseMode(mode)
    scan = read_files(
        spark, path, feed.file_format, _parser_schema(feed), **_parser_options(feed)
    )
    audit_columns = ["_metadata.file_path", col(CORRUPT_RECORD_COL).alias("raw_text")]
    records = _to_typed_columns(
        scan.select(*audit_columns, struct("*").alias(_FIELDS)), feed
    )
    if mode is ParseMode.PERMISSIVE:
        return records
    records = evaluate_together(records, except_for=["file_path"])
    if mode is ParseMode.DROP_MALFORMED:
        return records.filter(is_well_formed())
    error_msg = concat(
        lit(f"{MALFORMED_RECORD} of {feed.name}: "), to_json(struct("*"))
    )
    return records.filter(
        when(is_well_formed(), True).otherwise(raise_error(error_msg))
    )


def load_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    mode: ParseMode | str = ParseMode.PERMISSIVE,
) -> DataFrame:
    """Read a feed's files and return only its declared columns."""
    return read_records(spark, path, feed, mode).selectExpr(*map(quoted, feed.columns))


def load_validated_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Like ``load_feed``, for files that were already validated or written from typed data.

    No revalidation is needed, so filters and projections are pushed down to Spark's parser.
    """
    schema = feed.with_dates_as_text().schema
    options = {**feed.options, "mode": "FAILFAST"}
    df = read_files(spark, path, feed.file_format, schema, **options).toDF(
        *feed.columns
    )
    date_columns = {
        name.lower(): parse_date(
            col(quoted(name.lower())), feed.date_pattern, feed.last_year
        )
        for name in feed.date_fields
    }
    return df.withColumns(date_columns)


def _parser_schema(feed: Feed) -> StructType:
    to_convert = converted_fields(feed)
    fields = [
        StructField(field.name, StringType() if field in to_convert else field.dataType)
        for field in feed.schema
    ]
    return StructType(fields).add(CORRUPT_RECORD_COL, "string")


def _parser_options(feed: Feed) -> dict[str, str | bool | int]:
    return {
        **feed.options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
    }


def _parse_csv(lines: DataFrame, feed: Feed) -> DataFrame:
    fields = from_csv("line", _parser_schema(feed).toDDL(), _parser_options(feed))
    return lines.withColumn(_FIELDS, when(is_record_line(feed), fields))


def _parse_json(lines: DataFrame, feed: Feed) -> DataFrame:
    parse = partial(
        from_json, schema=_parser_schema(feed), options=_parser_options(feed)
    )
    parsed = lines.withColumn(_FIELDS, when(is_record_line(feed), parse("line")))
    str_fields = [field.name for field in feed.schema if field.dataType == StringType()]
    if not str_fields:
        return parsed
    needs_reparse = may_contain_reformatted_number(
        [f"{_FIELDS}.{quoted(name)}" for name in str_fields]
    )
    reparsed = parse(quote_numbers(col("line"), str_fields))
    return parsed.withColumn(
        _FIELDS, when(needs_reparse, reparsed).otherwise(col(_FIELDS))
    )


def _to_typed_columns(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Flatten the parsed struct into typed columns and add the parse status."""
    unparsed = col(f"{_FIELDS}.{CORRUPT_RECORD_COL}")
    corrupt = mismatch = unparsed.isNotNull()
    if feed.is_json:
        # The JSON parser reports syntax errors and invalid values alike, so recheck the syntax.
        corrupt &= ~is_json_object(
            unparsed, feed.options.get("allowSingleQuotes", True)
        )
    if feed.is_json and feed.extras:
        schema = _parser_schema(feed.without_extras())
        mismatch = from_json(unparsed, schema, _parser_options(feed))[
            CORRUPT_RECORD_COL
        ].isNotNull()

    to_convert = converted_fields(feed)
    text_columns = [text_column(field.name) for field in to_convert]
    require_unreserved_names(
        feed.columns, reserved=[*parsed.columns, *text_columns, STATUS]
    )
    select_exprs, conversions = [], {}
    for column, field in zip(feed.columns, feed.schema):
        field_expr = f"{_FIELDS}.{quoted(field.name)}"
        if feed.is_json:
            field_expr = f"IF(_broken, NULL, {field_expr})"
        if field not in to_convert:
            select_exprs.append(f"{field_expr} AS {quoted(column)}")
            continue
        select_exprs.append(f"{field_expr} AS {quoted(text_column(column))}")
        text = col(quoted(text_column(column)))
        conversions[column] = _parse_field(text, field.dataType, feed)
        if field.name not in feed.extras:
            mismatch |= text.isNotNull() & isnull(quoted(column))

    status = (
        when(col("_broken"), BROKEN)
        .when(mismatch, MISFIT)
        .when(isnotnull(_FIELDS), SOUND)
    )
    return (
        parsed.withColumn("_broken", corrupt)
        .selectExpr("*", *select_exprs)
        .withColumns(conversions)
        .withColumn(STATUS, status)
        .drop(_FIELDS, "_broken")
    )


def _parse_field(text: Column, data_type: DataType, feed: Feed) -> Column:
    if data_type == DateType():
        return parse_date(text, feed.date_pattern, feed.last_year)
    return parse_value(text, data_type)
