"""Report how strict and permissive reads would handle archived deliveries.

Lines are partially aggregated to per-file counts in each task, so large files don't cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedwharf.feeds import Feed
from feedwharf.functions.text import quoted
from feedwharf.modes import ParseMode
from feedwharf.sources import records
from feedwharf.sources.records import (
    is_malformed,
    is_unreadable,
    classify_lines,
    parse_lines,
)


def fails_strict_read() -> Column:
    """Return a condition matching parsed lines that cause a strict read to reject their file."""
    return is_malformed() | is_unreadable()


def file_verdicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's ``line_count_conditions`` counts, ``first_bad_line`` and ``accepted``."""
    counts = [
        count_if(condition).alias(name)
        for name, condition in records.line_count_conditions().items()
    ]
    first_bad_line = F.min(when(fails_strict_read(), col("line_no"))).alias(
        "first_bad_line"
    )
    return (
        classify_lines(lines, feed)
        .groupBy("file_name")
        .agg(*counts, first_bad_line)
        .withColumn("accepted", isnull("first_bad_line"))
    )


def refused_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return files rejected by a strict read, with the first bad line's number, status and text."""
    first_error = F.min(
        struct(col("line_no").alias("first_bad_line"), records.STATUS, "line")
    )
    return (
        classify_lines(lines, feed)
        .filter(fails_strict_read())
        .groupBy("file_name")
        .agg(first_error.alias("first"))
        .select("file_name", "first.*")
    )


def rows_by_parse_mode(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows loaded (``n_rows``) and dropped (``n_lost``) under each ``parse_mode``.

    Under ``fail_fast``, a bad line rejects its entire file but doesn't affect other files.
    """
    count_expr_by_mode = {
        ParseMode.PERMISSIVE: "n_records",
        ParseMode.DROP_MALFORMED: "n_records - n_malformed",
        ParseMode.FAIL_FAST: "IF(accepted, n_records, 0)",
    }
    mode_totals = [
        struct(
            lit(mode.value).alias("parse_mode"),
            expr(f"coalesce(sum({count_expr}), 0) AS n_rows"),
            expr(f"coalesce(sum(n_records - ({count_expr})), 0) AS n_lost"),
        )
        for mode, count_expr in count_expr_by_mode.items()
    ]
    return (
        file_verdicts(lines, feed)
        .agg(array(*mode_totals).alias("modes"))
        .select(inline("modes"))
    )


def field_misfits(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the mismatch count, file count and first line of each mismatched schema field."""
    feed = feed.without_free_text()
    mismatched_df = parse_lines(lines, feed).filter(records.is_schema_mismatch())
    if feed.is_json:
        mismatched_df = mismatched_df.withColumn(
            "_sent", from_json("line", "map<string, string>")
        )
        raw_values = {name: col("_sent")[name] for name in feed.schema.names}
    else:
        names = [field.name for field in records.converted_fields(feed)]
        raw_values = {
            name: col(quoted(records.text_column(name.lower()))) for name in names
        }
    failed_fields = [
        when(raw_value.isNotNull() & isnull(quoted(name.lower())), name)
        for name, raw_value in raw_values.items()
    ]
    return (
        mismatched_df.withColumn("field_name", explode(array(*failed_fields)))
        .filter(isnotnull("field_name"))
        .groupBy("field_name")
        .agg(
            count("*").alias("n_misfits"),
            count_distinct("file_name").alias("n_files"),
            F.min("line_id").alias("first_line_id"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def rejection_reason(feed: Feed) -> Column:
    """Return the reason a record fails validation against its feed's schema, or null if valid.

    Spark makes every field of a file nullable, so required fields are checked separately. The
    first matching reason is used: ``field_count`` for corrupt CSV or ``syntax`` for corrupt JSON,
    then ``bad_<column>`` or ``missing_<column>`` in field order, and finally ``misfit``.
    """
    reason = when(records.is_corrupt(), "syntax" if feed.is_json else "field_count")
    for column, field in zip(feed.columns, feed.schema):
        is_null = isnull(quoted(column))
        if field in records.converted_fields(feed.without_extras()):
            has_raw_value = isnotnull(quoted(records.text_column(column)))
            reason = reason.when(is_null & has_raw_value, f"bad_{column}")
        if not field.nullable:
            reason = reason.when(is_null, f"missing_{column}")
    return reason.when(is_malformed(), records.MISFIT)


def filter_valid_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse archived lines and keep well-formed records with a value in every required field."""
    return records.parse_records(lines, feed).filter(rejection_reason(feed).isNull())
