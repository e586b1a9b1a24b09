"""Pre-load audit reports on the completeness and data quality of delivered files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from feedwharf.concurrency import run_concurrently
from feedwharf.feeds import ALL_FEEDS, KNOWN_DATE_PATTERNS, Feed
from feedwharf.operators.dialects import (
    detect_date_patterns,
    field_drift,
    count_line_endings,
)
from feedwharf.operators.manifest import (
    audit_manifest,
    summarise_timeliness,
    require_complete_delivery,
)
from feedwharf.operators.redelivery import find_redeliveries
from feedwharf.operators.rows import union_with_source_label
from feedwharf.operators.verdicts import (
    field_misfits,
    file_verdicts,
    rows_by_parse_mode,
)
from feedwharf.sources.tables import (
    TEXT_TABLE,
    read_lines,
    read_lines_to_parse,
    read_table,
)
from feedwharf.storage import output_folder


def input_manifest_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, gate: bool = False
) -> DataFrame:
    """Flag the files that are missing, unreadable or unexpected.

    If ``gate`` is set, missing or unreadable files are listed in the ``faulty_files`` table and
    raise an error.
    """
    lines_by_dataset = {
        feed.name: read_lines(spark, data_dir, feed) for feed in ALL_FEEDS
    }
    lines_by_dataset["text"] = read_table(
        spark, data_dir, TEXT_TABLE
    ).withColumnRenamed("body", "line")
    delivered_df = union_with_source_label(lines_by_dataset, "dataset").select(
        "dataset", "file_name", "landed_at", isnotnull("line").alias("readable")
    )
    audit_df = audit_manifest(
        read_table(spark, data_dir, "expected_files"), delivered_df
    )
    if gate:
        output_path = output_folder(spark, out_dir, "input_manifest_audit")
        require_complete_delivery(audit_df, f"{output_path}/faulty_files")
    return audit_df


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise on-time delivery of the expected files by dataset and month."""
    return summarise_timeliness(input_manifest_audit(spark, data_dir))


def strict_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would pass a strict read, and where it would first fail."""
    return _union_feed_reports(spark, data_dir, file_verdicts)


def parse_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's retained and dropped records under each parse mode."""
    return _union_feed_reports(spark, data_dir, rows_by_parse_mode)


def schema_mismatches_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields whose values cause malformed records, so producers know what to fix."""
    return _union_feed_reports(spark, data_dir, field_misfits)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name, to avoid loading them twice."""
    lines_by_dataset = {
        feed.name: read_lines(spark, data_dir, feed) for feed in ALL_FEEDS
    }
    return find_redeliveries(
        union_with_source_label(lines_by_dataset, "dataset"), within=["dataset"]
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fields and value types of the JSON feeds by month to detect schema drift."""
    return _union_feed_reports(
        spark, data_dir, field_drift, [f for f in ALL_FEEDS if f.is_json]
    )


def file_date_patterns(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = KNOWN_DATE_PATTERNS
) -> DataFrame:
    """Detect each file's date pattern, so files rejected for their dates can be reloaded."""
    return _union_feed_reports(
        spark,
        data_dir,
        lambda lines_df, feed: detect_date_patterns(
            lines_df, feed, feed.date_fields[0], patterns
        ),
    )


def text_file_line_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text file's line endings by type to detect mixed endings or possible truncation."""
    return count_line_endings(read_table(spark, data_dir, TEXT_TABLE))


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Feed], DataFrame],
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> DataFrame:
    def build_feed_report(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, report_fn(read_lines_to_parse(spark, data_dir, feed), feed)

    reports = run_concurrently(
        spark, (partial(build_feed_report, feed) for feed in feeds)
    )
    return union_with_source_label(dict(reports), "dataset")
