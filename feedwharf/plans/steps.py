"""Ingestion steps shared by several jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedwharf.concurrency import run_concurrently
from feedwharf.feeds import Feed
from feedwharf.functions.digests import digest
from feedwharf.operators.joins import semi_join, anti_join
from feedwharf.operators.verdicts import refused_files, rejection_reason
from feedwharf.sinks.files import materialize, materialize_intermediate
from feedwharf.sinks.quarantine import (
    ValidationResult,
    add_to_quarantine,
    split_by_outcome,
    write_by_outcome,
)
from feedwharf.sinks.versioned import VersionedTable
from feedwharf.sources.landing import land_lines
from feedwharf.sources.records import parse_records
from feedwharf.sources.tables import (
    saturates_cores,
    lines_path,
    read_lines,
    read_lines_to_parse,
)
from feedwharf.storage import create_scratch_folder

log = logging.getLogger(__name__)

# Default cut-off date for jobs that split their input into two batches.
MID_YEAR = "2024-07-01"

_LINEAGE_COLUMNS = ("line_id", "landed_at")


def is_before(column: str, cut_off: str) -> Column:
    """Check whether a ``timestamp_ntz`` column is earlier than an ISO date or timestamp."""
    return col(column) < lit(cut_off).cast("timestamp_ntz")


def land_all_files(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Write all of a feed's delivered files to a landing folder and return its path."""
    lines_df = read_lines(spark, data_dir, feed)
    return land_lines(
        lines_df, feed, compress=saturates_cores(spark, lines_path(data_dir, feed))
    )


def land_clean_files(
    spark: SparkSession, data_dir: str, feed: Feed, output_path: str
) -> str:
    """Write the files that pass a strict read to a landing folder and return its path.

    Every schema field is validated, regardless of which columns are used downstream. The table
    ``output_path/refused_files`` lists each rejected file and its first invalid line.
    """
    report_path = f"{output_path}/refused_files"
    rejected_df = materialize(
        refused_files(read_lines_to_parse(spark, data_dir, feed), feed), report_path
    )
    log.info("refused %s files are named in %s", feed.name, report_path)
    lines_df = read_lines(spark, data_dir, feed).drop(*_LINEAGE_COLUMNS)
    valid_df = anti_join(lines_df, rejected_df, ["file_name"])
    return land_lines(
        valid_df, feed, compress=saturates_cores(spark, lines_path(data_dir, feed))
    )


def store_lines(
    lines_df: DataFrame, feed: Feed, output_path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Write valid and quarantined records under ``output_path/deliveries`` and return both.

    ``extra_columns`` lists the archive columns to retain in addition to the feed's columns.
    """
    parsed_df = parse_records(lines_df, feed)
    columns = [*feed.columns, *extra_columns]
    return write_by_outcome(
        parsed_df, columns, rejection_reason(feed), f"{output_path}/deliveries"
    )


def store_and_split_lines(
    lines_df: DataFrame, feed: Feed, output_path: str, extra_columns: Sequence[str] = ()
) -> ValidationResult:
    """Run ``store_lines`` and return valid and quarantined records as separate DataFrames."""
    return split_by_outcome(
        store_lines(lines_df, feed, output_path, extra_columns),
        [*feed.columns, *extra_columns],
    )


def store_and_split_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed, output_path: str
) -> ValidationResult:
    """Run ``store_and_split_lines`` on a feed's entire archive."""
    return store_and_split_lines(
        read_lines_to_parse(spark, data_dir, feed), feed, output_path
    )


def merge_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output_path: str,
    merge_fn: Callable[[DataFrame], None],
) -> None:
    """Incrementally load files that are new or have new lines since the last run on ``output_path``.

    ``merge_fn`` receives the valid records with ``line_id`` and ``landed_at``. Rejected records are
    added to the table ``output_path/quarantine``. Files are marked as processed last, so
    ``merge_fn`` must be idempotent. A later run with no new data writes nothing.
    """
    merged_files = VersionedTable(spark, f"{output_path}/merged_files")
    lines_by_file = read_lines(spark, data_dir, feed).groupBy("file_name")
    files_df = lines_by_file.agg(digest(_LINEAGE_COLUMNS).alias("digest"))
    if previous_version := merged_files.latest():
        files_df = files_df.join(
            merged_files.read(previous_version), files_df.columns, "left_anti"
        )
    new_files_df = materialize_intermediate(files_df)
    if previous_version and new_files_df.isEmpty():
        return
    lines_df = semi_join(
        read_lines_to_parse(spark, data_dir, feed), new_files_df, ["file_name"]
    )
    valid_df, rejected_df = store_and_split_lines(
        lines_df, feed, create_scratch_folder(spark), _LINEAGE_COLUMNS
    )
    quarantine_rejected = partial(
        add_to_quarantine, rejected_df, f"{output_path}/quarantine"
    )
    run_concurrently(spark, [quarantine_rejected, partial(merge_fn, valid_df)])
    merged_files.append(new_files_df)
