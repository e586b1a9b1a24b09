"""Reconcile delivered files against a manifest of expected files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    try_validate_utf8,
    when,
)

from feedwharf.errors import DeliveryError
from feedwharf.operators.rows import union_by_name
from feedwharf.sinks.files import materialize
from feedwharf.sources.folders import list_files_recursive, with_content

OK = "ok"
MISSING = "missing_file"
UNEXPECTED = "unexpected"
UNREADABLE = "error_loading"

_MAX_ERROR_EXAMPLES = 10


def audit_manifest(manifest_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return the ``status``, due date and landing time of each expected or delivered file.

    Args:
        manifest_df: ``dataset``, ``file_name`` and ``due_date``. May contain duplicate files.
        delivered_df: ``dataset``, ``file_name``, ``landed_at`` and ``readable``, with any number of
            rows per file.

    Both inputs go through one aggregation, which reduces each file to one row per task map-side.
    """
    expected_df = manifest_df.select(
        "dataset", "file_name", "due_date", lit(True).alias("listed")
    )
    return (
        union_by_name(expected_df, delivered_df)
        .groupBy("dataset", "file_name")
        .agg(
            bool_or("listed").alias("listed"),
            bool_and("readable").alias("readable"),
            F.min("due_date").alias("due_date"),
            F.max("landed_at").alias("landed_at"),
        )
        .select("dataset", "file_name", _delivery_status(), "due_date", "landed_at")
    )


def audit_folder(folder: str, manifest_df: DataFrame) -> DataFrame:
    """Read every file under a folder in full and reconcile it with the manifest on ``file_path``.

    Returns ``status``, ``n_bytes`` and ``body`` for each expected or present file, including empty
    and hidden files. Size and body are null for files that cannot be opened or aren't valid UTF-8.
    """
    files_df = with_content(
        list_files_recursive(manifest_df.sparkSession, folder), folder, col("file_name")
    )
    body = try_validate_utf8(col("content").cast("string")).alias("body")
    delivered_df = files_df.select(col("file_name").alias("file_path"), body)
    expected_df = manifest_df.select("file_path", lit(True).alias("listed")).distinct()
    return (
        delivered_df.withColumn("readable", isnotnull("body"))
        .join(expected_df, "file_path", "full")
        .select(
            "file_path",
            _delivery_status(),
            expr("bigint(octet_length(body)) AS n_bytes"),
            "body",
        )
    )


def require_complete_delivery(
    audit_df: DataFrame,
    errors_path: str,
    name_columns: Sequence[str] = ("dataset", "file_name"),
) -> None:
    """Raise ``DeliveryError`` if an audit shows missing or unreadable files.

    All failing audit rows are written to ``errors_path``. The exception includes that path, the
    failure count and a few examples.
    """
    errors_df = materialize(
        audit_df.filter(col("status").isin(MISSING, UNREADABLE)), errors_path
    )
    statuses_df = errors_df.select(
        concat_ws("/", *name_columns).alias("name"), "status"
    )
    if examples := statuses_df.orderBy("name").take(_MAX_ERROR_EXAMPLES):
        details = ", ".join(f"{name} ({status})" for name, status in examples)
        message = f"{errors_df.count()} expected files are missing or unreadable, such as {details}"
        raise DeliveryError(message, errors_path)


def summarise_timeliness(audit_df: DataFrame) -> DataFrame:
    """Count the on-time, late and missing files in an audit by dataset and due month.

    A file is on time if its latest landing time is on or before its due date. ``n_unreadable``
    counts delivered files that could not be read, whether on time or late.
    """
    days_late = datediff(to_date("landed_at"), "due_date")
    return (
        audit_df.filter(isnotnull("due_date"))
        .groupBy("dataset", trunc("due_date", "month").alias("due_month"))
        .agg(
            count("*").alias("n_due"),
            count_if(days_late <= 0).alias("n_on_time"),
            count_if(days_late > 0).alias("n_late"),
            count_if(col("status") == MISSING).alias("n_missing"),
            count_if(col("status") == UNREADABLE).alias("n_unreadable"),
            F.max(when(days_late > 0, days_late)).alias("most_days_late"),
        )
    )


def _delivery_status() -> Column:
    """Derive ``status`` from ``readable`` (null if missing) and ``listed`` (null if unexpected)."""
    return (
        when(isnull("readable"), MISSING)
        .when(isnull("listed"), UNEXPECTED)
        .when(col("readable"), OK)
        .otherwise(UNREADABLE)
        .alias("status")
    )
