"""Quarantine invalid lines for later inspection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from feedwharf import storage
from feedwharf.functions.text import quoted
from feedwharf.modes import SaveMode
from feedwharf.operators.columns import require_unreserved_names
from feedwharf.sinks.files import materialize, materialize_intermediate, write_files

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def with_outcome(
    records: DataFrame, columns: Sequence[str], reason: Column
) -> DataFrame:
    """Prepare parsed records for a write partitioned by ``outcome``.

    Records with a non-null ``reason`` are quarantined. Only those retain raw text and lineage.
    """
    require_unreserved_names(records.columns, reserved=["reason", OUTCOME])
    is_rejected = col("reason").isNotNull()
    audit_columns = [name for name in (*LINEAGE_COLUMNS, "line") if name not in columns]
    return records.withColumn("reason", reason).select(
        *map(quoted, columns),
        *(when(is_rejected, col(name)).alias(name) for name in audit_columns),
        "reason",
        when(is_rejected, QUARANTINE).otherwise(ACCEPTED).alias(OUTCOME),
    )


def split_by_outcome(df: DataFrame, columns: Sequence[str]) -> ValidationResult:
    """Split stored ``with_outcome`` output in two. Each result scans only its own partition."""
    outcome = col(OUTCOME)
    return ValidationResult(
        accepted=df.filter(outcome == ACCEPTED).select(*map(quoted, columns)),
        quarantined=df.filter(outcome == QUARANTINE).select(
            *LINEAGE_COLUMNS, "line", "reason"
        ),
    )


def write_by_outcome(
    records: DataFrame, columns: Sequence[str], reason: Column, path: str
) -> DataFrame:
    """Write parsed records to the ``outcome=accepted`` and ``outcome=quarantine`` partitions.

    A single write produces both, so each line is parsed once, nothing is cached, and neither
    partition is committed without the other. Returns the rows of both partitions.
    """
    return materialize(
        with_outcome(records, columns, reason), path, partition_by=[OUTCOME]
    )


def add_to_quarantine(rows: DataFrame, path: str) -> None:
    """Idempotently append rows to a Parquet directory, skipping those already present."""
    spark = rows.sparkSession
    if storage.exists(spark, path):
        rows = materialize_intermediate(
            rows.exceptAll(spark.read.schema(rows.schema).parquet(path))
        )
        if rows.isEmpty():
            return
    write_files(rows, path, "parquet", SaveMode.APPEND)
