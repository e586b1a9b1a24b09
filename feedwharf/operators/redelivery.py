"""Detect duplicate files that were redelivered under a different name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct

from feedwharf.functions.digests import digest
from feedwharf.operators.joins import lookup_join, semi_join
from feedwharf.sinks.files import materialize_intermediate

_LINES_PER_BLOCK = 100_000


def find_redeliveries(lines_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each file that duplicates an earlier one, with its ``original_file`` and ``n_lines``.

    Files are compared only if they match on the ``within`` columns. Among identical files, the
    original is the first to land, with ties broken by name. A file with an unreadable line never
    matches another.

    Each file is identified by a digest of its numbered lines. The digest supports partial
    aggregation, so no task has to hold a whole file and no line text is shuffled. Duplicates are
    then found by grouping on the digest, which avoids pairwise comparison.
    """
    file_keys = [*within, "file_name"]
    digests_df = materialize_intermediate(_compute_file_digests(lines_df, file_keys))
    files_with_gaps_df = digests_df.filter("NOT is_numbered_through").select(*file_keys)
    if not files_with_gaps_df.isEmpty():
        renumbered_df = _renumber_lines(
            semi_join(lines_df, files_with_gaps_df, file_keys), file_keys
        )
        digests_df = materialize_intermediate(
            digests_df.filter("is_numbered_through").union(
                _compute_file_digests(renumbered_df, file_keys)
            )
        )

    content_keys = [*within, "n_lines", "digest"]
    earliest_file = F.min(struct("first_landed_at", "file_name"))["file_name"]
    originals_df = (
        digests_df.groupBy(*content_keys)
        .agg(earliest_file.alias("original_file"), count("*").alias("n_files"))
        .filter("n_files > 1")
    )
    return (
        lookup_join(digests_df, originals_df, content_keys)
        .filter("file_name != original_file")
        .select(*file_keys, "original_file", "n_lines")
    )


def _compute_file_digests(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the digest and line statistics of each fully readable file."""
    return (
        lines_df.groupBy(*file_keys)
        .agg(
            digest(["line_no", "line"]).alias("digest"),
            count("*").alias("n_lines"),
            F.min("landed_at").alias("first_landed_at"),
            expr("count(line) = count(*) AS is_readable"),
            expr("min(line_no) = 1 AND max(line_no) = count(*) AS is_numbered_through"),
        )
        .filter("is_readable")
    )


def _renumber_lines(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Renumber each file's lines from 1 without gaps, in order, sorting one block at a time."""
    block_keys = [*file_keys, "block"]
    with_block_df = lines_df.withColumn(
        "block", expr(f"line_no DIV {_LINES_PER_BLOCK}")
    )
    running_count = F.sum("count").over(Window.partitionBy(*file_keys).orderBy("block"))
    offsets_df = (
        with_block_df.groupBy(*block_keys)
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no", "line_id")
    )
    return lookup_join(with_block_df, offsets_df, block_keys).withColumn(
        "line_no", col("offset") + block_row_number
    )
