"""Ingest source files into a raw archive that downstream jobs read from.

The archive stores raw text with its source file and position, so data can be revalidated and
reloaded at any time without listing and opening millions of small files again.

A file's name is its path relative to the source directory, and its landing time is its modification
time. Invalid UTF-8 text is archived as null. Empty and hidden files are ingested too; only Hadoop
checksum files and in-progress writes are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    encode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    substr,
    try_validate_utf8,
    url_decode,
    when,
    xxhash64,
)

from feedwharf import storage
from feedwharf.modes import SaveMode
from feedwharf.operators.joins import lookup_join, materialise_unless_small, anti_join
from feedwharf.sinks.files import materialize_intermediate, write_files
from feedwharf.sources.files import read_files_recursive, read_files
from feedwharf.sources.folders import list_files_recursive, with_content
from feedwharf.sources.rows import from_rows
from feedwharf.sources.tables import LINE_SCHEMA, TEXT_SCHEMA

# Line IDs are generated in this many interleaved series, so no single task processes all files.
_ID_SERIES = 1024

_CHECKSUM_OR_TEMP_PATTERN = r"(^|/)\.[^/]+\.crc\z|(^|/)_temporary/|\._COPYING_\z"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))"


def archive_new_files(spark: SparkSession, source: str, archive_path: str) -> DataFrame:
    """Append the lines of files at or under ``source`` whose names are not yet in the archive.

    An empty file is archived as one empty line. Returns the appended rows.
    """
    archived_names, last_id = _read_archive_state(spark, archive_path, LINE_SCHEMA)
    scanned = anti_join(_scan_lines(spark, source), archived_names, ["file_name"])
    is_empty_or_hidden = (col("n_bytes") == 0) | col("file_name").rlike(
        _HIDDEN_PATH_PATTERN
    )
    skipped = _find_new_files(spark, source, archived_names).filter(is_empty_or_hidden)
    skipped_lines = _split_lines(
        with_content(skipped, source, col("below_source"), unpack=True)
    )
    # Materialize first so the positions used to number the lines are stable.
    numbered = _number_lines(
        materialize_intermediate(scanned.unionByName(skipped_lines)), last_id
    )
    write_files(numbered, archive_path, "parquet", SaveMode.APPEND)
    return numbered


def archive_new_texts(spark: SparkSession, source: str, archive_path: str) -> DataFrame:
    """Like ``archive_new_files``, but with one row per file. Each file must fit in memory."""
    archived, last_id = _read_archive_state(spark, archive_path, TEXT_SCHEMA)
    numbered = materialize_intermediate(
        with_content(
            _find_new_files(spark, source, archived), source, col("below_source")
        ).select(
            (last_id + 1 + monotonically_increasing_id()).alias("file_id"),
            "file_name",
            "landed_at",
            _decode_utf8(col("content")).alias("body"),
        )
    )
    write_files(numbered, archive_path, "parquet", SaveMode.APPEND)
    return numbered


def _read_archive_state(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, int]:
    """Return the archived file names and the maximum ID in the archive's first column."""
    archive = from_rows(spark, [], schema)
    if storage.exists(spark, path):
        archive = read_files(spark, path, "parquet", schema)
    last_id = archive.agg(F.max(archive.columns[0])).first()[0] or 0
    return materialise_unless_small(archive.select("file_name").distinct()), last_id


def _find_new_files(
    spark: SparkSession, source: str, archived_names: DataFrame
) -> DataFrame:
    files = list_files_recursive(spark, source).select(
        col("file_name").alias("below_source"),
        _file_name(source, col("file_name")),
        col("modified_at").cast("timestamp_ntz").alias("landed_at"),
        "n_bytes",
    )
    data_files = files.filter(~col("file_name").rlike(_CHECKSUM_OR_TEMP_PATTERN))
    return data_files.join(archived_names, "file_name", "left_anti")


def _file_name(source: str, relative_path: Column) -> Column:
    """Return the relative path, or the base name if ``source`` is a single file."""
    base_name = lit(source.rpartition("/")[2])
    return (
        when(relative_path == "", base_name).otherwise(relative_path).alias("file_name")
    )


def _scan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of files visible to Spark's reader, which can split large files into tasks."""
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(
        path, lit(len(f"{storage.qualify_path(spark, source)}/") + 1)
    )
    return read_files_recursive(spark, source, "text").select(
        _file_name(source, relative_path),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        _decode_utf8(col("value")).alias("line"),
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into lines the same way as Spark's text reader."""
    # Latin-1 maps every byte to a character, so lines can be split before UTF-8 validation.
    raw = regexp_replace(
        decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF|(\r\n?|\n)\z", ""
    )
    lines = posexplode_outer(split(raw, r"\r\n?|\n")).alias("position", "raw")
    return files.select("file_name", "landed_at", lines).select(
        "file_name",
        "landed_at",
        lit(0).alias("split"),
        coalesce("position", lit(0)).alias("position"),
        _decode_utf8(encode("raw", "ISO-8859-1")).alias("line"),
    )


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def _number_lines(lines: DataFrame, last_id: int) -> DataFrame:
    """Assign line IDs and line numbers from per-split line counts.

    This avoids sorting a file's lines or shuffling them into a single partition.
    """
    series_window = Window.partitionBy("series").orderBy("file_name", "split")
    file_window = Window.partitionBy("series", "file_name").orderBy("split")
    splits = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .withColumn("series", pmod(xxhash64("file_name"), _ID_SERIES))
        .withColumn("last_in_series", F.sum("n_lines").over(series_window))
        .withColumn("last_in_file", F.sum("n_lines").over(file_window))
    )
    offset_from_end = col("last_position") - col("position")
    position_in_series = col("last_in_series") - offset_from_end
    return lookup_join(
        lines, materialise_unless_small(splits), ["file_name", "split"]
    ).select(
        (last_id + position_in_series * _ID_SERIES + col("series")).alias("line_id"),
        "file_name",
        (col("last_in_file") - offset_from_end).alias("line_no"),
        "landed_at",
        "line",
    )
