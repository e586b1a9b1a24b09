"""Read a folder of Parquet files as a stream, live or as a replay of a stored table."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedwharf.concurrency import run_concurrently
from feedwharf.errors import ChangedInputError
from feedwharf.operators.joins import materialise_unless_small, semi_join, anti_join
from feedwharf.sinks.versioned import VersionedTable
from feedwharf.sources.files import list_files

BYTES_PER_BATCH = 256 * 2**30

_MAX_FILES_BEFORE_RESTART = 100
_MIN_BYTES_PER_CHUNK = 2**18

# Lineage columns that record the source file of each row in a chunk.
_SOURCE_METADATA_COLUMNS = {
    "_source_name": "_metadata.file_name",
    "_source_bytes": "_metadata.file_size",
}

# The file source treats a name containing one of these as a glob and re-reads other files.
_GLOB_CHARACTER = r"[\\{}\[\]*?]"


class _ReplaySource(NamedTuple):
    folder: str
    schema: StructType
    early_files: str


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_glob: str = "*",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder.

    ``file_glob`` filters by file name. Files are never skipped because of their age. A file name
    containing glob characters fails the query, since it would produce duplicate rows.
    """
    reader = spark.readStream.schema(schema).options(
        pathGlobFilter=file_glob,
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
    )
    file_name = url_decode("_metadata.file_name")
    invalid_name_error = raise_error(
        concat(lit("Rename the file to stream it: "), file_name)
    )
    has_valid_name = when(
        file_name.rlike(_GLOB_CHARACTER), invalid_name_error
    ).otherwise(True)
    return reader.parquet(folder).filter(has_valid_name)


def replay(
    spark: SparkSession,
    table_paths: Sequence[str],
    work_folder: str,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay stored Parquet tables through a streaming job, restarting it once partway through.

    ``start_query`` receives one stream per table and starts a query that terminates once it has
    caught up. The first run sees a subset of the files. The second resumes from the checkpoint
    and sees all of them.

    Multi-file tables are streamed in place. A file cannot span micro-batches, so single-file
    tables are first split into chunks in ``work_folder``, as are tables with glob characters in
    their file names. Either way, later calls process only new files. Files must be immutable.
    """
    sources = run_concurrently(
        spark,
        (
            partial(_prepare_replay_source, spark, path, f"{work_folder}/{i}")
            for i, path in enumerate(table_paths)
        ),
    )
    for is_first_run in (True, False):
        streams = [
            read_folder_stream(
                spark,
                source.folder,
                source.schema,
                source.early_files if is_first_run else "*",
            )
            for source in sources
        ]
        query = start_query(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _prepare_replay_source(
    spark: SparkSession, path: str, pieces_folder: str
) -> _ReplaySource:
    source_df = spark.read.parquet(path)
    chunk_table = VersionedTable(spark, pieces_folder)
    file_names = _first_file_names(spark, path)
    if (
        len(file_names) < 2
        or re.search(_GLOB_CHARACTER, file_names[0])
        or chunk_table.n_versions()
    ):
        _split_new_files(source_df, chunk_table)
        path, file_names = f"{pieces_folder}/v*", _first_file_names(
            spark, pieces_folder
        )
    glob_alternatives = ",".join(
        name.replace(",", r"\,") for name in file_names[: (len(file_names) + 1) // 2]
    )
    return _ReplaySource(path, source_df.schema, f"{{{glob_alternatives}}}")


def _first_file_names(spark: SparkSession, path: str) -> list[str]:
    """List file names up to twice the first run's limit, those with glob characters first."""
    names_df = list_files(spark, path).select(
        substring_index("file_path", "/", -1).alias("name")
    )
    sorted_df = names_df.orderBy(~col("name").rlike(_GLOB_CHARACTER), "name")
    return [name for (name,) in sorted_df.take(2 * _MAX_FILES_BEFORE_RESTART)]


def _split_new_files(source_df: DataFrame, chunk_table: VersionedTable) -> None:
    """Split unprocessed source files into chunks and append them to ``chunk_table``."""
    pending_df = source_df.withColumns(
        {alias: col(field) for alias, field in _SOURCE_METADATA_COLUMNS.items()}
    )
    if latest_version := chunk_table.latest():
        processed_files_df = materialise_unless_small(
            chunk_table.read(latest_version)
            .select(*_SOURCE_METADATA_COLUMNS)
            .distinct()
        )
        pending_df = anti_join(
            pending_df, processed_files_df, list(_SOURCE_METADATA_COLUMNS)
        )
        if changed_row := semi_join(
            pending_df, processed_files_df, ["_source_name"]
        ).first():
            raise ChangedInputError(
                f"{changed_row['_source_name']} has changed since it was streamed"
            )
    file_counts_df = pending_df.groupBy(*_SOURCE_METADATA_COLUMNS).count()
    n_rows, n_bytes = (
        file_counts_df.agg(F.sum("count"), F.sum("_source_bytes")).fillna(0).first()
    )
    if n_rows or not latest_version:
        max_chunks = 2 * source_df.sparkSession.sparkContext.defaultParallelism
        n_chunks = max(2, min(n_bytes // _MIN_BYTES_PER_CHUNK, max_chunks))
        rows_per_chunk = math.ceil(n_rows / n_chunks)
        chunk_table.commit(
            chunk_table.stage(
                pending_df,
                latest_version,
                append=True,
                maxRecordsPerFile=rows_per_chunk,
            )
        )
