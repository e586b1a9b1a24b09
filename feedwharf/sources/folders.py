"""List and read all files in a directory, including those that Spark's readers skip.

Spark skips empty files and names that start with an underscore or a dot. Here, executors access
files through Arrow's file systems instead: local or mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from feedwharf import storage
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_name`` (relative to ``folder``), ``n_bytes`` and ``modified_at``.

    Executors list the subdirectories breadth-first. If ``folder`` is itself a file, its
    ``file_name`` is the empty string.
    """
    uri = arrow_uri(spark, storage.require_exists(spark, folder))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                yield _list_entries(file_system, root, _join_path(root, name))

    ship_library(spark)
    levels = []
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_name"))
    while True:
        levels.append(
            materialize_intermediate(
                folders.mapInArrow(list_folders, from_arrow_schema(_LISTING_SCHEMA))
            )
        )
        folders = levels[-1].where("is_folder")
        if not (n_folders := folders.count()):
            return (
                reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
            )
        folders = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )


def with_content(
    files: DataFrame, folder: str, name_col: Column, unpack: bool = False
) -> DataFrame:
    """Add a ``content`` column with each file's bytes, or null if the file cannot be read.

    Each file must fit in memory. With ``unpack``, files are decompressed based on their extension.
    """
    spark = files.sparkSession
    uri = arrow_uri(spark, folder)
    compression = "detect" if unpack else None

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for i, name in enumerate(batch["_name"].to_pylist()):
                content = _try_read_bytes(
                    file_system, _join_path(root, name), compression
                )
                yield batch.slice(i, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    ship_library(spark)
    df = files.withColumn("_name", name_col).repartition(
        spark.sparkContext.defaultParallelism
    )
    schema = df.withColumn("content", lit(None).cast("binary")).schema
    return df.mapInArrow(read_contents, schema).drop("_name")


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI accepted by ``FileSystem.from_uri``."""
    return re.sub(
        "^s3[an]:", "s3:", quote(storage.qualify_path(spark, location), safe=":/@")
    )


def _join_path(root: str, name: str) -> str:
    return f"{root}/{name}" if name else root


def _list_entries(file_system: FileSystem, root: str, path: str) -> pa.RecordBatch:
    path_info = file_system.get_file_info(path)
    entries = (
        [path_info]
        if path_info.is_file
        else file_system.get_file_info(FileSelector(path))
    )
    rows = [
        (
            entry.path[len(root) + 1 :],
            entry.size,
            entry.mtime,
            entry.type == FileType.Directory,
        )
        for entry in entries
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_LISTING_SCHEMA)))


def _try_read_bytes(
    file_system: FileSystem, path: str, compression: str | None
) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression) as stream:
            return stream.read()
    except OSError:
        return None
