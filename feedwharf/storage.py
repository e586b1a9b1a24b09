"""Utilities for directories and small marker files on any file system that Spark supports."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import closing
from functools import cache
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from feedwharf.errors import ConfigurationError, MissingLocationError

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class DiskUsage(NamedTuple):
    n_files: int
    n_bytes: int


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
        )
    return _process_temp_folder()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with no executors outside the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a job's output directory: ``out_dir`` if set, else a new path on shared storage."""
    folder = out_dir.rstrip("/") if out_dir else _unique_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage for intermediate data, deleted on application exit."""
    folder = _unique_folder_path(spark, "scratch")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise if it does not exist."""
    if not exists(spark, location):
        raise MissingLocationError(f"no file or folder at {location}")
    return location


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so locations can be compared."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_within(location: str, folder: str) -> bool:
    """Return whether ``location`` equals or is under ``folder``. Both must be fully qualified."""
    return PurePosixPath(location).is_relative_to(folder)


def get_disk_usage(spark: SparkSession, location: str) -> DiskUsage:
    """Return the number and total size of the files at or under a location."""
    file_system, path = _get_fs_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def input_files(df: DataFrame) -> list[str]:
    """Return the input file paths of ``df``, in the same format as ``qualify_path``."""
    return [unquote(uri) for uri in df.inputFiles()]


def input_roots(df: DataFrame) -> list[str]:
    """Return the root paths that ``df`` reads from, without listing their contents."""
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    leaves = as_list(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return [
        root.toString()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
        for root in as_list(relation.location().rootPaths())
    ]


def count_row_groups(spark: SparkSession, location: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    _, path = _get_fs_and_path(spark, location)
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, location).decode()


def create_file_atomically(
    spark: SparkSession, location: str, content: str | bytes
) -> bool:
    """Create a small file atomically. Returns False if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    if file_system.exists(path):
        return False
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)
    return file_system.rename(temp_path, path)


@cache
def _process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="feedwharf-")


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/feedwharf/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
