"""Read files and directories in any format that Spark supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedwharf import storage


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: StructType | str | None = None,
    **options: str | bool | float,
) -> DataFrame:
    """Read a file, or all data files in a directory.

    Args:
        path: The input path. It may also be passed as an entry of an unpacked options dict.
        file_format: ``json``, ``csv``, ``text``, ``parquet`` and so on. Defaults to the session's
            default format, normally Parquet.
        schema: An explicit schema, or that of another DataFrame. If omitted, Parquet uses the
            schema stored in its files and JSON needs an extra pass for schema inference.
        options: Spark reader options, such as ``mode``, ``dateFormat``, ``header``, ``sep``,
            ``nullValue``, ``inferSchema`` or ``allowSingleQuotes``. Compression is detected from
            the file extension.

    Spark applies ``mode`` only to the columns that a query uses. ``records.load_feed`` validates
    all columns.
    """
    return spark.read.load(path, file_format, schema, **options)


def read_files_recursive(
    spark: SparkSession, location: str, file_format: str
) -> DataFrame:
    """Read files recursively, without partition discovery. The location must exist."""
    storage.require_exists(spark, location)
    return read_files(spark, location, file_format, recursiveFileLookup=True)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path`` and ``n_bytes`` for each data file under ``folder`` without opening it.

    Marker files, checksum files and empty files are excluded.
    """
    listing = read_files_recursive(spark, folder, "binaryFile")
    return listing.select(
        col("path").alias("file_path"), col("length").alias("n_bytes")
    )
