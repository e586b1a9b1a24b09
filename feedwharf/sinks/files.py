"""Write DataFrames to files, guarding against overwriting their own input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwharf import storage
from feedwharf.errors import OverwritesInputError
from feedwharf.feeds import Feed
from feedwharf.functions.text import quoted
from feedwharf.modes import SaveMode

# By default, Spark writes timestamps in text formats with only millisecond precision.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_DEFAULTS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": _MICROSECOND_TIMESTAMP_OPTIONS,
    "parquet": {"compression": "snappy"},
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    mode: SaveMode | str = SaveMode.OVERWRITE,
    partition_by: Sequence[str] = (),
    **options: str | bool | int,
) -> None:
    """Write ``df`` to a folder with one file per task, without a shuffle.

    Args:
        path: Output folder. It may also be passed as an entry of an unpacked options mapping.
        file_format: Output format. Defaults to the session's format, normally snappy Parquet.
        partition_by: Columns to partition the output by.
        options: Spark writer options, such as ``compression``, ``sep`` or ``dateFormat``.

    Raises:
        OverwritesInputError: If the folder to overwrite contains files that ``df`` reads.
            Spark would delete the folder's contents and then fail.
    """
    mode = SaveMode(mode)
    if mode is SaveMode.OVERWRITE and _reads_from(df, path):
        raise OverwritesInputError(
            f"cannot replace {path}: the rows to write are read from it"
        )
    defaults = {
        "partitionOverwriteMode": "static",
        **_FORMAT_DEFAULTS.get(file_format, {}),
    }
    df.write.save(
        path,
        file_format,
        mode.spark_name,
        list(partition_by) or None,
        **{**defaults, **options},
    )


def write_feed(df: DataFrame, path: str, feed: Feed) -> None:
    """Overwrite a folder using the feed's file format, field names, date pattern and options."""
    feed_df = df.selectExpr(*map(quoted, feed.columns)).toDF(*feed.schema.names)
    write_files(
        feed_df, path, feed.file_format, dateFormat=feed.date_pattern, **feed.options
    )


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back."""
    write_files(df, path, "parquet", partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_intermediate(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so it survives executor loss."""
    return materialize(df, f"{storage.create_scratch_folder(df.sparkSession)}/rows")


def _reads_from(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    if not storage.exists(spark, path):
        return False
    qualified_path = storage.qualify_path(spark, path)
    return any(
        storage.is_within(root, qualified_path)
        or storage.is_within(qualified_path, root)
        for root in storage.input_roots(df)
    )
