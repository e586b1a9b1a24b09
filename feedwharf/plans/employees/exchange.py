"""Check which file formats round-trip the employee table without data loss."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwharf.concurrency import run_concurrently
from feedwharf.feeds import FREE_TEXT_CSV
from feedwharf.operators.compare import count_differences
from feedwharf.sinks.files import write_files
from feedwharf.sources.files import read_files
from feedwharf.sources.tables import read_with_full_parallelism
from feedwharf.storage import output_folder

FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": FREE_TEXT_CSV}


def employees_exchange_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the employee table in each format, read it back and count the mismatched rows.

    All formats preserve microseconds and line breaks. CSV cannot distinguish empty strings from
    nulls.
    """
    output_path = output_folder(spark, out_dir, "employees_exchange_formats")
    employees_df = read_with_full_parallelism(spark, data_dir, "employees")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{output_path}/employees.{file_format}"
        options = FORMAT_OPTIONS[file_format]
        write_files(employees_df, path, file_format, **options)
        return read_files(spark, path, file_format, employees_df.schema, **options)

    round_trip_dfs = run_concurrently(
        spark, (partial(round_trip, fmt) for fmt in FORMAT_OPTIONS)
    )
    return count_differences(
        employees_df, dict(zip(FORMAT_OPTIONS, round_trip_dfs)), "file_format"
    )
