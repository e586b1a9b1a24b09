"""Load source files in place, rejecting any file that contains a malformed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedwharf.feeds import Feed
from feedwharf.functions.text import quoted
from feedwharf.modes import SaveMode
from feedwharf.operators.columns import evaluate_together
from feedwharf.operators.joins import anti_join
from feedwharf.sinks.files import write_files
from feedwharf.sources.files import read_files
from feedwharf.sources.records import is_malformed, read_records


def load_clean_files(
    spark: SparkSession, path: str, feed: Feed, report_path: str
) -> DataFrame:
    """Load the feed files that contain no malformed records.

    Writes each rejected file's ``file_path`` and ``n_malformed`` to a new table at ``report_path``.
    """
    rejected_files = (
        read_records(spark, path, feed.without_free_text())
        .transform(evaluate_together, except_for=["file_path"])
        .filter(is_malformed())
        .groupBy("file_path")
        .agg(count("*").alias("n_malformed"))
    )
    write_files(rejected_files, report_path, "parquet", SaveMode.ERROR_IF_EXISTS)
    report = read_files(spark, report_path, "parquet", rejected_files.schema)
    accepted_records = anti_join(read_records(spark, path, feed), report, ["file_path"])
    return accepted_records.select(*map(quoted, feed.columns))
