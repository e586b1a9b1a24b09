"""Write, scan, upsert and compact the quote history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    year,
    zeroifnull,
)

from feedwharf.feeds import STOCKS
from feedwharf.operators.compare import find_mismatched_records
from feedwharf.operators.merge import DELIVERY_ORDER, latest_per_key, upsert
from feedwharf.plans.steps import merge_new_deliveries
from feedwharf.sinks.compaction import TARGET_BYTES, compact
from feedwharf.sinks.files import materialize, materialize_intermediate, write_files
from feedwharf.sinks.layout import file_layout, partition_layout
from feedwharf.sinks.partitioned import PartitionedTable
from feedwharf.sources.files import read_files
from feedwharf.sources.tables import read_table
from feedwharf.storage import output_folder

YEAR = "quote_year"
QUOTE_KEY = ("symbol", "date")


def stocks_parquet_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = "2022-01-01",
    last_day: str = "2022-12-31",
    price_above: float = 100,
) -> DataFrame:
    """Write the history as Parquet and read back the quotes in a date range above a given price.

    Filter literals are cast to their column types, so predicate pushdown can skip row groups using
    Parquet statistics.
    """
    path = f"{output_folder(spark, out_dir, 'stocks_parquet_scan')}/quotes"
    write_files(read_table(spark, data_dir, "stocks"), path)
    in_date_range = col("date").between(
        lit(first_day).cast("date"), lit(last_day).cast("date")
    )
    is_above_threshold = col("price") > lit(price_above).cast("float")
    return read_files(spark, path).filter(in_date_range & is_above_threshold)


def stocks_output_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history partitioned by year and report row, file and byte counts per partition.

    Quotes are roughly sorted by date, so each task writes to few partitions without a shuffle.
    Individual files are listed in the ``written_files`` table.
    """
    output_path = output_folder(spark, out_dir, "stocks_output_layout")
    quotes_df = with_year(read_table(spark, data_dir, "stocks"))
    write_files(quotes_df, f"{output_path}/quotes", "parquet", partition_by=[YEAR])
    files_df = file_layout(spark, f"{output_path}/quotes", [YEAR], quotes_df.schema)
    return partition_layout(
        materialize(files_df, f"{output_path}/written_files"), [YEAR]
    )


def stocks_merge_late_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered quotes, including late arrivals and corrections, into the quote history.

    The history is partitioned by year and initialised from the stored quotes on the first run.
    Each run parses only the files that are new or have new lines, and adds their invalid lines to
    the ``quarantine`` table.
    """
    output_path = output_folder(spark, out_dir, "stocks_merge_late_quotes")
    history = quote_history(spark, f"{output_path}/history")
    if not history.exists():
        init_history(read_table(spark, data_dir, "stocks"), history)
    merge_new_deliveries(
        spark,
        data_dir,
        STOCKS,
        output_path,
        partial(merge_into_history, history=history),
    )
    return history.read().select(*STOCKS.columns, "line_id")


def quote_history(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quote history table, partitioned by year.

    ``landed_at`` and ``line_id`` identify the delivered line that a quote came from, if any.
    """
    return PartitionedTable(spark, path, YEAR)


def init_history(quotes_df: DataFrame, history: PartitionedTable) -> None:
    null_lineage_exprs = [
        "CAST(NULL AS timestamp_ntz) AS landed_at",
        "bigint(NULL) AS line_id",
    ]
    history.create(with_year(quotes_df.selectExpr("*", *null_lineage_exprs)))


def merge_into_history(delivered: DataFrame, history: PartitionedTable) -> None:
    """Upsert the latest delivered quote per symbol and date, replacing all rows with that key.

    A quote is ignored unless it is newer than the one already merged. Only year partitions with
    incoming quotes are read, and only those with changes are rewritten.
    """
    incoming_df = with_year(delivered)
    existing_df = history.read().filter(
        col(YEAR).isin(_distinct_years(incoming_df)) & isnotnull("line_id")
    )
    candidates_df = incoming_df.withColumn("is_merged", lit(False)).unionByName(
        existing_df.withColumn("is_merged", lit(True))
    )
    latest_df = latest_per_key(candidates_df, QUOTE_KEY, [*DELIVERY_ORDER, "is_merged"])
    # Materialize the changes so Spark knows their size and, if small, avoids shuffling the history.
    changes_df = materialize_intermediate(
        latest_df.filter("NOT is_merged").drop("is_merged")
    )
    if years := _distinct_years(changes_df):
        affected_df = history.read().filter(col(YEAR).isin(years))
        history.replace_partitions(years, upsert(affected_df, changes_df, QUOTE_KEY))


def compact_history(
    history: PartitionedTable, quotes_df: DataFrame, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each year partition and reconcile the result against ``quotes_df``.

    Returns one row per year with its row and day counts, the number of missing plus extra quotes
    (``n_different``), the file counts before and after, and the compacted size in bytes.
    """
    files_before_df = materialize_intermediate(
        history.files().groupBy(YEAR).agg(count("*").alias("n_files_before"))
    )
    compact(history, target_bytes)
    compacted_df = history.read()
    mismatched_df = find_mismatched_records(
        with_year(quotes_df), {"history": compacted_df}, "copy", deal_first=True
    )
    metric_dfs = [
        compacted_df.groupBy(YEAR).agg(
            expr("count(*) n_rows"), expr("count(DISTINCT date) n_days")
        ),
        mismatched_df.selectExpr(YEAR, "abs(n_source - n_copy) AS n_different"),
        files_before_df,
        history.files().selectExpr(YEAR, "1 AS n_files_after", "n_bytes"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in combined_df.drop(YEAR).columns
    )
    return combined_df.groupBy(YEAR).agg(*totals)


def with_year(quotes_df: DataFrame) -> DataFrame:
    return quotes_df.withColumn(YEAR, year("date"))


def _distinct_years(quotes_df: DataFrame) -> list[int]:
    return quotes_df.agg(collect_set(YEAR)).first()[0]
