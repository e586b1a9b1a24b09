"""Job input tables, each stored as a Parquet file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwharf import storage
from feedwharf.feeds import Feed
from feedwharf.sources.catalog import Catalog, FileDataset
from feedwharf.sources.files import read_files

# Maps each feed to the table that archives its raw lines.
LINE_TABLES = {"cars": "car_lines", "movies": "movie_lines", "stocks": "stock_lines"}

# An archive has one row per line of a source file. The line is null if it could not be read.
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, landed_at timestamp_ntz, line string"

# Plain text is archived with one row per file.
TEXT_TABLE = "text_files"
TEXT_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, body string"

# Maps each registered input name to its backing table.
REGISTERED_INPUTS = {
    "cars.json": "car_lines",
    "more_cars.json": "more_cars",
    "movies.json": "movie_lines",
    "stocks.csv": "stock_lines",
    "text.txt": TEXT_TABLE,
}

# The typical Parquet row group size, and the minimum Parquet input that justifies a separate task.
_BYTES_PER_ROW_GROUP = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**18


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def lines_path(data_dir: str, feed: Feed) -> str:
    return table_path(data_dir, LINE_TABLES[feed.name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saturates_cores(spark: SparkSession, path: str) -> bool:
    """Return whether a table is large enough for a scan to give every core a full-size task."""
    n_cores = spark.sparkContext.defaultParallelism
    return storage.get_disk_usage(spark, path).n_bytes >= n_cores * _BYTES_PER_ROW_GROUP


def read_with_full_parallelism(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table for expensive per-row processing, such as parsing or compression.

    Row groups cannot be split across tasks, so a table with very few would leave most cores idle.
    Only such tables are repartitioned; larger ones are read without a shuffle.
    """
    path = table_path(data_dir, name)
    df = read_files(spark, path, "parquet", schema)
    n_files, n_bytes = storage.get_disk_usage(spark, path)
    if n_files == 1:
        n_row_groups = sum(
            storage.count_row_groups(spark, file) for file in storage.input_files(df)
        )
    else:
        n_row_groups = max(n_files, n_bytes // _BYTES_PER_ROW_GROUP)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(n_tasks) if n_tasks > 2 * n_row_groups else df


def read_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived lines without repartitioning."""
    return read_files(spark, lines_path(data_dir, feed), "parquet", LINE_SCHEMA)


def read_lines_to_parse(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived lines with enough partitions to parse them on all cores."""
    return read_with_full_parallelism(
        spark, data_dir, LINE_TABLES[feed.name], LINE_SCHEMA
    )


def input_catalog(data_dir: str) -> Catalog:
    """Build a catalog that reads the registered inputs in ``data_dir`` as stored."""
    paths = {
        name: table_path(data_dir, table) for name, table in REGISTERED_INPUTS.items()
    }
    return Catalog({name: FileDataset(path) for name, path in paths.items()})
