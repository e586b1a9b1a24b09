"""Write, overwrite and upsert car tables."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedwharf import storage
from feedwharf.concurrency import run_concurrently
from feedwharf.errors import OverwritesInputError, ReservedNameError, VerificationError
from feedwharf.feeds import CARS
from feedwharf.functions.measures import pounds_to_kg
from feedwharf.modes import SaveMode
from feedwharf.operators.merge import classify_changes, has_key, upsert
from feedwharf.operators.rows import union_by_name, union_with_source_label
from feedwharf.plans.cars.tables import cars_union_all
from feedwharf.plans.steps import store_and_split_deliveries
from feedwharf.sinks.files import materialize, write_files
from feedwharf.sinks.named import NamedOutputs
from feedwharf.sinks.quarantine import add_to_quarantine
from feedwharf.sinks.versioned import VersionedTable
from feedwharf.sources.files import read_files
from feedwharf.sources.rows import from_rows
from feedwharf.sources.tables import input_catalog, read_table
from feedwharf.storage import output_folder

CAR_KEY = ("name", "year")


def cars_borrowed_schema_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``more_cars`` as JSON and read it back using the schema of ``cars``.

    Unlike schema inference, this needs no extra scan and preserves dates, column order and
    all-null columns.
    """
    path = f"{output_folder(spark, out_dir, 'cars_borrowed_schema_load')}/batch.json"
    write_files(read_table(spark, data_dir, "more_cars"), path, "json")
    schema = read_table(spark, data_dir, "cars").schema
    return read_files(spark, path, "json", schema, mode="failFast")


def cars_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate cars across both batches and the deliveries, and write them with ``n_copies``."""
    output_path = output_folder(spark, out_dir, "cars_consolidate")
    delivered_df = store_and_split_deliveries(
        spark, data_dir, CARS, output_path
    ).accepted
    deduplicated_df = (
        union_by_name(cars_union_all(spark, data_dir), delivered_df)
        .groupBy(*CARS.columns)
        .agg(
            pounds_to_kg("weight_in_lbs").alias("weight_in_kg"),
            count("*").alias("n_copies"),
        )
    )
    return materialize(deduplicated_df, f"{output_path}/cars")


def cars_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``more_cars`` into a versioned table initialized from ``cars``.

    ``from_batch`` records each row's source batch.
    """
    output_path = output_folder(spark, out_dir, "cars_upsert")
    initial_df, batch_df = (
        read_table(spark, data_dir, name).withColumn("from_batch", lit(name))
        for name in ("cars", "more_cars")
    )
    table = VersionedTable(spark, f"{output_path}/cars")
    if not table.n_versions():
        table.replace(initial_df)
    merge_cars(table, batch_df, f"{output_path}/quarantine")
    return table.read()


def merge_cars(
    table: VersionedTable, batch_df: DataFrame, quarantine_path: str
) -> None:
    """Upsert the distinct rows of ``batch_df``, replacing all existing rows with the same key.

    The merge key is name and year, so rows missing either are quarantined. The previous table
    version stays readable during and after the merge.
    """
    add_to_quarantine(batch_df.filter(~has_key(CAR_KEY)), quarantine_path)
    table.replace(
        upsert(table.read(), batch_df.filter(has_key(CAR_KEY)).distinct(), CAR_KEY)
    )


def cars_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: classify ``more_cars`` rows as new, updated, unchanged or missing a key."""
    existing_df, batch_df = (
        read_table(spark, data_dir, name) for name in ("cars", "more_cars")
    )
    return classify_changes(existing_df, batch_df, CAR_KEY)


def cars_save_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``more_cars`` to a copy of ``cars`` in each save mode and return the resulting rows."""
    output_path = output_folder(spark, out_dir, "cars_save_modes")
    cars_df, batch_df = (
        read_table(spark, data_dir, name) for name in ("cars", "more_cars")
    )

    def apply_save_mode(mode: SaveMode) -> DataFrame:
        path = f"{output_path}/{mode}"
        write_files(cars_df, path, "parquet")
        if _is_write_rejected(batch_df, path, mode) != (
            mode is SaveMode.ERROR_IF_EXISTS
        ):
            raise VerificationError(f"{path} does not honour the save mode {mode}")
        return read_files(spark, path, "parquet", cars_df.schema)

    results = run_concurrently(
        spark, (partial(apply_save_mode, mode) for mode in SaveMode)
    )
    return union_with_source_label(dict(zip(map(str, SaveMode), results)), "save_mode")


def guarded_output_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try one valid and three unsafe named writes, and report each outcome and target row count."""
    output_path = output_folder(spark, out_dir, "guarded_output_write")
    outputs = NamedOutputs(output_path, input_catalog(data_dir))
    cars_df = read_table(spark, data_dir, "cars")

    def attempt_write(df: DataFrame, name: str) -> tuple[str, str, int | None]:
        outcome = _try_write(outputs, df, name)
        path = outputs.location(name)
        if not storage.exists(spark, path):
            return name, outcome, None
        return name, outcome, read_files(spark, path, "text").count()

    attempts = [
        attempt_write(cars_df, name)
        for name in ("cars_dupe.json", "cars.json", "stocks.csv")
    ]
    reloaded_df = read_files(
        spark, outputs.location("cars_dupe.json"), "json", cars_df.schema
    )
    attempts.append(attempt_write(reloaded_df, "cars_dupe.json"))
    rows = [(number, *attempt) for number, attempt in enumerate(attempts, start=1)]
    return from_rows(
        spark, rows, "attempt int, target string, outcome string, n_rows bigint"
    )


def _is_write_rejected(df: DataFrame, path: str, mode: SaveMode) -> bool:
    try:
        write_files(df, path, "parquet", mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return True
    return False


def _try_write(outputs: NamedOutputs, df: DataFrame, name: str) -> str:
    try:
        outputs.write(df, name, "json")
    except ReservedNameError:
        return "reserved_name"
    except OverwritesInputError:
        return "overwrites_input"
    return "written"
