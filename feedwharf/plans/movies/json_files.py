"""Load, repair and merge the delivered movie JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwharf.feeds import MOVIES
from feedwharf.functions.measures import PROFIT_COLUMNS, is_good_comedy, total_profit
from feedwharf.modes import ParseMode
from feedwharf.operators.columns import fill_nulls
from feedwharf.operators.dialects import repair_dates
from feedwharf.operators.merge import DELIVERY_ORDER, latest_per_key
from feedwharf.operators.revisions import merge_versions, assign_versions
from feedwharf.operators.rows import count_rows
from feedwharf.operators.salvage import recover_mismatched_records
from feedwharf.plans import steps
from feedwharf.sinks.versioned import MergedTable, VersionedTable
from feedwharf.sources.files import read_files
from feedwharf.sources.inference import infer_json_schema
from feedwharf.sources.landing import land_lines
from feedwharf.sources.records import load_feed, load_validated_files
from feedwharf.sources.rows import schema_as_rows
from feedwharf.sources.tables import read_lines, read_lines_to_parse
from feedwharf.storage import output_folder

MOVIE_KEY = ("title", "release_date")
KEYED_MOVIES = MOVIES.requiring(*MOVIE_KEY)

# Release date patterns observed in the source files.
RELEASE_DATE_PATTERNS = ("d-MMM-yy", "dd MMM yy", "yyyy-MM-dd")


def movies_total_profit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each movie's three revenue amounts and their sum, from files with no invalid lines.

    Null amounts count as 0. The budget isn't subtracted.
    """
    return (
        _load_strict(
            spark, data_dir, output_folder(spark, out_dir, "movies_total_profit")
        )
        .transform(fill_nulls, dict.fromkeys(PROFIT_COLUMNS, 0))
        .select("title", *PROFIT_COLUMNS, total_profit().alias("total_profit"))
    )


def movies_good_comedies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the comedies rated above 6, from files with no invalid lines."""
    output_path = output_folder(spark, out_dir, "movies_good_comedies")
    return _load_strict(spark, data_dir, output_path).filter(is_good_comedy())


def movies_json_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all movie files, dropping malformed records instead of rejecting whole files."""
    landing_path = steps.land_all_files(spark, data_dir, MOVIES)
    return load_feed(spark, landing_path, MOVIES, ParseMode.DROP_MALFORMED)


def movies_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie files with schema inference, print the schema and count the rows."""
    movies_df = read_files(spark, steps.land_all_files(spark, data_dir, MOVIES), "json")
    movies_df.printSchema()
    return count_rows(movies_df)


def movies_sampled_schema(
    spark: SparkSession, data_dir: str, seed: int = 0, fraction: float = 0.1
) -> DataFrame:
    """Infer the schema of the movie files from a random ``fraction`` of their lines.

    Only the sample is parsed. A field present on n lines is missed with a probability of about
    exp(-n * fraction).
    """
    sample_df = read_lines(spark, data_dir, MOVIES).sample(
        fraction=float(fraction), seed=seed
    )
    return schema_as_rows(
        spark, infer_json_schema(spark, land_lines(sample_df, MOVIES))
    )


def movies_release_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each release date with the known pattern it matches. Other formats aren't inferred."""
    lines_df = read_lines_to_parse(spark, data_dir, MOVIES)
    dates_df = repair_dates(lines_df, MOVIES, "Release_Date", RELEASE_DATE_PATTERNS)
    return dates_df.withColumnRenamed("date", "release_date")


def movies_recover_mismatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records that a load drops only because of their number or date formats."""
    lines_df = read_lines_to_parse(spark, data_dir, MOVIES)
    return recover_mismatched_records(lines_df, MOVIES, RELEASE_DATE_PATTERNS)


def movies_merge_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: str = steps.MID_YEAR,
) -> DataFrame:
    """Upsert the deliveries in two batches, keeping the latest delivered record for each movie.

    The first batch holds the records that landed before ``cut_off``. Lines that are malformed or
    lack a complete movie key are quarantined.
    """
    output_path = output_folder(spark, out_dir, "movies_merge_latest")
    table = movie_table(spark, f"{output_path}/films")

    def merge_batches(movies_df: DataFrame) -> None:
        is_before_cut_off = steps.is_before("landed_at", cut_off)
        table.merge(movies_df.filter(is_before_cut_off))
        table.merge(movies_df.filter(~is_before_cut_off))

    steps.merge_new_deliveries(
        spark, data_dir, KEYED_MOVIES, output_path, merge_batches
    )
    return table.read()


def movies_revision_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: str = steps.MID_YEAR,
) -> DataFrame:
    """Keep every version of each movie record with its validity period (SCD Type 2).

    The history is initialised from the records that landed before ``cut_off``, and the remaining
    records are merged into it.
    """
    output_path = output_folder(spark, out_dir, "movies_revision_history")
    table = VersionedTable(spark, f"{output_path}/revisions")

    def merge_revisions(movies_df: DataFrame) -> None:
        if not table.n_versions():
            is_before_cut_off = steps.is_before("landed_at", cut_off)
            table.replace(
                assign_versions(movies_df.filter(is_before_cut_off), MOVIE_KEY)
            )
            movies_df = movies_df.filter(~is_before_cut_off)
        table.replace(merge_versions(table.read(), movies_df, MOVIE_KEY))

    steps.merge_new_deliveries(
        spark, data_dir, KEYED_MOVIES, output_path, merge_revisions
    )
    return table.read().filter("version_no IS NOT NULL").drop("landed_at")


def movie_table(spark: SparkSession, path: str) -> MergedTable:
    """Return a table that keeps the latest delivered record for each movie.

    Merges are idempotent and independent of batch order.
    """
    return MergedTable(
        spark, path, lambda df: latest_per_key(df, MOVIE_KEY, DELIVERY_ORDER)
    )


def _load_strict(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    return load_validated_files(
        spark, steps.land_clean_files(spark, data_dir, MOVIES, output_path), MOVIES
    )
