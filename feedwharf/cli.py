"""Command-line interface: ``python -m feedwharf``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwharf.database import Database, get_default_database
from feedwharf.errors import FeedwharfError
from feedwharf.feeds import ALL_FEEDS
from feedwharf.modes import ParseMode, SaveMode
from feedwharf.operators.columns import require_columns, select_columns
from feedwharf.operators.dialects import count_line_endings
from feedwharf.operators.rows import Preview, keep_rows
from feedwharf.operators.verdicts import file_verdicts
from feedwharf.plans.deliveries.routine import PARTS, data_sources_run
from feedwharf.plans.index import Job, discover_jobs
from feedwharf.session import build_session
from feedwharf.sinks.compaction import TARGET_BYTES, compact
from feedwharf.sinks.files import materialize_intermediate, write_files
from feedwharf.sinks.jdbc import replace_database_table
from feedwharf.sinks.layout import partition_layout
from feedwharf.sinks.partitioned import PartitionedTable
from feedwharf.sources.archive import archive_new_files, archive_new_texts
from feedwharf.sources.files import read_files
from feedwharf.sources.jdbc import read_database_table
from feedwharf.sources.records import load_feed
from feedwharf.sources.strict import load_clean_files
from feedwharf.sources.tables import TEXT_TABLE, lines_path, table_path

PASSWORD_ENV_VAR = "FEEDWHARF_JDBC_PASSWORD"

_FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command. ``jobs`` is the job registry and defaults to all jobs in ``plans``."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedwharf").setLevel(logging.INFO)
    spark = build_session(master=args.master, jars=args.jar, settings=dict(args.conf))
    try:
        _output_result(args.compute(spark, args), args)
    except (FeedwharfError, PySparkException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_sources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    selected_parts = [name for name in PARTS if getattr(args, name)]
    return data_sources_run(
        spark,
        args.data_dir,
        args.out_dir,
        _database_from_args(args),
        selected_parts,
        args.employee_table,
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.jobs[args.job]
    param_names = list(inspect.signature(job).parameters)[2:]
    overrides = {name: _parse_json_or_text(value) for name, value in args.set}
    if unknown := [name for name in overrides if name not in param_names]:
        expected = ", ".join(param_names) or "no parameters"
        raise FeedwharfError(f"{args.job} has no {unknown[0]}; it takes {expected}")
    common_params = {"out_dir": args.out_dir, "database": _database_from_args(args)}
    defaults = {
        name: value for name, value in common_params.items() if name in param_names
    }
    return job(spark, args.data_dir, **{**defaults, **overrides})


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.feed == "text":
        return count_line_endings(
            archive_new_texts(spark, args.path, table_path(args.data_dir, TEXT_TABLE))
        )
    feed = _FEEDS_BY_NAME[args.feed]
    return file_verdicts(
        archive_new_files(spark, args.path, lines_path(args.data_dir, feed)), feed
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = PartitionedTable(spark, args.path, args.by)
    compact(table, args.target_bytes)
    return partition_layout(table.files(), [args.by])


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = dict(args.option)
    feed = _FEEDS_BY_NAME[args.feed].with_options(**options) if args.feed else None
    if feed and args.refusals:
        df = load_clean_files(spark, args.path, feed, args.refusals)
    elif feed:
        df = load_feed(spark, args.path, feed, args.mode)
    elif args.refusals:
        raise FeedwharfError("files can be refused only by the schema of a --feed")
    else:
        options.setdefault("mode", args.mode.spark_name)
        df = read_files(spark, args.path, args.format, args.schema, **options)
    return _apply_query_options(df, args)


def _read_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = _database_from_args(args) or get_default_database(spark)
    df = read_database_table(spark, database, args.table, args.split_by)
    if args.schema:
        df = require_columns(df, StructType.fromDDL(args.schema))
    return _apply_query_options(df, args)


def _apply_query_options(df: DataFrame, args: argparse.Namespace) -> DataFrame:
    df = select_columns(keep_rows(df, *args.where), args.select or ["*"])
    return df.distinct() if args.distinct else df


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.print_schema:
        df.printSchema()
    if args.save:
        write_files(
            df, args.save, args.save_format, args.save_mode, **dict(args.save_option)
        )
    elif args.replace_table:
        database = _database_from_args(args) or get_default_database(df.sparkSession)
        # Materialize first, because the result may be read from the table being replaced.
        replace_database_table(
            materialize_intermediate(df), database, args.replace_table
        )
    elif args.count:
        print(df.count())
    else:
        Preview(df, args.rows).show(shorten=not args.full, field_per_line=args.vertical)


def _database_from_args(args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        args.jdbc_url, args.jdbc_driver, args.jdbc_user, password, args.jdbc_schema
    )


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedwharf", description="Run data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_parser = _build_common_parser()
    job_parser = _build_job_parser()

    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[job_parser, common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    _add_key_value_option(
        run_parser, "--set", "a parameter of the job, as JSON or plain text"
    )
    run_parser.set_defaults(compute=_run_job, jobs=jobs)

    sources_parser = subparsers.add_parser(
        "sources",
        parents=[job_parser, common_parser],
        help="run source and sink jobs; no flag means all",
    )
    for name, help_text in PARTS.items():
        sources_parser.add_argument(f"--{name}", action="store_true", help=help_text)
    sources_parser.add_argument(
        "--employee-table", help="an existing database table for --db to read"
    )
    sources_parser.set_defaults(compute=_run_sources)

    archive_parser = subparsers.add_parser(
        "archive",
        parents=[common_parser],
        help="take new files into a feed's archive, and judge them",
    )
    archive_parser.add_argument("feed", choices=[*_FEEDS_BY_NAME, "text"])
    archive_parser.add_argument("path", help="a delivered file, or a folder of them")
    archive_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    archive_parser.set_defaults(compute=_archive)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[common_parser],
        help="merge the small files of a partitioned table",
    )
    compact_parser.add_argument(
        "path", help="a versioned table, such as the history of quotes"
    )
    compact_parser.add_argument(
        "--by", required=True, help="the column that names its subfolders"
    )
    compact_parser.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="the size of a file"
    )
    compact_parser.set_defaults(compute=_compact)

    reader_parents = [_build_query_parser(), common_parser]
    read_parser = subparsers.add_parser(
        "read", parents=reader_parents, help="look at or convert any files"
    )
    read_parser.add_argument("path")
    read_parser.add_argument(
        "--feed",
        choices=_FEEDS_BY_NAME,
        help="use its format and schema, not those below",
    )
    read_parser.add_argument("--format", help="json, csv, text or, by default, parquet")
    read_parser.add_argument("--schema", help="such as 'name string, year date'")
    read_parser.add_argument(
        "--mode", type=ParseMode, choices=list(ParseMode), default=ParseMode.PERMISSIVE
    )
    read_parser.add_argument(
        "--refusals",
        metavar="PATH",
        help="leave out files with a bad record, and list them here",
    )
    _add_key_value_option(read_parser, "--option", "an option of Spark's reader")
    read_parser.set_defaults(compute=_read)

    table_parser = subparsers.add_parser(
        "table", parents=reader_parents, help="read a database table"
    )
    table_parser.add_argument("table")
    table_parser.add_argument(
        "--split-by", help="an integer column by which to read in parallel"
    )
    table_parser.add_argument(
        "--schema", help="columns that must be there, such as 'emp_no bigint'"
    )
    table_parser.set_defaults(compute=_read_table)
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--out-dir", help="for outputs; a new folder on shared storage if omitted"
    )
    return parser


def _build_query_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--where", action="append", default=[], help="a condition as SQL text"
    )
    parser.add_argument(
        "--select", action="append", help="a column name or SQL expression"
    )
    parser.add_argument(
        "--distinct", action="store_true", help="leave out repeated rows"
    )
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--master", help="the cluster, unless spark-submit names it")
    parser.add_argument(
        "--jar", action="append", default=[], help="a jar for all executors"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument("--jdbc-url", help="the address of the database")
    parser.add_argument("--jdbc-driver", help="the JDBC driver class")
    parser.add_argument(
        "--jdbc-user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--jdbc-schema", help="the database schema that holds the tables"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument("--full", action="store_true", help="don't shorten long values")
    parser.add_argument(
        "--vertical", action="store_true", help="print one field per line"
    )
    parser.add_argument(
        "--print-schema", action="store_true", help="print the schema as a tree"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--count", action="store_true", help="print only the number of rows"
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="write the whole result to a folder"
    )
    output_group.add_argument(
        "--replace-table", metavar="NAME", help="write it to a database table"
    )
    parser.add_argument("--save-format", help="json, csv, text or, by default, parquet")
    parser.add_argument(
        "--save-mode",
        type=SaveMode,
        choices=list(SaveMode),
        default=SaveMode.ERROR_IF_EXISTS,
    )
    _add_key_value_option(parser, "--save-option", "an option of Spark's writer")
    return parser
