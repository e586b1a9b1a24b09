"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tests import tables


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, counting duplicates and ignoring order."""
    return Counter(map(tuple, df.collect()))


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order."""
    return sorted(row[column] for row in df.collect())


def write_lines(path: Path, lines: Sequence[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def data_files(directory: str | Path) -> list[Path]:
    """Recursively list Spark part files in a directory, excluding markers and checksums."""
    return sorted(Path(directory).rglob("part-*"))


def read_parquet_rows(path: str) -> list[dict]:
    """Read the rows of a Parquet file or directory without using Spark."""
    return pq.read_table(path).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring row order and float rounding."""
    actual_rows = Counter(actual)
    expected_rows = Counter(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=_rounded_row_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_rounded_row_key)
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, lacking: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"


def initial_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _iter_rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _rounded_row_key(row: tuple) -> tuple[str, list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-12)
    return value == other
