"""Filter, union, count and preview rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from feedwharf.operators.columns import Expression, as_column, cast_to
from feedwharf.sources.rows import from_rows


def keep_rows(frame: DataFrame, *conditions: Expression) -> DataFrame:
    """Return the rows that match all conditions, each given as a ``Column`` or a SQL string.

    In SQL, double quotes denote a string literal. Leave column names unquoted or use backticks.
    """
    return reduce(DataFrame.where, map(as_column, conditions), frame)


def union_by_position(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by position, using the first's column names. Column counts must match."""
    return reduce(DataFrame.union, frames)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_with_source_label(
    frames: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column with each row's source key."""
    return union_by_name(
        *(
            frame.select(lit(source).alias(label_col), "*")
            for source, frame in frames.items()
        )
    )


def add_rows(frame: DataFrame, rows: Iterable[tuple], schema: StructType) -> DataFrame:
    """Append literal rows, validated against ``schema`` and then cast to the DataFrame's types."""
    return frame.union(
        cast_to(from_rows(frame.sparkSession, rows, schema), frame.schema)
    )


def count_rows(frame: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n_rows``."""
    return frame.agg(count("*").alias("n_rows"))


@dataclass(frozen=True)
class Preview:
    """A few arbitrary rows of a DataFrame. They are unordered, so Spark can stop the scan early."""

    frame: DataFrame
    n_rows: int = 10

    def as_frame(self) -> DataFrame:
        return self.frame.limit(self.n_rows)

    def as_list(self) -> list[Row]:
        return self.frame.take(self.n_rows)

    def show(self, shorten: bool = True, field_per_line: bool = False) -> None:
        """Print the rows as a table or one field per line, optionally truncating long values."""
        self.frame.show(self.n_rows, truncate=shorten, vertical=field_per_line)
