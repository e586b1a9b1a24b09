"""Column expressions for strings and arrays that use only Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

from feedwharf.functions.text import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_REGEX = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(column(name), lit(""))


def utf8_bytes(name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a bigint array with an associative ``combine``.

    The stride doubles on each pass, so the cost is O(n log n), versus O(n^2) for repeated appends.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, scan_step)

    return let(values.cast("array<bigint>"), scan)
