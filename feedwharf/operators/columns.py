"""Select, derive, rename and fill columns whose names are only known at runtime.

Names are matched case-insensitively, and results preserve the DataFrame's casing. An unknown name
always raises an error before any data is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from feedwharf.errors import SchemaMismatchError
from feedwharf.functions.text import quoted

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def select_columns(frame: DataFrame, columns: Iterable[Expression]) -> DataFrame:
    """Select any mix of column names, ``Column`` objects and SQL expressions.

    Strings are resolved as column names first, so names with spaces need no backticks.
    """
    selected = []
    for column in columns:
        name = _resolve_column_reference(frame, column)
        selected.append(as_column(column if name is None else quoted(name)))
    return frame.select(*selected)


def select_matching(frame: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose full name matches a regex, preserving column order."""
    return frame.select(frame.colRegex(f"`(?i){pattern}`"))


def derive_columns(
    frame: DataFrame, expressions: Mapping[str, Expression]
) -> DataFrame:
    """Add a column per expression, replacing any column of that name in the same position."""
    return frame.withColumns(
        {
            _find_column_name(frame, name) or name: as_column(expr)
            for name, expr in expressions.items()
        }
    )


def rename_columns(frame: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    renames = {_require_column_name(frame, old): new for old, new in new_names.items()}
    return frame.toDF(*(renames.get(name, name) for name in frame.columns))


def drop_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    return frame.drop(*(_require_column_name(frame, name) for name in names))


def fill_nulls(frame: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults of any type, preserving column types."""
    filled = {}
    for name, default in defaults.items():
        field = frame.schema[_require_column_name(frame, name)]
        filled[field.name] = coalesce(
            quoted(field.name), lit(default).cast(field.dataType)
        )
    return frame.withColumns(filled)


def cast_to(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order, casing and types of ``schema``."""
    casts = [
        col(quoted(_require_column_name(frame, field.name))).cast(field.dataType)
        for field in schema
    ]
    return frame.select(*casts).toDF(*schema.names)


def require_columns(
    frame: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Validate that ``frame`` has the columns and exact types in ``schema``, and select them.

    With ``strict``, also reject extra columns or a different column order.
    """
    names = [_require_column_name(frame, field.name) for field in schema]
    for name, field in zip(names, schema):
        actual_type = frame.schema[name].dataType
        expected_type = field.dataType
        if actual_type != expected_type:
            raise SchemaMismatchError(
                f"{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if strict and names != frame.columns:
        raise SchemaMismatchError(f"the columns are {frame.columns}, not {names}")
    return frame.selectExpr(*map(quoted, names))


def require_unreserved_names(names: Iterable[str], reserved: Iterable[str]) -> None:
    """Reject column names that an operator reserves for its own columns."""
    if conflicts := {name.lower() for name in names} & {
        name.lower() for name in reserved
    }:
        raise SchemaMismatchError(
            f"reserved column names: {', '.join(sorted(conflicts))}"
        )


def evaluate_together(frame: DataFrame, except_for: Sequence[str] = ()) -> DataFrame:
    """Add an optimisation barrier so the columns are evaluated together, once per row.

    Predicate pushdown can duplicate expensive expressions, and column pruning skips parsing unused
    fields, which hides their parse errors. Spark applies neither across a generator. The columns
    in ``except_for`` come first in the result and remain eligible for column pruning and
    predicate pushdown.
    """
    fields_sql = ", ".join(
        quoted(name) for name in frame.columns if name not in except_for
    )
    return frame.selectExpr(
        *map(quoted, except_for), f"inline(array(struct({fields_sql})))"
    )


def _resolve_column_reference(frame: DataFrame, expression: Expression) -> str | None:
    """Return the column name if ``expression`` is a plain column reference, otherwise ``None``."""
    if isinstance(expression, str) and (name := _find_column_name(frame, expression)):
        return name
    projection = frame.select(as_column(expression))
    name = (
        _find_column_name(frame, projection.columns[0])
        if len(projection.columns) == 1
        else None
    )
    return (
        name
        if name and projection.sameSemantics(frame.selectExpr(quoted(name)))
        else None
    )


def _find_column_name(frame: DataFrame, name: str) -> str | None:
    if name in frame.columns:
        return name
    return next(
        (column for column in frame.columns if column.lower() == name.lower()), None
    )


def _require_column_name(frame: DataFrame, name: str) -> str:
    resolved_name = _find_column_name(frame, name)
    if resolved_name is None:
        raise SchemaMismatchError(
            f"no column {name!r} among {', '.join(frame.columns)}"
        )
    return resolved_name
