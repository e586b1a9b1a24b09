"""Profiling reports with one row per column, each computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from feedwharf.functions.text import quoted
from feedwharf.sources.rows import schema_as_rows


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type, null count, exact distinct count and max string length.

    The data is unpivoted and grouped by column and value, so work is distributed by value and
    partial aggregation reduces a frequent value to one row per task. Unpivoted rows have one value
    column per data type, which keeps shuffled rows narrow without casting numbers to strings.
    """
    data_types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    stack_rows = [
        ", ".join(
            [
                str(ordinal),
                *(_null_placeholder_expr(field, dtype) for dtype in data_types),
            ]
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    is_null = expr(" AND ".join(f"{value_col} IS NULL" for value_col in value_cols))
    stats_df = (
        df.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
        .toDF("ordinal", *value_cols)
        .groupBy("ordinal", *value_cols)
        .count()
        .groupBy("ordinal")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.max(length(value_cols[0])).alias("max_length"),
        )
    )
    return (
        schema_as_rows(df.sparkSession, df.schema)
        .join(stats_df, "ordinal", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .selectExpr(
            "field_name AS column_name", "ordinal", "data_type", *stats_df.columns[1:]
        )
    )


def schema_violations(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Report, for each field of a stricter schema, whether the matching column conforms to it.

    ``n_lossy`` counts values that would change or fail when cast to the field's type. A column
    passes if it has no such values and, when the field is required, no nulls.
    """
    field_results = []
    for field in target_schema:
        column = quoted(field.name)
        target_type = field.dataType.simpleString()
        n_valid = f"count_if(try_cast({column} AS {target_type}) = {column})"
        metrics = [
            f"count(*) - count({column}) AS n_null",
            f"count({column}) - {n_valid} AS n_lossy",
            f"{n_valid} AS n_valid",
            f"{n_valid} = count({column if field.nullable else '*'}) AS passes",
        ]
        field_results.append(
            struct(lit(field.name).alias("column_name"), *map(expr, metrics))
        )
    return df.agg(array(*field_results).alias("verdicts")).select(inline("verdicts"))


def _null_placeholder_expr(field: StructField, value_type: DataType) -> str:
    if field.dataType == value_type:
        return quoted(field.name)
    return f"CAST(NULL AS {value_type.simpleString()})"
