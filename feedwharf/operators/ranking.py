"""Top-N queries that are deterministic as long as the ordering has no ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_top_n(df: DataFrame, order_by: Sequence[Column], n_rows: int) -> DataFrame:
    """Return the top ``n_rows`` rows, ranked in ``place``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(n_rows)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n_rows: int
) -> DataFrame:
    """Return the top ``n_rows`` rows of each group, ranked in ``place``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so a skewed group
    costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n_rows)
