"""Resolve the employee reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwharf.operators.hierarchy import find_roots
from feedwharf.sources.tables import read_table


def employees_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and hierarchy depth, or flag a reporting cycle."""
    hierarchy_df = find_roots(
        read_table(spark, data_dir, "employees"), "emp_no", "manager_no"
    )
    return hierarchy_df.withColumnRenamed("top", "top_no")
