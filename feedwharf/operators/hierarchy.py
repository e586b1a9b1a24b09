"""Resolve root nodes in a parent-child hierarchy of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from feedwharf.operators.joins import lookup_join
from feedwharf.operators.rows import union_by_position
from feedwharf.sinks.files import materialize_intermediate


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each unique node's root (``top``), ``depth`` and cycle flag (``in_circle``).

    A root is a node whose parent is null or does not exist. Nodes that are in a cycle, or lead
    into one, have a null root and depth.

    Uses pointer jumping: each unresolved path is joined to the path of its next node, doubling its
    length, so depth d takes about log2(d) iterations. The shortest resolvable path always resolves,
    so an iteration that resolves none leaves only cycles. Each iteration is materialised to shared
    storage to truncate the lineage.
    """
    # A path runs from "node" over "steps" edges to "reached", whose parent is "ahead".
    paths_df = df.select(node_col, node_col, lit(0).cast("bigint"), parent_col).toDF(
        "node", "reached", "steps", "ahead"
    )
    is_resolved = isnull("ahead")
    resolved_dfs: list[DataFrame] = []
    while True:
        extended_df = _extend_paths(
            paths_df.filter(~is_resolved), union_by_position(paths_df, *resolved_dfs)
        )
        resolved_dfs.append(paths_df.filter(is_resolved))
        progress = Observation()
        counts = count_if(is_resolved).alias("finished"), count("ahead").alias(
            "unfinished"
        )
        paths_df = materialize_intermediate(extended_df.observe(progress, *counts))
        if not progress.get["finished"] or not progress.get["unfinished"]:
            break
    return union_by_position(paths_df, *resolved_dfs).select(
        col("node").alias(node_col),
        when(is_resolved, col("reached")).alias("top"),
        when(is_resolved, col("steps")).cast("int").alias("depth"),
        (~is_resolved).alias("in_circle"),
    )


def _extend_paths(unresolved_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each path with the path of its next node. The path ends if that node doesn't exist."""
    next_paths_df = all_paths_df.toDF(
        "ahead", "onward_reached", "onward_steps", "onward_ahead"
    )
    return lookup_join(unresolved_df, next_paths_df, ["ahead"], "left").selectExpr(
        "node",
        "coalesce(onward_reached, reached) AS reached",
        "steps + coalesce(onward_steps + 1, 0) AS steps",
        "onward_ahead AS ahead",
    )
