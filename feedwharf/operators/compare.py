"""Reconcile table copies with their source, counting duplicates and using null-safe equality."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from feedwharf.functions.digests import digest
from feedwharf.functions.text import quoted
from feedwharf.operators.grouping import reduce_by_key
from feedwharf.operators.rows import union_by_position
from feedwharf.sources.rows import from_rows


class _Fingerprint(NamedTuple):
    n_rows: int = 0
    digest: Row | None = None


def find_mismatched_records(
    source: DataFrame,
    copies: Mapping[str, DataFrame],
    label: str,
    deal_first: bool = False,
) -> DataFrame:
    """Return records whose count in a copy (``n_copy``) differs from the source (``n_source``).

    The ``label`` column names the copy. One aggregation counts distinct records across all copies.
    ``deal_first`` repartitions first via ``reduce_by_key``, which suits large, cheap-to-scan tables.
    """
    copy_counts = [
        struct(lit(name).alias(label), col(f"_n_{side}").alias("n_copy"))
        for side, name in enumerate(copies, start=1)
    ]
    return (
        _count_records_by_side(source, copies, deal_first)
        .select("*", inline(array(*copy_counts)))
        .filter("n_copy != _n_0")
        .selectExpr(label, *map(quoted, source.columns), "_n_0 AS n_source", "n_copy")
    )


def count_differences(
    source: DataFrame, copies: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Return one row per copy with ``n_rows`` and ``n_different`` (missing plus extra rows).

    Identical copies are detected by fingerprint, without shuffling their rows. Only the remaining
    copies are compared with the source record by record.
    """
    expected, *fingerprints = _compute_fingerprints(source, copies)
    matching_names = [
        name for name, actual in zip(copies, fingerprints) if actual == expected
    ]
    counts_df = from_rows(
        source.sparkSession,
        [(name, expected.n_rows, 0) for name in matching_names],
        f"{quoted(label)} string, n_rows bigint, n_different bigint",
    )
    mismatched = {
        name: copy for name, copy in copies.items() if name not in matching_names
    }
    return (
        counts_df.union(_count_exact_differences(source, mismatched, label))
        if mismatched
        else counts_df
    )


def fingerprints_match(source: DataFrame, copy: DataFrame) -> bool:
    """Check by fingerprint whether a copy has the same rows as its source."""
    expected, actual = _compute_fingerprints(source, {"copy": copy})
    return actual == expected


def _compute_fingerprints(
    source: DataFrame, copies: Mapping[str, DataFrame]
) -> list[_Fingerprint]:
    """Return the source's fingerprint, followed by each copy's."""
    stats_df = (
        _union_with_side(source, copies)
        .groupBy("_side")
        .agg(count("*"), digest(source.columns))
    )
    fingerprints = {side: _Fingerprint(*stats) for side, *stats in stats_df.collect()}
    return [fingerprints.get(side, _Fingerprint()) for side in range(1 + len(copies))]


def _count_exact_differences(
    source: DataFrame, copies: Mapping[str, DataFrame], label: str
) -> DataFrame:
    totals = [
        struct(
            lit(name).alias(label),
            expr(f"coalesce(sum(_n_{side}), 0) AS n_rows"),
            expr(f"coalesce(sum(abs(_n_{side} - _n_0)), 0) AS n_different"),
        )
        for side, name in enumerate(copies, start=1)
    ]
    return (
        _count_records_by_side(source, copies)
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
    )


def _count_records_by_side(
    source: DataFrame, copies: Mapping[str, DataFrame], deal_first: bool = False
) -> DataFrame:
    """Count each distinct record in the source (``_n_0``) and in each copy (``_n_1`` onwards)."""
    counts = [
        expr(f"count_if(_side = {side}) AS _n_{side}")
        for side in range(1 + len(copies))
    ]

    def count_records(df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, source.columns)).agg(*counts)

    union_df = _union_with_side(source, copies)
    return (
        reduce_by_key(union_df, source.columns, count_records)
        if deal_first
        else count_records(union_df)
    )


def _union_with_side(source: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Union all inputs, tagging rows with ``_side``: 0 for the source, 1 onwards for copies."""
    tagged_dfs = [
        df.selectExpr(*map(quoted, source.columns), f"{side} AS _side")
        for side, df in enumerate([source, *copies.values()])
    ]
    return union_by_position(*tagged_dfs)
