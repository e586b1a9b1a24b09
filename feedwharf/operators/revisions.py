"""Build a version history with validity intervals (SCD Type 2) from each key's records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from feedwharf.functions.text import quoted
from feedwharf.operators.joins import materialise_unless_small, semi_join, anti_join
from feedwharf.operators.merge import DELIVERY_ORDER
from feedwharf.operators.ordering import with_lag_and_lead
from feedwharf.sinks.files import materialize_intermediate


def assign_versions(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``version_no``, ``valid_from`` and ``valid_to`` to delivered records.

    In delivery order, a record starts a new version if it is the first for its key or differs from
    the previous record. Each version is valid until the next one lands. Unchanged records are kept
    with null version columns, because a late-arriving record could still turn them into changes.
    """
    content = struct(
        *(quoted(name) for name in records_df.columns if name not in DELIVERY_ORDER)
    )
    is_unchanged = equal_null(content, "previous").alias("_is_repeat")
    columns = list(map(quoted, records_df.columns))
    compared_df = with_lag_and_lead(records_df, keys, DELIVERY_ORDER, content)
    compared_df = materialize_intermediate(compared_df.select(*columns, is_unchanged))
    changed_df = compared_df.filter("NOT _is_repeat")
    versions_df = with_lag_and_lead(
        changed_df, keys, DELIVERY_ORDER, col("landed_at")
    ).selectExpr(
        *columns,
        "int(position) AS version_no",
        "landed_at AS valid_from",
        "next AS valid_to",
    )
    unchanged_df = compared_df.filter("_is_repeat").select(*columns)
    return versions_df.unionByName(unchanged_df, allowMissingColumns=True)


def merge_versions(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a batch into the output of ``assign_versions``, recomputing only the batch's keys.

    The merge is idempotent, and batches may arrive out of order.
    """
    batch_keys_df = materialise_unless_small(
        batch_df.select(*map(quoted, keys)).distinct()
    )
    affected_df = semi_join(history_df, batch_keys_df, keys).select(
        *map(quoted, batch_df.columns)
    )
    recomputed_df = assign_versions(
        materialize_intermediate(affected_df.union(batch_df).distinct()), keys
    )
    return anti_join(history_df, batch_keys_df, keys).unionByName(recomputed_df)
