"""Run pairwise comparisons within each bucket, in tiles of bounded size.

A large bucket is hash-partitioned into slices, and each pair of slices forms a tile. Each pair of
members is compared exactly once, and no task holds much more than two slices of any bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from feedwharf.workers import ship_library


class Tiles(NamedTuple):
    """Complete tiles stored contiguously in ``rows``, with four row offsets per tile.

    A tile's pairs are the rows i < j with i in ``[start, left_end)`` and j in
    ``[right_start, end)``.
    """

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def compare_in_tiles(
    members_df: DataFrame,
    bucket_cols: Sequence[str],
    slice_rows: int,
    compare: Callable[[Tiles], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to all tiles and return its output as a DataFrame.

    Args:
        members_df: One row per ``node`` and bucket, with the bucket size in ``n_members``. The size
            may be null for a bucket of at most ``slice_rows`` members.
        bucket_cols: The integer or boolean columns that identify a bucket.
    """
    n_slices = coalesce(ceil(col("n_members") / slice_rows), lit(1))
    own_slice = pmod(xxhash64("node"), n_slices)
    other_slice = col("other_slice")
    tiled_df = members_df.withColumn(
        "other_slice", explode(sequence(lit(0), n_slices - 1))
    )
    tiled_df = tiled_df.withColumns(
        {
            "tile": least(own_slice, other_slice) * n_slices
            + greatest(own_slice, other_slice),
            "side": signum(own_slice - other_slice).cast("tinyint"),
        }
    ).drop("n_members", "other_slice")
    keys = [*bucket_cols, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            start = _find_group_starts(batch, keys)
            end, side = np.append(start[1:], len(batch)), batch["side"].to_numpy()
            n_left, n_right = (
                np.add.reduceat(side == sign, start, dtype=int) for sign in (-1, 1)
            )
            yield from compare(Tiles(batch, start, end - n_right, start + n_left, end))

    ship_library(members_df.sparkSession)
    # Include node in the sort key so that task retries produce identical output.
    sorted_df = tiled_df.repartition(*keys).sortWithinPartitions(*keys, "side", "node")
    return sorted_df.mapInArrow(compare_partition, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        last_start = _find_group_starts(combined, keys)[-1]
        if last_start:
            yield combined[:last_start]
        carryover = [combined[last_start:]]
    yield from carryover


def _find_group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    values = np.stack([np.asarray(batch[key]) for key in keys])
    return np.flatnonzero(
        np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    )
