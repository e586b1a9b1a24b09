"""Find nodes that share a hash cell, optimized for the case where most cells hold a single node.

Shuffling and sorting one row per (node, cell) pair would dominate the cost of a search. Instead,
cells are partitioned into shards of bounded size, and a task sends each shard one packed row for a
whole batch of nodes. Common fields are stored once per packed row, so each entry takes six bytes.

Two entries from a batch are enough for a shard to detect that a cell is shared. Overflow entries
are already known to be shared, so they go into salted rows, which avoids skew from hot cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED_CELLS_SCHEMA = "shard bigint, salt bigint, first_node bigint, entries binary"

_CELL_BITS, _NODE_BITS = 32, 16
_ENTRY_DTYPE = np.dtype([("cell", "<u4"), ("node", "<u2")])
_SHARD_ENTRIES = 2**19
_SHARDS_PER_TASK = 4
_UNSALTED = -1


def n_cell_ids(spark: SparkSession, n_entries: int) -> int:
    """Return a cell id space size that keeps shards small and evenly spread across tasks.

    At most one cell in 8,000 has a hash collision, which costs an unnecessary comparison.
    """
    min_shards = _SHARDS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_entries // _SHARD_ENTRIES + 1, min_shards) << _CELL_BITS


def pack_cells(nodes: np.ndarray, cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack a batch of distinct ``nodes``, each with a row of ``cells``. Ids must be non-negative.

    Consecutive node ids produce the fewest packed rows.
    """
    cells = np.sort(cells, axis=1)
    node_prefixes = nodes >> _NODE_BITS
    is_distinct = np.diff(cells, axis=1, prepend=-1) != 0
    for prefix in np.unique(node_prefixes):
        rows = np.flatnonzero(node_prefixes == prefix)
        cell_ids = cells[rows][is_distinct[rows]]
        node_ids = np.repeat(nodes[rows], is_distinct[rows].sum(axis=1))
        order = np.argsort(cell_ids, kind="stable")
        cell_ids = cell_ids[order]
        node_ids = node_ids[order]
        is_overflow = np.zeros(len(cell_ids), bool)
        is_overflow[2:] = cell_ids[2:] == cell_ids[:-2]
        yield _pack_by_shard(cell_ids[~is_overflow], node_ids[~is_overflow], _UNSALTED)
        if is_overflow.any():
            yield _pack_by_shard(
                cell_ids[is_overflow], node_ids[is_overflow], salt=nodes[rows[0]]
            )


def find_shared_cells(packed_df: DataFrame) -> DataFrame:
    """Unpack ``pack_cells`` output into (``node``, ``cell``) rows for cells with multiple nodes."""
    return packed_df.groupBy("shard", "salt").applyInArrow(
        _unpack_shared, "node bigint, cell bigint"
    )


def _pack_by_shard(
    cell_ids: np.ndarray, node_ids: np.ndarray, salt: int
) -> pa.RecordBatch:
    entries = np.empty(len(cell_ids), _ENTRY_DTYPE)
    entries["cell"], entries["node"] = (
        cell_ids % 2**_CELL_BITS,
        node_ids % 2**_NODE_BITS,
    )
    shard_ids = cell_ids >> _CELL_BITS
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "salt": np.full(len(starts), salt),
            "first_node": node_ids[starts] - entries["node"][starts],
            "entries": [chunk.tobytes() for chunk in np.split(entries, starts[1:])],
        }
    )


def _unpack_shared(group: pa.Table) -> pa.Table:
    chunks = [
        np.frombuffer(chunk, _ENTRY_DTYPE) for chunk in group["entries"].to_pylist()
    ]
    entries = np.concatenate(chunks)
    node_ids = (
        np.repeat(group["first_node"].to_numpy(), list(map(len, chunks)))
        + entries["node"]
    )
    cell_ids = entries["cell"].astype(np.int64) + (
        group["shard"][0].as_py() << _CELL_BITS
    )
    if group["salt"][0].as_py() == _UNSALTED:
        _, inverse, counts = np.unique(
            cell_ids, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        node_ids = node_ids[is_shared]
        cell_ids = cell_ids[is_shared]
    return pa.table({"node": node_ids, "cell": cell_ids})
