"""Cluster near-duplicate embeddings using lattice LSH, verifying candidates by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is hashed to its own and neighbouring
E8 cells in several tables. Only keys are shuffled at that stage, since most cells contain a single
vector. Vectors in shared cells are then compared in tiles. A pair may share many cells, but is
counted only in the first, or in their union if they are merged hot cells. Tasks can therefore emit
a count per vector, and the full list of pairs is never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from feedwharf.llm.common.components import (
    EDGE_SCHEMA,
    find_connected_components,
    find_component_roots,
)
from feedwharf.llm.common.expressions import column
from feedwharf.llm.common.tiles import Tiles, compare_in_tiles
from feedwharf.llm.lattice import LatticeHash
from feedwharf.llm.shared_cells import (
    PACKED_CELLS_SCHEMA,
    find_shared_cells,
    n_cell_ids,
    pack_cells,
)
from feedwharf.operators.joins import lookup_join, materialise_unless_small
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

_HOT_CELL_ROWS = 64
_KEYS_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 2**18
_MIN_DISTANCE = 0.01


def cluster_embeddings(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.95,
    hashing: LatticeHash | None = None,
    slice_rows: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, its number of links (``n_links``) and its ``component_id``.

    ``component_id`` is the minimum id in the row's connected component. Pairs with a cosine
    similarity below ``min_cosine``, computed in double precision, are never linked. Pairs at or
    above it are missed with the small probability documented in ``LatticeHash``, and identical
    vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null. Extra columns are ignored,
    and empty input returns no rows.

    Args:
        hashing: Defaults to ``LatticeHash.for_size`` for the number of distinct vectors.
        slice_rows: Cells with more vectors than this are split across tasks.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    ship_library(vectors_df.sparkSession)
    rows_df = vectors_df.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    )
    rows_df = rows_df.withColumn("digest", _hash_if_valid(col("vector")))
    nodes_df = materialize_intermediate(
        rows_df.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    n_nodes = nodes_df.count()
    hashing = hashing or LatticeHash.for_size(n_nodes)
    n_ids = n_cell_ids(nodes_df.sparkSession, n_nodes * hashing.n_keys)
    edges_df = materialize_intermediate(
        _find_edges(nodes_df, _NeighbourSearch(hashing, min_cosine, n_ids), slice_rows)
    )
    n_links = col("n_rows") - 1 + coalesce("n_links", lit(0))
    duplicates_df = materialize_intermediate(
        nodes_df.join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
        .join(find_connected_components(nodes_df, edges_df), "node", "left")
        .selectExpr(
            "digest", "n_links", "coalesce(component_id, first_id) AS component_id"
        )
    )
    return lookup_join(
        rows_df.drop("vector"), duplicates_df, ["digest"], "left"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )


def merge_hot_cells(members_df: DataFrame) -> DataFrame:
    """Replace overlapping hot cells with their union when that reduces the pairs to compare.

    Near-duplicates share dozens of cells and would otherwise be compared in each. ``crowd`` is the
    id of the member's merged cell, or its node id if it has none. ``is_crowd`` flags the merged
    cells. ``n_members`` may be null for a cell that isn't hot.
    """
    is_hot = coalesce("n_members", lit(0)) > _HOT_CELL_ROWS
    hot_df = members_df.filter(is_hot)
    members_df = members_df.withColumn("is_crowd", lit(False))
    if hot_df.isEmpty():
        return members_df.withColumn("crowd", col("node"))
    pair_counts_df = hot_df.groupBy("node").agg(F.sum("n_members").alias("n_meetings"))
    edges_df = hot_df.selectExpr("node", "cell AS parent")
    components_df = find_connected_components(
        pair_counts_df.withColumn("first_id", col("node")), edges_df
    )
    components_df = materialize_intermediate(
        components_df.toDF("node", "crowd").join(pair_counts_df, "node")
    )
    stats_df = components_df.groupBy("crowd").agg(
        count("*").alias("n_members"), avg("n_meetings").alias("mean_meetings")
    )
    merged_df = lookup_join(
        components_df,
        materialise_unless_small(stats_df.filter("n_members <= mean_meetings")),
        ["crowd"],
    )
    unmerged_cells_df = (
        members_df.join(merged_df.select("node", "crowd"), "node", "left")
        .filter(isnull("crowd") | ~is_hot)
        .withColumn("crowd", coalesce("crowd", "node"))
    )
    merged_cells_df = merged_df.selectExpr(
        "node", "crowd", "crowd AS cell", "n_members", "true AS is_crowd"
    )
    return unmerged_cells_df.unionByName(merged_cells_df)


def _hash_if_valid(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return when(is_finite & exists(vector, lambda value: value != 0), digest)


def _find_edges(
    nodes_df: DataFrame, search: _NeighbourSearch, slice_rows: int
) -> DataFrame:
    """Return edges from ``node`` to ``parent``, each with a partial ``n_links`` for the node."""
    vectors_df = nodes_df.select("node", "vector", "n_rows")
    members_df = materialize_intermediate(
        find_shared_cells(vectors_df.mapInArrow(search.file, PACKED_CELLS_SCHEMA))
    )
    sizes_df = members_df.groupBy("cell").agg(count("*").alias("n_members"))
    large_cells_df = materialize_intermediate(
        sizes_df.filter(col("n_members") > min(slice_rows, _HOT_CELL_ROWS))
    )
    members_df = merge_hot_cells(
        lookup_join(members_df, large_cells_df, ["cell"], "left")
    )
    members_df = members_df.join(vectors_df, "node").withColumn(
        "n_dims", F.size("vector")
    )
    bucket_cols = ["cell", "is_crowd", "n_dims"]
    schema = f"{EDGE_SCHEMA}, n_links bigint"
    return compare_in_tiles(members_df, bucket_cols, slice_rows, search.link, schema)


@dataclass(frozen=True)
class _NeighbourSearch:
    """Executor-side steps: ``file`` hashes vectors to cells and ``link`` finds similar pairs."""

    hashing: LatticeHash
    min_cosine: float
    n_cell_ids: int

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = math.ceil(_KEYS_PER_BATCH / self.hashing.n_keys)
        for chunk in (
            batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
        ):
            for positions, unit_vectors in _normalise_vectors(chunk["vector"]):
                cells = [
                    self._cells(unit_vectors, table)
                    for table in range(self.hashing.n_tables)
                ]
                yield from pack_cells(
                    chunk["node"].to_numpy()[positions], np.hstack(cells)
                )

    def link(self, tiles: Tiles) -> Iterator[pa.RecordBatch]:
        for positions, unit_vectors in _normalise_vectors(tiles.rows["vector"]):
            node, cell, group, is_merged, n_rows = (
                np.asarray(tiles.rows[name])[positions]
                for name in ("node", "cell", "crowd", "is_crowd", "n_rows")
            )
            nodes, first_idx, node_idx = np.unique(
                node, return_index=True, return_inverse=True
            )
            distinct_vectors = unit_vectors[first_idx]
            bounds = np.searchsorted(positions, tiles[1:])[
                :, np.isin(tiles.start, positions)
            ]
            for left, right in self._similar_pairs(unit_vectors, bounds):
                should_count = is_merged[left]
                cross_group = np.flatnonzero(group[left] != group[right])
                pairs = node_idx[left[cross_group]], node_idx[right[cross_group]]
                first_cell = self._first_shared_cell(distinct_vectors, *pairs)
                should_count[cross_group] = first_cell == cell[left[cross_group]]
                left = left[should_count]
                right = right[should_count]
                n_links = np.zeros(len(nodes), np.int64)
                np.add.at(n_links, node_idx[left], n_rows[right])
                np.add.at(n_links, node_idx[right], n_rows[left])
                parents = nodes[
                    find_component_roots(node_idx[left], node_idx[right], len(nodes))
                ]
                edges = pa.record_batch(
                    {"node": nodes, "parent": parents, "n_links": n_links}
                )
                yield edges.filter(n_links > 0)

    def _similar_pairs(
        self, unit_vectors: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of the tiles' pairs that meet ``min_cosine``, in bounded batches."""
        pairs, n_pairs = [], 0
        for start, left_end, right_start, end in bounds.T.tolist():
            cosines = unit_vectors[start:left_end] @ unit_vectors[right_start:end].T
            matches = np.argwhere(cosines >= self.min_cosine) + (start, right_start)
            pairs.append(matches[matches[:, 0] < matches[:, 1]])
            n_pairs += len(pairs[-1])
            if n_pairs >= _PAIRS_PER_BATCH or end == len(unit_vectors):
                yield np.concatenate(pairs).T
                pairs, n_pairs = [], 0

    def _first_shared_cell(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return each pair's minimum shared cell key in the first table where the pair collides."""
        sentinel = np.iinfo(np.int64).max
        shared_cells = np.full(len(left), sentinel)
        pending = np.arange(len(left))
        for table in range(self.hashing.n_tables):
            if not len(pending):
                break
            needs_hash = np.zeros(len(unit_vectors), bool)
            needs_hash[left[pending]] = needs_hash[right[pending]] = True
            cells = self._cells(unit_vectors[needs_hash], table)
            row_idx = np.cumsum(needs_hash) - 1
            left_cells, right_cells = (
                cells[row_idx[left[pending]]],
                cells[row_idx[right[pending]]],
            )
            is_shared = np.logical_or.reduce(
                [left_cells == probe[:, None] for probe in right_cells.T]
            )
            shared_cells[pending] = np.where(is_shared, left_cells, sentinel).min(
                axis=1
            )
            pending = pending[shared_cells[pending] == sentinel]
        return shared_cells

    def _cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        distance = max(math.sqrt(2 - 2 * self.min_cosine), _MIN_DISTANCE)
        return self.hashing.cells(unit_vectors, table, distance) % self.n_cell_ids


def _normalise_vectors(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised vectors."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        positions = np.flatnonzero(lengths == length)
        values = np.array(vectors.take(positions).flatten(), np.float64).reshape(
            -1, length
        )
        # Scale by the largest magnitude first so that the squares don't overflow or underflow.
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield positions, values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))
