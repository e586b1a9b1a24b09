"""Cluster near-duplicate texts by SimHash fingerprint, using pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any reference fingerprint (a pivot). Distances to many pivots are
precomputed, a pair is pruned as soon as one difference exceeds the threshold, and the remaining
candidates are verified exactly.

Distances over 64 bits vary too little to also partition the corpus across tasks. For that, the bits
are split into blocks: similar fingerprints match on all but a few blocks, so they share a bucket
for some combination of blocks. Pivot filtering runs within each bucket, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feedwharf.llm.common.components import (
    EDGE_SCHEMA,
    find_connected_components,
    find_component_roots,
)
from feedwharf.llm.common.expressions import column, utf8_bytes, row_as_struct
from feedwharf.llm.common.tiles import Tiles, compare_in_tiles
from feedwharf.operators.joins import lookup_join, semi_join, anti_join
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_N_PIVOTS = 24
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**16
_TYPICAL_BUCKET_ROWS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than one
    shingle is treated as a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Two texts are connected if their fingerprints differ in at most ``max_distance`` bits. Texts are
    never truncated. Null, empty and blank texts have fingerprint zero and so cluster together.
    Duplicate rows are preserved, and ``component_id`` is null only if every id in the cluster is
    null. Extra columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(
        docs, text_col, shingle_words, column(id_col).alias("id")
    )
    clustered_df = cluster_fingerprints(fingerprints_df, max_distance)
    return clustered_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_by_simhash`` cluster, choosing the minimum id.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one
    copy. Texts are shuffled at most once, and never by cluster.
    """
    row_key = struct(
        column(id_col).isNull().alias("comes_last"),
        column(id_col).alias("id"),
        xxhash64(column(text_col)).alias("text_hash"),
    ).alias("id")
    fingerprints_df = _compute_fingerprints(docs, text_col, shingle_words, row_key)
    duplicate_keys_df = materialize_intermediate(
        cluster_fingerprints(fingerprints_df, max_distance)
        .groupBy("id", equal_null("id", "component_id").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_df = docs.select(row_key, row_as_struct(docs))
    canonical_copies_df = semi_join(
        keyed_df, materialize_intermediate(duplicate_keys_df.filter("stays")), ["id"]
    )
    deduped_df = anti_join(keyed_df, duplicate_keys_df, ["id"]).union(
        canonical_copies_df.dropDuplicates(["id"])
    )
    return deduped_df.select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the minimum id in the cluster, to rows of ``id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search, and each task emits only the edges needed to
    connect its local components. Buckets with more than ``slice_rows`` rows are split across tasks.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")
    nodes_df = materialize_intermediate(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    pivots = np.random.default_rng(_SEED).integers(
        2**_BITS, size=_N_PIVOTS, dtype=np.uint64
    )
    search = partial(_search_tiles, pivots=pivots, max_distance=max_distance)
    bucketed_df = _assign_buckets(nodes_df, max_distance, slice_rows)
    edges_df = compare_in_tiles(
        bucketed_df, ["bucket"], slice_rows, search, EDGE_SCHEMA
    )
    duplicate_clusters_df = materialize_intermediate(
        nodes_df.join(find_connected_components(nodes_df, edges_df), "node", "left")
        .filter("n_rows > 1 OR component_id IS NOT NULL")
        .selectExpr(
            "node AS fingerprint", "coalesce(component_id, first_id) AS component_id"
        )
    )
    clustered_df = lookup_join(
        fingerprints_df, duplicate_clusters_df, ["fingerprint"], "left"
    )
    return clustered_df.withColumn("component_id", coalesce("component_id", "id"))


def choose_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that fingerprints within ``max_distance`` match under at least one.

    Using more, smaller blocks gives more masks but smaller buckets. The cheapest split is chosen.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_rows = n_fingerprints / 2 ** (_BITS * (1 - max_distance / n_blocks))
        return math.comb(n_blocks, max_distance) * (_TYPICAL_BUCKET_ROWS + bucket_rows)

    n_blocks = min(range(max_distance + 1, _BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the table of Hamming distances to the pivots, with one column per fingerprint.

    Each row packs eight pivot distances, one byte each, so a single lookup fetches all eight.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots)
    return np.ascontiguousarray(distances.view(np.uint64).T)


def filter_candidate_pairs(
    pivot_distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the index pairs whose distances to every pivot differ by at most ``max_distance``."""
    for distances in pivot_distances:
        differences = np.abs(
            distances[left].view(np.int8) - distances[right].view(np.int8)
        )
        candidate_indices = np.flatnonzero(
            (differences > max_distance).view(np.uint64) == 0
        )
        left = left[candidate_indices]
        right = right[candidate_indices]
    return left, right


def _compute_fingerprints(
    docs: DataFrame, text_col: str, shingle_words: int, key: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    ship_library(docs.sparkSession)
    return materialize_intermediate(
        docs.select(key, fingerprint_udf(utf8_bytes(text_col)).alias("fingerprint"))
    )


def _assign_buckets(
    nodes_df: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    masks = array(*map(lit, choose_bucket_masks(nodes_df.count(), max_distance)))
    bucketed_df = nodes_df.select("node", explode(masks).alias("mask"))
    bucketed_df = bucketed_df.selectExpr(
        "node", "xxhash64(mask, node & mask) AS bucket"
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").agg(count("*").alias("n_members"))
    oversized_df = materialize_intermediate(
        bucket_sizes_df.filter(col("n_members") > slice_rows)
    )
    return lookup_join(bucketed_df, oversized_df, ["bucket"], "left")


def _search_tiles(
    tiles: Tiles, pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    nodes = tiles.rows["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints, pivots)
    roots = np.arange(len(nodes))
    for pairs in _iter_pair_batches(tiles):
        left, right = filter_candidate_pairs(pivot_distances, *pairs, max_distance)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = find_component_roots(
            roots[left[is_match]], roots[right[is_match]], len(nodes)
        )[roots]
    yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _iter_pair_batches(tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    row_indices = np.arange(len(tiles.rows))
    tile_indices = np.searchsorted(tiles.end, row_indices, "right")
    right_starts = np.maximum(row_indices + 1, tiles.right_start[tile_indices])
    n_pairs = np.where(
        row_indices < tiles.left_end[tile_indices],
        tiles.end[tile_indices] - right_starts,
        0,
    )
    pair_offsets = np.cumsum(n_pairs) - n_pairs
    for batch_rows in np.split(
        row_indices, 1 + np.flatnonzero(np.diff(pair_offsets // _PAIRS_PER_BATCH))
    ):
        left = np.repeat(batch_rows, n_pairs[batch_rows])
        pair_indices = pair_offsets[batch_rows[0]] + np.arange(len(left))
        yield left, pair_indices + (right_starts - pair_offsets)[left]
