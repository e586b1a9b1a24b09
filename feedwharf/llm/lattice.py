"""Locality-sensitive hashing into cells of the E8 lattice (after Jegou et al., 2008).

E8 is the best known lattice quantiser in eight dimensions, so nearby points share a cell more often
than they would share a cube of the same volume. Its points have all-integer or all-half-integer
coordinates with an even sum, and each has 240 nearest neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

# Offsets from a lattice point to its nearest neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

_NEIGHBOURS_PER_BLOCK = 3

# Scaling factors per extra block, measured on random vectors: the tables needed for the same
# recall, and the vectors supported with the same number of random collisions per vector.
_TABLES_PER_BLOCK, _ROOM_PER_BLOCK = 2.5, 80
_DEFAULT_CAPACITY = 10**6


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, using the decoder of Conway and Sloane (1982)."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables, each of which applies a random projection and quantises to E8.

    With the defaults, two vectors exactly at the distance threshold collide 99% of the time,
    closer ones almost always, and unrelated ones a few times in a million.

    Attributes:
        n_tables: Number of hash tables. More tables improve recall at a proportional cost.
        n_blocks: Number of eight-dimensional projections, each adding one E8 point to the cell key.
            More blocks reduce random collisions but need more tables, which ``for_size`` computes.
        n_probes: Number of cells a vector is assigned to per table: its own and the nearest others.
        cell_size: The lattice scale, as a multiple of the distance threshold.
    """

    n_tables: int = 10
    n_blocks: int = 3
    n_probes: int = 8
    cell_size: float = 5.5
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> LatticeHash:
        """Size the tables to keep the default recall with few random collisions per vector.

        With fixed-length keys, total random collisions would grow quadratically with ``n_vectors``.
        """
        n_extra = math.ceil(
            math.log(max(n_vectors / _DEFAULT_CAPACITY, 1), _ROOM_PER_BLOCK)
        )
        return cls(
            math.ceil(cls.n_tables * _TABLES_PER_BLOCK**n_extra), cls.n_blocks + n_extra
        )

    @property
    def n_keys(self) -> int:
        """The number of cell keys per vector across all tables."""
        return self.n_tables * self.n_probes

    def cells(
        self, unit_vectors: np.ndarray, table: int, distance: float
    ) -> np.ndarray:
        """Return each unit vector's probe cell keys in one table, starting with its own cell."""
        projection, multipliers = _table(
            self.seed, table, self.n_blocks, unit_vectors.shape[1]
        )
        points = _quantise(
            _quantise(unit_vectors) @ projection / (self.cell_size * distance)
        )
        keys = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        for block, multiplier in zip(
            np.split(points, self.n_blocks, axis=1), multipliers
        ):
            block_keys, block_costs = _find_probe_cells(block, multiplier)
            keys = (keys[:, :, None] + block_keys[:, None]).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + block_costs[:, None]).reshape(
                len(unit_vectors), -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dim = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, worst_dim] += np.where(
        points[odd_rows, worst_dim] >= rounded[odd_rows, worst_dim], 1, -1
    )
    return rounded


def _find_probe_cells(
    points: np.ndarray, multiplier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each point's own and nearest cells, with their extra distance costs."""
    centres = nearest_lattice_points(points)
    row_idx = np.arange(len(points))
    # Offsets within a cell are small and quantised, so single precision is exact for them.
    root_scores = (points - centres).astype(np.float32) @ E8_ROOTS.T.astype(np.float32)
    centre_keys, root_keys = (
        (2 * x).astype(np.int64) @ multiplier for x in (centres, E8_ROOTS)
    )
    keys = [centre_keys]
    costs = [np.zeros(len(points))]
    for _ in range(_NEIGHBOURS_PER_BLOCK):
        nearest = root_scores.argmax(axis=1)
        keys.append(centre_keys + root_keys[nearest])
        costs.append(1 - root_scores[row_idx, nearest])
        root_scores[row_idx, nearest] = -np.inf
    return np.stack(keys, axis=1), np.stack(costs, axis=1)


@lru_cache(maxsize=256)
def _table(
    seed: int, table: int, n_blocks: int, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, table, n_dims])
    projection = _quantise(rng.standard_normal((n_dims, 8 * n_blocks)))
    return projection, rng.integers(-(2**63), 2**63, (n_blocks, 8))


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round values so that dot products are exact and hashing is deterministic across tasks."""
    return np.rint(values * 2**18) / 2**18
