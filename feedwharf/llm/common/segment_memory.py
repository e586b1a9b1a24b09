"""Cache the token ids of recurring text segments within a fixed memory budget."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchEncoder = Callable[[list[str]], list[list[int]]]

_ID_LIST_TYPE = pa.list_(pa.uint32())
_SEGMENTS_PER_CALL = 512
_TYPICAL_ENTRY_BYTES = 40


class SegmentCache:
    """Caches segments and their token ids in Arrow arrays, using a quarter of a dict's memory.

    Entry indices are stored in an open-addressing hash table with linear probing.
    Entry 0 is a sentinel that marks free slots.
    """

    def __init__(
        self, encode: BatchEncoder, n_bytes: int, max_batch_segments: int
    ) -> None:
        self._encode, self._n_bytes = encode, n_bytes
        self._max_entries = n_bytes // _TYPICAL_ENTRY_BYTES + 1
        self._slots = np.zeros(self._max_entries + max_batch_segments, np.int32)
        self._segments = pa.array([b""])
        self._ids = pa.array([[]], _ID_LIST_TYPE)

    def ids(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct segments, encoding only cache misses."""
        self._make_room()
        keys = segments.to_numpy(zero_copy_only=False)
        slots = self._find(segments, np.fromiter(map(hash, keys), np.int64, len(keys)))
        entries = self._slots[slots]
        misses = np.flatnonzero(entries == 0)
        entries[misses] = len(self._ids) + np.arange(len(misses))

        texts = [key.decode(errors="replace") for key in keys[misses]]
        encoded = [
            pa.array(
                self._encode(texts[start : start + _SEGMENTS_PER_CALL]), _ID_LIST_TYPE
            )
            for start in range(0, len(texts), _SEGMENTS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._segments = pa.concat_arrays(
            [self._segments, pa.array(keys[misses], pa.binary())]
        )
        self._claim(slots[misses], entries[misses])
        return self._ids.take(entries)

    def _find(self, segments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each segment's slot or, on a cache miss, the first free slot probed."""
        slots = hashes % len(self._slots)
        pending = np.arange(len(segments))
        while len(pending := pending[self._slots[slots[pending]] > 0]):
            cached = self._segments.take(self._slots[slots[pending]])
            pending = pending[np.asarray(pc.not_equal(cached, segments.take(pending)))]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _claim(self, slots: np.ndarray, entries: np.ndarray) -> None:
        while len(slots):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            slots = (slots[collided] + 1) % len(self._slots)
            entries = entries[collided]

    def _make_room(self) -> None:
        """Evict the newest entries when over budget, as segments seen early tend to be frequent."""
        while len(self._ids) > 1 and self._is_overfull():
            n_retained = 3 * len(self._ids) // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
            self._slots[self._slots >= n_retained] = 0

    def _is_overfull(self) -> bool:
        n_bytes = self._segments.nbytes + self._ids.nbytes
        return n_bytes > self._n_bytes or len(self._ids) > self._max_entries
