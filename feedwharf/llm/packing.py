"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A chunk whose length is between 1/(k+1) and 1/k of the capacity belongs to size class k, and every
sequence of that class holds exactly k chunks. Placement depends only on chunk length, so each task
packs its own partition with one open sequence per class and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedwharf.llm.common.encoding import (
    BATCH_BYTES,
    ID_TYPE,
    broadcast_tokenizer,
    worker_encoder,
)
from feedwharf.llm.common.expressions import column, utf8_bytes

_CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
_SEQUENCES_PER_TASK = 2**32
_SEQUENCES_PER_BATCH = 256


class Chunk(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicPacker:
    """Bin packer that tracks the open sequences of a single task.

    Chunks too short for any of the ``n_classes`` size classes share a final class, which is
    packed using next-fit.
    """

    def __init__(self, capacity: int, n_classes: int, max_slack: int) -> None:
        self._capacity = capacity
        self._n_classes = n_classes
        self._max_slack = max_slack
        self._open: dict[int, list[Chunk]] = defaultdict(list)
        self._mixed: list[Chunk] = []
        self._mixed_room = capacity

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into chunks, yielding the start and length of each.

        The remainder after the full-length chunks is kept intact if it nearly fills a slot of its
        class. Otherwise, a chunk that exactly fills a slot of the next class is split off, and the
        process repeats.
        """
        start = 0
        while length := min(n_tokens - start, self._capacity):
            k = self._capacity // length
            if k <= self._n_classes and self._capacity // k - length > self._max_slack:
                length = self._capacity // (k + 1)
            yield start, length
            start += length

    def add(self, chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
        """Add chunks to the open sequences and yield any completed sequences."""
        for chunk in chunks:
            k = self._capacity // chunk.length
            if k > self._n_classes:
                yield from self._next_fit(chunk)
            else:
                self._open[k].append(chunk)
                if len(self._open[k]) == k:
                    yield self._open.pop(k)

    def finish(self) -> Iterator[list[Chunk]]:
        """Merge the remaining open sequences, longest chunks first, and yield the results."""
        for k in sorted(self._open):
            for chunk in self._open.pop(k):
                yield from self._next_fit(chunk)
        if self._mixed:
            yield self._mixed

    def _next_fit(self, chunk: Chunk) -> Iterator[list[Chunk]]:
        if chunk.length > self._mixed_room:
            yield self._mixed
            self._mixed, self._mixed_room = [], self._capacity
        self._mixed.append(chunk)
        self._mixed_room -= chunk.length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    n_classes: int = 16,
    max_slack: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per chunk: the document id, ``start`` and ``length`` within the document's
    ``doc_tokens``, the token ``ids`` as little-endian uint32 values, and the ``sequence_id`` and
    ``offset``. Every token belongs to exactly one chunk, and sequences have no gaps. Sequence ids
    are unique but not consecutive. Packing is deterministic across task retries.

    Null or empty text becomes the single token ``end_id``, and long text spans multiple sequences.
    All rows are packed, including those with null or duplicate ids. Other columns are ignored, and
    empty input returns no rows.

    Args:
        capacity: Maximum number of tokens per sequence.
        n_classes: Number of dedicated size classes, where class k holds k chunks per sequence.
        max_slack: Maximum number of tokens a chunk may leave unused in its slot before it is split
            again. Setting this to ``capacity`` never splits a document that fits in one sequence,
            at the cost of more padding.
    """
    if capacity < 1 or n_classes < 1 or max_slack < 0:
        raise ValueError(
            "capacity and n_classes must be positive, and max_slack not negative"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(
        column(id_col).alias("id"), utf8_bytes(text_col).alias("text")
    )
    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    end_token = np.array([end_id], ID_TYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, BATCH_BYTES)
        packer = HarmonicPacker(capacity, n_classes, max_slack)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        for batch in batches:
            encoded_docs = (
                np.append(ids, end_token) for ids in encoder.ids(batch["text"])
            )
            chunks = (
                Chunk(
                    doc_id,
                    start,
                    length,
                    len(ids),
                    ids[start : start + length].tobytes(),
                )
                for doc_id, ids in zip(batch["id"].to_pylist(), encoded_docs)
                for start, length in packer.cut(len(ids))
            )
            yield from _to_record_batches(
                packer.add(chunks), sequence_ids, arrow_schema
            )
        yield from _to_record_batches(packer.finish(), sequence_ids, arrow_schema)

    chunks_df = texts_df.sortWithinPartitions("id", "text").mapInArrow(
        pack_partition, schema
    )
    return chunks_df.withColumnRenamed("id", id_col)


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` chunks into ``sequence_id``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.withColumn(
        "ids", rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    )


def _to_record_batches(
    sequences: Iterable[list[Chunk]], sequence_ids: Iterator[int], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    sequences_with_ids = zip(sequences, sequence_ids)
    while batch := list(islice(sequences_with_ids, _SEQUENCES_PER_BATCH)):
        rows = []
        for sequence, sequence_id in batch:
            offsets = accumulate((chunk.length for chunk in sequence), initial=0)
            rows += [
                (*chunk, sequence_id, offset)
                for chunk, offset in zip(sequence, offsets)
            ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
