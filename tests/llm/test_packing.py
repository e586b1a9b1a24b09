import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from feedwharf.llm import queries
from feedwharf.llm.packing import HarmonicPacker, Chunk


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def assert_contiguous_and_get_sizes(chunks, group_column, offset_column):
    """Assert that each group's chunks are contiguous from 0 and return total length per group."""
    spans_by_key = defaultdict(list)
    for chunk in chunks:
        spans_by_key[chunk[group_column]].append((chunk[offset_column], chunk.length))
    for starts, lengths in (zip(*sorted(spans)) for spans in spans_by_key.values()):
        assert starts == (0, *accumulate(lengths[:-1]))
    return {
        key: sum(length for _, length in spans) for key, spans in spans_by_key.items()
    }


def test_full_sequence_chunk_count_matches_size_class():
    lengths = random.Random(0).choices(range(1, 121), k=2000)
    packer = HarmonicPacker(capacity=120, n_classes=6, max_slack=120)
    full_sequences = list(
        packer.add(Chunk(None, 0, length, length, b"") for length in lengths)
    )
    flushed_sequences = list(packer.finish())

    for sequence in full_sequences:
        [size_class] = {min(120 // chunk.length, 7) for chunk in sequence}
        assert (
            len(sequence) == size_class
            or size_class == 7
            and sum(chunk.length for chunk in sequence) > 120 - 17
        )
    assert len(flushed_sequences) <= 6
    assert sorted(
        chunk.length for seq in full_sequences + flushed_sequences for chunk in seq
    ) == sorted(lengths)
    assert all(
        sum(chunk.length for chunk in seq) <= 120
        for seq in full_sequences + flushed_sequences
    )


@pytest.mark.parametrize(
    "n_tokens, max_slack, lengths",
    [
        (2048, 8, [1024, 1024]),
        (1016, 8, [1016]),
        (1015, 8, [512, 341, 162]),
        (1724, 8, [1024, 512, 170, 18]),
        (1724, 1024, [1024, 700]),
    ],
)
def test_remainder_is_split_only_when_padding_exceeds_max_slack(
    n_tokens, max_slack, lengths
):
    assert [
        length for _, length in HarmonicPacker(1024, 16, max_slack).cut(n_tokens)
    ] == lengths


def test_harmonic_packing_packs_each_token_once_with_little_padding(
    spark, sample_data, sample_documents, encode
):
    chunks = queries.harmonic_packing(spark, sample_data).collect()
    token_ids = {
        doc_id: [*encode(row["text"]), 0] for doc_id, row in sample_documents.items()
    }

    assert assert_contiguous_and_get_sizes(chunks, "doc_id", "start") == {
        key: len(token_ids[key]) for key in token_ids
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert checksum == crc32(as_bytes(token_ids[doc_id][start : start + length]))
        assert doc_tokens == len(token_ids[doc_id])
    sequence_lengths = assert_contiguous_and_get_sizes(
        chunks, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) == 1024
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
