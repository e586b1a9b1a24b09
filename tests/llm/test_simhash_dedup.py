import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64

from feedwharf.llm import queries
from feedwharf.llm import simhash_dedup as simhash
from tests.llm.brute_force import all_pairs_components, words_of
from tests.support import row_multiset


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_simhash_dedup_matches_all_pairs_comparison(
    spark, sample_data, sample_documents
):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in sample_documents.items()
    }
    components = all_pairs_components(fingerprints)
    assert row_multiset(queries.simhash_dedup(spark, sample_data)) == Counter(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_pivot_filter_prunes_distant_pairs_without_false_negatives():
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = np.array(
        values + [flip_random_bits(value, 4, rng) for value in values], np.uint64
    )
    pivots = np.array([rng.getrandbits(64) for _ in range(24)], np.uint64)
    pivot_distances = simhash.compute_pivot_distances(fingerprints, pivots)

    candidate_pairs = set(
        zip(
            *simhash.filter_candidate_pairs(
                pivot_distances, *np.triu_indices(600, 1), 4
            )
        )
    )

    assert candidate_pairs >= {(row, row + 300) for row in range(300)}
    assert len(candidate_pairs) < 330


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**8, 10**11])
def test_bucket_masks_bound_bucket_size_and_preserve_recall(n_fingerprints):
    rng = random.Random(0)
    masks = [mask % 2**64 for mask in simhash.choose_bucket_masks(n_fingerprints, 4)]
    assert n_fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 100
    for flipped_bits in (flip_random_bits(0, 4, rng) for _ in range(2000)):
        assert any(mask & flipped_bits == 0 for mask in masks)
