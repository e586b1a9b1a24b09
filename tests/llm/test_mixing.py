import random
from collections import Counter

import numpy as np
import pytest

from feedwharf.llm import queries
from feedwharf.llm.mixing import MixConfig, run_flight_phase, run_landing_phase
from tests.llm.brute_force import reference_allocation, words_of

SIZES = np.sort(np.random.default_rng(0).lognormal(5, 1, 200).astype(int))
TOTALS = np.stack([SIZES, np.ones(200, int)])


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    flight_results = [
        run_flight_phase(np.full(200, 0.3), TOTALS, np.random.default_rng(seed))
        for seed in range(500)
    ]
    for probabilities in flight_results:
        assert TOTALS @ probabilities == pytest.approx(0.3 * TOTALS.sum(axis=1))
        assert np.count_nonzero(probabilities % 1) <= 6
    assert np.mean(flight_results, axis=0) == pytest.approx(np.full(200, 0.3), abs=0.08)


def test_landing_phase_has_much_lower_error_than_independent_sampling():
    rngs = map(np.random.default_rng, range(100))
    samples = np.array(
        [
            run_landing_phase(run_flight_phase(np.full(200, 0.3), TOTALS, rng), TOTALS)
            for rng in rngs
        ]
    )
    assert set(samples.flat) == {0, 1}
    errors = samples @ SIZES - 0.3 * SIZES.sum()
    assert np.sqrt(np.mean(errors**2)) < np.sqrt(0.3 * 0.7 * np.sum(SIZES**2)) / 10


def test_documents_of_equal_size_can_be_balanced():
    totals = np.stack([np.full(100, 7), np.ones(100, int)])
    assert (
        run_landing_phase(
            run_flight_phase(np.full(100, 0.25), totals, np.random.default_rng(0)),
            totals,
        ).sum()
        == 25
    )


def test_cube_mixing_meets_per_source_targets(spark, sample_data, sample_documents):
    rows = queries.cube_mixing(spark, sample_data).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for document in sample_documents.values():
        source_sizes[document["source"]] += len(words_of(document["text"]))
    targets = reference_allocation(source_sizes)

    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    for row in rows:
        source, text = map(sample_documents[row.doc_id].get, ["source", "text"])
        assert row[1:4] == (
            len(words_of(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.03)


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": {"a": -1}}, {"block_docs": 5}]
)
def test_mix_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,), **options})
