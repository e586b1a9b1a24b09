import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from feedwharf.llm import license_templates as wording
from feedwharf.llm import queries
from feedwharf.llm.license_scan import UNKNOWN_LICENSE, TemplateIndex, normalise
from feedwharf.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tests.support import row_multiset

INDEX = TemplateIndex(TEMPLATES, min_dice=0.8)


def licenses(text):
    return [finding.license for finding in INDEX.find(text)]


def dice(left_words, right_words):
    left_bigrams = Counter(pairwise(left_words))
    right_bigrams = Counter(pairwise(right_words))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_length_pruning_agrees_with_brute_force_search(min_dice):
    rng, n_matches = random.Random(0), 0
    for _ in range(400):
        template, words = (
            rng.choices("abcd", k=rng.randint(*bounds)) for bounds in [(3, 9), (0, 25)]
        )
        spans = [(a, b) for a, b in combinations(range(len(words) + 1), 2)]
        matching_spans = [
            (a, b) for a, b in spans if dice(words[a:b], template) >= min_dice
        ]

        findings = TemplateIndex([Template("T", " ".join(template))], min_dice).find(
            " ".join(words)
        )

        assert bool(findings) == bool(matching_spans)
        for start, end, _, coefficient, _ in findings:
            assert (start, end) in matching_spans and coefficient == dice(
                words[start:end], template
            )
        n_matches += bool(findings)
    assert n_matches > 40


def test_candidates_exclude_long_templates_for_short_notice():
    candidates = INDEX.candidates(
        list(pairwise(normalise("Released under the MIT License.")))
    )
    assert {TEMPLATES[i].license for i in candidates} == {"MIT"}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("# RELEASED!! under\n# the MIT licence", ["MIT"]),
        (
            "All rights reserved. Licensed under CC BY 4.0.",
            [ALL_RIGHTS_RESERVED, "CC-BY-4.0"],
        ),
        ("Made available under the GNU General Public License, version 2", ["GPL-2.0"]),
        (
            "This work is licensed under the GNU General Public License.",
            [UNKNOWN_LICENSE],
        ),
        (wording.MIT_GRANT.replace("free of charge", "gratis"), ["MIT"]),
        (
            wording.BSD_GRANT + wording.BSD_THIRD_CLAUSE.replace("holder", "owner"),
            ["BSD-3-Clause"],
        ),
        ("The fishing license is kept under the mat, and all rights are reserved.", []),
    ],
    ids=[
        "layout",
        "neighbours",
        "reworded",
        "no version",
        "edited",
        "extended",
        "mere words",
    ],
)
def test_detects_license_variants_and_ignores_incidental_mentions(text, expected):
    assert licenses(text) == expected


def test_license_scan_returns_expected_licenses_per_document(
    spark, sample_data, sample_documents
):
    license_by_phrase = {
        "apache license": "Apache-2.0",
        "cc by nc": "CC-BY-NC-4.0",
        "general public": "GPL-3.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
        "mit license": "MIT",
    }
    texts = {
        doc_id: " ".join(normalise(row["text"]))
        for doc_id, row in sample_documents.items()
    }
    assert row_multiset(
        queries.license_scan(spark, sample_data).select("doc_id", "licenses")
    ) == Counter(
        (
            doc_id,
            ",".join(
                name for phrase, name in license_by_phrase.items() if phrase in text
            ),
        )
        for doc_id, text in texts.items()
    )
