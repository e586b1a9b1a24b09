"""All credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from feedwharf.llm import queries
from feedwharf.llm import secret_scan as scan
from tests.llm.brute_force import SECRET_RULES, reference_spans

FRAGMENTS = [
    *"Token secret API_KEY apikey passwd PASSWORD AKIA AKIAQRSTUVW 0123abcd 99887766 x".split(),
    *"  ==:\"'.\né\N{AUTOMOBILE}\N{KELVIN SIGN}\N{BYTE ORDER MARK}",
]


def key(encoding, length, seed):
    return "".join(
        random.Random(f"{encoding}{seed}").choices(scan.ALPHABETS[encoding], k=length)
    )


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(400)]


def test_secret_scan_span_counts_and_hashes_match_reference(
    spark, sample_data, sample_documents
):
    rows = queries.secret_scan(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    for row in rows:
        spans = reference_spans(
            sample_documents[row.doc_id]["text"], whole_matches=True
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
        assert row.spans.count("random:") == row.n_random <= row.n_assign + row.n_hex
    assert any(row.n_random for row in rows)
