import math
import random
import re
from collections import Counter

import pytest

from feedwharf.llm import queries
from tests.llm.brute_force import words_of

LABELS = "doc_id bigint, quality int"
HOLDOUT = "stratum int, severity double, is_good boolean"


def reference_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_rules_drop_bad_documents_missed_by_base_rules_and_keep_good_ones(
    spark, sample_data, sample_documents, sample_labels
):
    rows = queries.quality_rules(spark, sample_data).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *reference_metrics(row["text"]))
        for doc_id, row in sample_documents.items()
    )
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (sample_labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
