"""Detect licences in texts by matching templates with the Dice coefficient over word bigrams.

A licence is usually a small part of a text, so templates are compared with passages. A passage of n
bigrams that shares s with a template of m bigrams scores 2s / (n + m). Meeting a threshold t
requires s >= m t / (2 - t) and n <= m (2 - t) / t. The lower bound prunes nearly all templates for
a text up front, and the upper bound limits the candidate passages for the remaining templates.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from feedwharf.llm.common.expressions import column, utf8_bytes
from feedwharf.llm.license_templates import TEMPLATES, Template
from feedwharf.workers import ship_library

# Reported when a passage matches templates of different licences equally well.
UNKNOWN_LICENSE = "NOASSERTION"

_FINDINGS_SCHEMA = "array<struct<start: int, end: int, license: string, dice: double, passage: string>>"
_WORD_REGEX = re.compile(r"[^\W_]+")
_EPSILON = 1e-9

Bigram = tuple[str, str]


class Finding(NamedTuple):
    """A licence match over the word range ``[start, end)``, with the normalised passage."""

    start: int
    end: int
    license: str
    dice: float
    passage: str = ""


def normalise(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    return _WORD_REGEX.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licence", "license")
    )


class TemplateIndex:
    """Bigram counts per template, with an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - _EPSILON
        self._licenses = [template.license for template in templates]
        self._bigrams = [
            Counter(pairwise(normalise(template.text))) for template in templates
        ]
        self._sizes = [bigrams.total() for bigrams in self._bigrams]
        self._holders = defaultdict(list)
        for template_idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)

    def find(self, text: str) -> list[Finding]:
        """Return template matches in text order, keeping only the best where they overlap."""
        words = normalise(text)
        indexed_bigrams = [
            (pos, pair)
            for pos, pair in enumerate(pairwise(words))
            if pair in self._holders
        ]
        licenses_by_match = defaultdict(set)
        for template_idx in self.candidates([bigram for _, bigram in indexed_bigrams]):
            for start, end, dice in self._passages(template_idx, indexed_bigrams):
                licenses_by_match[start, end, dice].add(self._licenses[template_idx])
        findings, covered_positions = [], set()
        for start, end, dice in sorted(licenses_by_match, key=_match_sort_key):
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                name, *ties = licenses_by_match[start, end, dice]
                passage = " ".join(words[start:end])
                findings.append(
                    Finding(
                        start, end, UNKNOWN_LICENSE if ties else name, dice, passage
                    )
                )
        return sorted(findings)

    def candidates(self, bigrams: Sequence[Bigram]) -> list[int]:
        """Return the indices of templates with enough bigram overlap, for their size, to match."""
        overlap = Counter()
        for bigram, count in Counter(bigrams).items():
            for template_idx in self._holders.get(bigram, ()):
                overlap[template_idx] += min(count, self._bigrams[template_idx][bigram])
        return [
            i
            for i, count in overlap.items()
            if count >= self._sizes[i] * self._size_ratio
        ]

    def _passages(
        self, template_idx: int, indexed_bigrams: list[tuple[int, Bigram]]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the best passage starting at each matching bigram, if it meets ``min_dice``."""
        template = self._bigrams[template_idx]
        size = self._sizes[template_idx]
        hits = [hit for hit in indexed_bigrams if hit[1] in template]
        min_overlap = math.ceil(size * self._size_ratio)
        max_size = int(size / self._size_ratio)
        for hit_idx, ((start, _), (min_last_pos, _)) in enumerate(
            zip(hits, hits[min_overlap - 1 :])
        ):
            if min_last_pos - start >= max_size:
                continue
            counts, overlap, best = Counter(), 0, (0.0, 0)
            for pos, bigram in hits[hit_idx : hit_idx + max_size]:
                counts[bigram] += 1
                overlap += counts[bigram] <= template[bigram]
                best = max(best, (2 * overlap / (pos - start + 1 + size), pos + 2))
            dice, end = best
            if dice >= self._min_dice:
                yield start, end, dice


def _match_sort_key(passage: tuple[int, int, float]) -> tuple[float, int, int]:
    """Rank a full licence above a notice inside it, unless the shorter match scores much higher."""
    start, end, dice = passage
    return -(end - start) * dice**4, start, end


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``findings``, an array of ``Finding`` structs, without a shuffle.

    Texts are scanned in full, and null or empty texts have no findings. A passage that ties
    between licences is reported as ``NOASSERTION``. Rows with null or duplicate ids are scanned
    like any other, extra columns are ignored, and empty input returns no rows.
    """
    index = TemplateIndex(templates, min_dice)
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_licenses(texts: pa.Array) -> pa.Array:
        findings = [index.find(text.as_py().decode(errors="replace")) for text in texts]
        return pa.array(findings, arrow_type)

    ship_library(docs_df.sparkSession)
    return docs_df.select(
        column(id_col), find_licenses(utf8_bytes(text_col)).alias("findings")
    )
