"""Detect credentials in text using regex patterns and statistical randomness tests.

The patterns match password assignments, access keys and long hexadecimal numbers. In addition,
each long string that fits a known encoding is tested over that encoding's alphabet with a
chi-squared uniformity test, a runs test around the midpoint and a serial correlation test.

Passing is weak evidence for a short string, since ordinary text might pass too. Each string is
therefore also graded by how unlikely ordinary text of the same length is to score as well. For each
encoding and length bucket, the Benjamini-Hochberg procedure then sets a corpus-wide grade
threshold, which controls the false discovery rate.

Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

import codecs
import operator
import re
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    cbrt,
    coalesce,
    col,
    concat,
    decode,
    desc,
    encode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from feedwharf.llm.common.expressions import (
    column,
    let,
    prefix_scan,
    text_or_empty,
    row_as_struct,
)


class SecretPattern(NamedTuple):
    """A regex, the trailing group that captures the secret, and the secret's minimum length."""

    regex: str
    group: int
    min_length: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", group=0, min_length=18),
    "hex": SecretPattern(r"[0-9a-f]{16,}", group=0, min_length=16),
}
RANDOM_KIND = "random"

# Order matters: a string is assigned the first encoding whose alphabet contains all its characters.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}

_CANDIDATE_PATTERN = SecretPattern(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", group=0, min_length=20
)
# Words, identifiers made of words, and decimal numbers are not treated as encoded data.
_READABLE_REGEX = r"\A(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-])*+|[0-9/_-]*+)\z"

# A test fails above this absolute z-score, which about one random string in a thousand exceeds.
_MAX_Z_SCORE = 3.3
# The index of coincidence of ordinary text is at least this, and at least twice that of random text.
_BASELINE_COINCIDENCE_INDEX = 0.045
_GRADES_PER_STDDEV = 20
_MAX_GRADE = 8 * _GRADES_PER_STDDEV


def scan_secrets(
    docs: DataFrame,
    *,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Offsets are zero-based and count code points. Spans are sorted by start, then by kind in
    ``PATTERNS`` order with ``random`` last. Spans of different kinds may overlap. A span covers only
    the secret or, with ``whole_matches``, the full regex match, including an assignment's key.

    Null or empty text has no spans, and long text is scanned in full. Rows with null or duplicate
    ids are scanned like any other, extra columns are ignored, and empty input returns no rows.
    """
    grade_thresholds = _build_grade_threshold_map(docs, text_col, false_discovery_rate)
    spans = _find_secret_spans(text_or_empty(text_col), grade_thresholds, whole_matches)
    return docs.select(column(id_col), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    *,
    marker: str = "[REDACTED]",
    false_discovery_rate: float = 0.05,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each contiguous range of text flagged by ``scan_secrets`` with one ``marker``.

    Rows without secrets, including those with null text, are returned unchanged. In other rows only
    the text changes, and ``length_col``, if given, is set to the new character count.
    """
    spans = _find_secret_spans(
        text_or_empty(text_col),
        _build_grade_threshold_map(docs, text_col, false_discovery_rate),
    )
    redacted = let(
        spans, lambda x: when(size(x) > 0, _redact_spans(column(text_col), x, marker))
    )
    row, new_text = col("row"), col("redacted")
    updates = {text_col: new_text, length_col: length(new_text)}
    columns = [
        coalesce(updates.get(name, lit(None)), row[name]).alias(name)
        for name in docs.columns
    ]
    return docs.select(row_as_struct(docs), redacted.alias("redacted")).select(columns)


def randomness(value: Column) -> Column:
    """Return the randomness test results for a string, or null if it matches no encoding.

    ``uniformity``, ``runs`` and ``serial`` are standard normal for random strings. ``evidence`` is
    how much more random the string is than ordinary text of its length, in standard deviations.
    """
    n, cases = length(value).cast("double"), []
    for name, chars in ALPHABETS.items():
        alphabet = lit("".join(sorted(chars)))
        encoding = struct(lit(name).alias("name"), alphabet.alias("alphabet"))
        cases.append(when(value.rlike(rf"\A[{re.escape(chars)}]{{2,}}+\z"), encoding))

    def run_tests(encoding: Column) -> Column:
        stats = _compute_randomness_stats(value, encoding["alphabet"], n)
        return when(
            encoding.isNotNull(),
            let(stats, lambda x: _run_randomness_tests(x, encoding, n)),
        )

    return let(when(~value.rlike(_READABLE_REGEX), coalesce(*cases)), run_tests)


def compute_grade_thresholds(
    graded_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the minimum ``grade`` passing Benjamini-Hochberg for each ``family`` with a discovery.

    A grade is the evidence rounded down to a twentieth of a standard deviation, so ranks come from
    counts per grade and the strings never need to be sorted.
    """
    p_values = [
        NormalDist().cdf(-grade / _GRADES_PER_STDDEV) for grade in range(_MAX_GRADE + 1)
    ]
    p_value = lit([1.0, *p_values[1:]])[col("grade")]
    family_window = Window.partitionBy("family")
    rank = F.sum("count").over(family_window.orderBy(desc("grade")))
    return (
        graded_df.groupBy("family", "grade")
        .count()
        .withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(family_window)
        )
        .filter(p_value <= col("allowed"))
        .groupBy("family")
        .agg(F.min("grade").alias("grade"))
    )


def _compute_randomness_stats(value: Column, alphabet: Column, n: Column) -> Column:
    k = length(alphabet)
    sum_squared_counts = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + (n - length(replace(value, symbol))) ** 2,
    )
    centered_codes = transform(
        split(value, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )

    def multiply_adjacent(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)), lambda code, i: code * codes[i]
        )

    def aggregate_stats(products: Column) -> Column:
        n_sign_changes = size(F.filter(products, lambda product: product < 0))
        covariance = aggregate(products, lit(0.0), lambda acc, product: acc + product)
        return struct(
            (k / n * sum_squared_counts - n).alias("chi_squared"),
            ((2.0 * n_sign_changes - (n - 1)) / sqrt(n - 1)).alias("runs"),
            (covariance / ((k * k - 1) / 12) / sqrt(n - 1)).alias("serial"),
        )

    return let(let(centered_codes, multiply_adjacent), aggregate_stats)


def _run_randomness_tests(stats: Column, encoding: Column, n: Column) -> Column:
    k = length(encoding["alphabet"])
    chi_squared, runs, serial = (
        stats[name] for name in ("chi_squared", "runs", "serial")
    )
    # For ordinary text the combined statistic is noncentral chi-squared, with a noncentrality
    # parameter that grows with length.
    noncentrality = (n - 1) * greatest(k * _BASELINE_COINCIDENCE_INDEX - 1, lit(1.0))
    return struct(
        encoding["name"].alias("encoding"),
        _chi_squared_to_z_score(chi_squared, k - 1, lit(0)).alias("uniformity"),
        runs.alias("runs"),
        serial.alias("serial"),
        (
            -_chi_squared_to_z_score(
                chi_squared + runs**2 + serial**2, k + 1, noncentrality
            )
        ).alias("evidence"),
    )


def _chi_squared_to_z_score(
    chi_squared: Column, dof: Column, noncentrality: Column
) -> Column:
    """Convert a (noncentral) chi-squared value to a z-score with the Wilson-Hilferty transform."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * mean**2)
    return (cbrt(chi_squared / mean) - 1 + variance) / sqrt(variance)


def _grade_candidate(candidate: Column) -> Column:
    """Return a candidate's ``family`` and ``grade``. The grade is 0 if any test fails."""

    def compute_grade(results: Column) -> Column:
        max_abs_z = greatest(
            *(F.abs(results[name]) for name in ("uniformity", "runs", "serial"))
        )
        grade = least(floor(results["evidence"] * _GRADES_PER_STDDEV), lit(_MAX_GRADE))
        length_bucket = log2(length(candidate)).cast("int").cast("string")
        return struct(
            concat(results["encoding"], lit("/"), length_bucket).alias("family"),
            when((max_abs_z <= _MAX_Z_SCORE) & (grade > 0), grade)
            .otherwise(0)
            .alias("grade"),
        )

    return let(let(replace(candidate, lit("=")), randomness), compute_grade)


def _build_grade_threshold_map(
    docs: DataFrame, text_col: str, false_discovery_rate: float
) -> Column:
    """Build a map from family to grade threshold. There are at most 32 families per encoding."""
    candidates = regexp_extract_all(
        text_or_empty(text_col), lit(_CANDIDATE_PATTERN.regex), 0
    )
    graded_df = docs.select(inline(transform(candidates, _grade_candidate))).filter(
        "family IS NOT NULL"
    )
    thresholds = dict(
        compute_grade_thresholds(graded_df, false_discovery_rate).collect()
    )
    return map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<int>"),
    )


def _find_secret_spans(
    text: Column, grade_thresholds: Column, whole_matches: bool = False
) -> Column:
    def is_random(match: Column) -> Column:
        graded = _grade_candidate(match["value"])
        return let(
            graded,
            lambda x: x["grade"] >= try_element_at(grade_thresholds, x["family"]),
        )

    def to_sortable_spans(order: int, kind: str, matches: Column) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(order).alias("order"),
                struct(
                    lit(kind).alias("kind"),
                    match["start"].alias("start"),
                    match["end"].alias("end"),
                ).alias("span"),
            ),
        )

    matches_by_kind = {
        kind: _find_matches(text, pattern, whole_matches)
        for kind, pattern in PATTERNS.items()
    }
    matches_by_kind[RANDOM_KIND] = F.filter(
        _find_matches(text, _CANDIDATE_PATTERN), is_random
    )
    span_arrays = (
        to_sortable_spans(order, *entry)
        for order, entry in enumerate(matches_by_kind.items())
    )
    return sort_array(concat(*span_arrays))["span"]


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each secret that matches ``pattern``.

    With ``whole_matches``, the offsets cover the full regex match. Spark only returns the matches
    and the gaps between them, so offsets are computed as a running sum of their lengths.
    """

    def locate_match(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        start = end - length(match if whole_matches else value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, operator.add), locate_match)
        valid_spans = F.filter(
            spans, lambda span: length(span["value"]) >= pattern.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    gap_ends = concat(spans["start"], array(length(text) + 1))
    gap_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("at"), (end - start).alias("size")),
    )
    # Keep the first and last gaps even if empty, so array_join emits leading and trailing markers.
    gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap["size"] > 0))

    # UTF-32 is fixed-width, so it can be sliced without scanning from the start. Decoding strips a
    # leading byte order mark (BOM), so prepend one to each slice to preserve any BOM in the text.
    def extract_gap(utf32_text: Column, gap: Column) -> Column:
        content = substring(utf32_text, 4 * gap["at"] + 1, 4 * gap["size"])
        return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

    def extract_gaps(utf32_text: Column) -> Column:
        return transform(gaps, lambda gap: extract_gap(utf32_text, gap))

    return array_join(let(encode(text, "UTF-32"), extract_gaps), marker)
