"""Filter low-quality text using rules calibrated to bound the false rejection rate.

Each rule has a nominal threshold. Candidate thresholds are the nominal ones times a ``scale`` from
a fixed grid, so none is fitted to the labels and all labels serve as a holdout set. For each
stratum, an exact binomial test checks whether a scale could exceed the allowed false rejection
rate. Scales are tested from most to least permissive until one fails, with a Bonferroni correction
across strata (Learn then Test, Angelopoulos et al., 2021). The guarantee holds for any passing
scale, so the one with the fewest errors on the labels is selected.

Only built-in Spark functions are used, and the text column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedwharf.llm.common.expressions import WORD_REGEX, column, let, text_or_empty
from feedwharf.operators.joins import lookup_join
from feedwharf.sinks.files import materialize_intermediate

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each rule sets an upper bound on the ratio of two metrics: (numerator, denominator).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}
NOMINAL_THRESHOLDS = {
    "symbols_per_word": 0.1,
    "capital_share": 0.2,
    "mean_word_length": 10.0,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.2,
}

_POSITION_BITS = 31


@dataclass(frozen=True)
class RiskControl:
    """Settings that bound the false rejection rate at ``max_false_rejection`` with ``confidence``.

    The bound holds simultaneously for every stratum and covers good documents that pass the base
    rules. It assumes that each stratum's labelled documents are a random sample of that stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=NOMINAL_THRESHOLDS.copy)
    scales: tuple[float, ...] = (0.75, 1.0, 1.25, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    config: RiskControl = RiskControl(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Return each row's id, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and rule diagnostics.

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or if
    more than half its words are in repeated trigrams. ``scale`` is the stratum's threshold
    multiplier, and ``failed_rules`` lists the rules whose thresholds the text exceeds. A stratum
    with too few labels to validate any scale gets a null scale, and only the base rules apply.

    Metrics cover the full text, and a value exactly at a threshold passes. Null is treated as its
    own stratum. Rows with null or duplicate ids are evaluated normally, other columns are ignored,
    and empty input returns no rows.

    Args:
        labels: Document ids labelled 1 (good) or 0 (poor). Duplicates count once, and null or
            conflicting labels are ignored.
    """
    keys = column(id_col).alias("id"), column(stratum_col).alias("stratum")
    metrics_df = materialize_intermediate(
        docs.select(*keys, inline(array(compute_text_metrics(text_or_empty(text_col)))))
    )
    too_repetitive = 2 * col("n_repeat_words") > col("n_words")
    metrics_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < 50) | too_repetitive
    )
    severities = {
        rule: try_divide(*RULES[rule]) / threshold
        for rule, threshold in config.limits.items()
    }

    valid_labels_df = (
        labels.select(
            column(id_col).alias("id"), (column(label_col) == 1).alias("is_good")
        )
        .groupBy("id")
        .agg(F.min("is_good").alias("is_good"), F.max("is_good").alias("ever_good"))
        .filter("is_good = ever_good")
    )
    max_severity = greatest(lit(0.0), *severities.values()).alias("severity")
    base_passed_df = (
        metrics_df.filter("NOT base_failed")
        .select("id", "stratum", max_severity)
        .distinct()
    )
    scales_df = materialize_intermediate(
        calibrate_thresholds(base_passed_df.join(valid_labels_df, "id"), config)
    )

    violations = (
        when(severity > col("scale"), rule) for rule, severity in severities.items()
    )
    failed_rules = array_compact(array(*violations))
    return lookup_join(metrics_df, scales_df, ["stratum"], "left").select(
        col("id").alias(id_col),
        *METRIC_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        "scale",
        failed_rules.alias("failed_rules"),
    )


def calibrate_thresholds(
    holdout_df: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the best ``scale``, its ``p_value`` and counts for each stratum with a passing scale.

    ``holdout_df`` has ``stratum``, ``severity`` and ``is_good`` for each document. A document is
    rejected if its severity exceeds the scale. Ties go to the most permissive scale.
    """
    is_good = col("is_good")
    is_rejected = col("severity") > col("scale")
    counts_df = materialize_intermediate(
        holdout_df.withColumn(
            "scale", explode(lit(sorted(set(map(float, config.scales)))))
        )
        .groupBy("stratum", "scale")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("n_good_rejected"),
            count_if(is_good == is_rejected).alias("n_errors"),
        )
        .filter("n_good > 0")
    )
    n_strata = counts_df.filter(col("scale") == config.scales[0]).count()
    p_value = binomial_cdf(
        col("n_good_rejected"), col("n_good"), config.max_false_rejection
    )
    candidate = struct("scale", "p_value", "n_good", "n_good_rejected")
    # A stricter scale never has a smaller p-value, so the passing scales form a contiguous range.
    return (
        counts_df.withColumn("p_value", p_value)
        .filter(col("p_value") * n_strata <= 1 - config.confidence)
        .groupBy("stratum")
        .agg(min_by(candidate, struct("n_errors", -col("scale"))).alias("choice"))
        .select("stratum", "choice.*")
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials with success rate ``p``.

    Terms are computed by recurrence and summed. Tail terms with a combined probability below 1e-25
    are skipped, so billions of trials need at most a few hundred thousand terms.
    """
    mean = n * p
    half_width = 12 * sqrt(mean * (1 - p)) + 40
    lower = greatest(floor(mean - half_width), lit(0))
    upper = least(ceil(mean + half_width), n)

    def make_state(term: Column, partial_sum: Column, total: Column) -> Column:
        return struct(
            term.alias("term"), partial_sum.alias("below"), total.alias("total")
        )

    def add_term(acc: Column, successes: Column) -> Column:
        term = acc["term"]
        return make_state(
            term * (n - successes) / (successes + 1) * (p / (1 - p)),
            acc["below"] + when(successes <= k, term).otherwise(0.0),
            acc["total"] + term,
        )

    initial_state = make_state(lit(1.0), lit(0.0), lit(0.0))
    return aggregate(
        sequence(lower, upper),
        initial_state,
        add_term,
        lambda acc: acc["below"] / acc["total"],
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. ``text`` must not be null.

    Lines are split on line feeds, and lines without a word are ignored. The duplicate line count
    excludes first occurrences, whereas the repeated word count includes a trigram's first occurrence.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_REGEX))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    words = regexp_extract_all(text, lit(WORD_REGEX), 0)
    return let(
        words, lambda words: let(lines, lambda lines: build_metrics(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Integers sort much faster than strings, so trigrams are first matched by hash, with the position
    packed into the low bits. Only those candidates are then compared by text to rule out collisions.
    """

    def encode_trigram(pos: Column) -> Column:
        return (
            shiftleft(
                xxhash64(words[pos], words[pos + 1], words[pos + 2]), _POSITION_BITS
            )
            + pos
        )

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(2**_POSITION_BITS - 1)
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("words"), pos.alias("at"))

    codes = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _find_duplicates(codes, lambda code: shiftright(code, _POSITION_BITS))
    duplicates = _find_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    word_positions = transform(
        duplicates["at"], lambda pos: array(pos, pos + 1, pos + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Sorting ``items`` must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
