"""Allow or block URLs using curated site rules, falling back to mined association rules.

FP-growth finds frequent token itemsets among URLs labeled as blocked. Each itemset is then counted
over all labeled URLs, and those with enough support and confidence become rules. An inverted index
keys each rule by one of its tokens, so a URL is checked only against the rules indexed under its
own tokens, and classification needs no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from feedwharf.functions.digests import digest
from feedwharf.llm.common.expressions import column, text_or_empty
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult content, drug sales, advertising or spam.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez", "malware"),
)

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_TOKEN_REGEX = r"\p{L}+"
_MAX_BASKET_TOKENS = 12


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class AssociationRule(NamedTuple):
    """A token itemset found in ``n_matched`` labeled URLs, of which ``n_blocked`` were blocked."""

    tokens: tuple[str, ...]
    n_blocked: int
    n_matched: int


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and limits for association rule mining.

    Attributes:
        min_support: Minimum fraction of blocked URLs that a rule must match.
        min_count: Minimum number of blocked URLs that a rule must match.
        min_confidence: Minimum fraction of a rule's labeled matches that must be blocked.
        max_rule_tokens: Maximum number of tokens in a rule.
        max_candidates: Maximum number of frequent itemsets, since rules are sent to every executor.
            Exceeding it raises an error instead of dropping candidates.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.9
    max_rule_tokens: int = 3
    max_candidates: int = 500_000


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_REGEX, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_REGEX, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words prefixed by component, e.g. ``host:shop``."""

    def tokenize(name: str, part: Column) -> Column:
        words = array_distinct(regexp_extract_all(lower(part), lit(_TOKEN_REGEX), 0))
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    query = regexp_extract(url, rf"{_HOST_AND_PATH_REGEX}([^#]*)", 3)
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return concat(*(tokenize(name, part) for name, part in parts.items()))


def label_by_seed_words(
    pages_df: DataFrame, seed_words: Sequence[str] = SEED_WORDS, url_col: str = "url"
) -> DataFrame:
    """Weakly label a crawl: each ``url`` is ``blocked`` if its host contains a seed word.

    Mining generalizes these labels into rules that also cover words co-occurring with the seeds.
    """
    seed_tokens = lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    is_blocked = arrays_overlap(url_tokens(text_or_empty(url_col)), seed_tokens)
    return pages_df.select(column(url_col).alias("url"), is_blocked.alias("blocked"))


def mine_rules(
    labeled_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    url_col: str = "url",
    label_col: str = "blocked",
) -> list[AssociationRule]:
    """Mine blocking rules, highest confidence first, pruning any that are supersets of another.

    Rows with a null label are ignored, and duplicate rows are each counted. Returns an empty list
    if no URLs are blocked.
    """
    ship_library(labeled_df.sparkSession)
    urls_df = materialize_intermediate(
        labeled_df.filter(column(label_col).isNotNull()).select(
            url_tokens(text_or_empty(url_col)).alias("tokens"),
            xxhash64(column(url_col)).alias("url_hash"),
            column(label_col).cast("boolean").alias("blocked"),
        )
    )
    min_count = max(
        config.min_count, config.min_support * urls_df.filter("blocked").count(), 1
    )
    candidates = _mine_frequent_itemsets(urls_df, min_count, config)
    counts_df = _count_frequent(
        urls_df, _match_rules(col("tokens"), candidates), min_count
    )
    confident_rules = {
        candidates[i]: AssociationRule(candidates[i], n_blocked, n_matched)
        for i, n_blocked, n_matched in counts_df.drop("urls").collect()
        if n_blocked / n_matched >= config.min_confidence
    }
    minimal_rules = (
        rule
        for tokens, rule in confident_rules.items()
        if all(
            confident_rules.keys().isdisjoint(combinations(tokens, n))
            for n in range(len(tokens))
        )
    )
    return sorted(
        minimal_rules,
        key=lambda x: (-x.n_blocked / x.n_matched, -x.n_blocked, x.tokens),
    )


def filter_urls(
    pages_df: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    mined_rules: Sequence[AssociationRule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, site ``rule``, ``verdict`` and ``mined_rule``.

    The longest matching site rule takes precedence, and ties go to the first listed. If none
    matches, a URL is blocked if it contains all tokens of a mined rule. ``mined_rule`` reports the
    first such rule, even when a site rule overrides it.

    A URL that is null or has no ``://`` has an empty host and path and no tokens, and is allowed.
    Rows with null or duplicate ids are classified like any other, URLs are never truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    ship_library(pages_df.sparkSession)
    url = text_or_empty(url_col)
    host = col("host")
    path = col("path")
    mined_rule_names = lit([" & ".join(rule.tokens) for rule in mined_rules]).cast(
        "array<string>"
    )
    first_match = array_min(
        _match_rules(url_tokens(url), [rule.tokens for rule in mined_rules])
    )
    parsed_df = pages_df.select(
        column(id_col).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        get(mined_rule_names, first_match).alias("mined_rule"),
    )
    conditions = {
        rule: concat(lit("."), host).endswith(f".{rule.host}")
        & path.startswith(rule.path)
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    }
    site_rule_names = (
        when(condition, rule.host + rule.path) for rule, condition in conditions.items()
    )
    site_verdicts = (
        when(condition, rule.verdict) for rule, condition in conditions.items()
    )
    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return parsed_df.select(
        col("id").alias(id_col),
        "host",
        "path",
        coalesce(*site_rule_names, lit(None).cast("string")).alias("rule"),
        coalesce(*site_verdicts, mined_verdict).alias("verdict"),
        "mined_rule",
    )


def _count_frequent(urls_df: DataFrame, items: Column, min_count: float) -> DataFrame:
    """Return counts and a digest of matching ``urls`` for items in ``min_count`` or more blocked URLs."""
    return (
        urls_df.withColumn("item", explode(items))
        .groupBy("item")
        .agg(
            count_if("blocked").alias("n_blocked"),
            count("*").alias("n_matched"),
            digest(["url_hash"]).alias("urls"),
        )
        .filter(col("n_blocked") >= min_count)
    )


def _mine_frequent_itemsets(
    urls_df: DataFrame, min_count: float, config: MiningConfig
) -> list[tuple[str, ...]]:
    token_stats = _collect_candidates(
        _count_frequent(urls_df, col("tokens"), min_count), config
    )
    if not token_stats:
        return []
    frequent_tokens = {row.item for row in token_stats}
    low_confidence = (
        row
        for row in token_stats
        if row.n_blocked / row.n_matched < config.min_confidence
    )
    combinable_tokens = set({row.urls: row.item for row in low_confidence}.values())

    @arrow_udf("array<array<string>>")
    def build_baskets_udf(token_lists: pa.Array) -> pa.Array:
        filtered_lists = (
            sorted(frequent_tokens.intersection(tokens))
            for tokens in token_lists.to_pylist()
        )
        baskets = [
            _build_baskets(tokens, combinable_tokens, config.max_rule_tokens)
            for tokens in filtered_lists
        ]
        return pa.array(baskets, pa.list_(pa.list_(pa.string())))

    baskets_df = urls_df.filter("blocked").select(
        explode(build_baskets_udf("tokens")).alias("items")
    )
    # The epsilon stops rounding error from raising the count FP-growth derives from minSupport.
    fp_growth = FPGrowth(minSupport=min_count / baskets_df.count() * (1 - 1e-12))
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(
        size("items") <= config.max_rule_tokens
    )
    return sorted(
        tuple(sorted(items)) for items, _ in _collect_candidates(itemsets_df, config)
    )


def _build_baskets(
    tokens: list[str], combinable_tokens: set[str], max_rule_tokens: int
) -> list[list[str]]:
    """Return a URL's frequent tokens as one basket, or as small ones covering every possible rule.

    FP-growth enumerates all subsets of a frequent basket, so a long, recurring URL would stall it.
    Tokens that are rules on their own, or occur in exactly the same URLs as another token, need not
    be combined. Overlapping baskets inflate some counts, which the later exact count corrects.
    """
    if len(tokens) <= _MAX_BASKET_TOKENS:
        return [tokens]
    tokens_to_combine = [token for token in tokens if token in combinable_tokens]
    chunk_size = max(_MAX_BASKET_TOKENS // max_rule_tokens, 1)
    chunks = [
        tokens_to_combine[start : start + chunk_size]
        for start in range(0, len(tokens_to_combine), chunk_size)
    ]
    baskets = [
        sum(combo, [])
        for combo in combinations(chunks, min(max_rule_tokens, len(chunks)))
    ]
    return baskets + [[token] for token in tokens if token not in combinable_tokens]


def _collect_candidates(candidates_df: DataFrame, config: MiningConfig) -> list[Row]:
    rows = candidates_df.take(config.max_candidates + 1)
    if len(rows) > config.max_candidates:
        raise ValueError(
            f"over {config.max_candidates} candidates for rules; raise min_support"
        )
    return sorted(rows)


def _match_rules(tokens: Column, rules: Sequence[tuple[str, ...]]) -> Column:
    """Return the indices of the rules whose tokens are a subset of ``tokens``."""
    token_counts = Counter(token for rule in rules for token in rule)
    inverted_index = defaultdict(list)
    for i, rule in enumerate(rules):
        inverted_index[min(rule, key=token_counts.get)].append((i, frozenset(rule)))

    @arrow_udf("array<int>")
    def match_rules_udf(token_lists: pa.Array) -> pa.Array:
        matches = [
            [
                i
                for token in token_set
                for i, rule in inverted_index.get(token, ())
                if rule <= token_set
            ]
            for token_set in map(set, token_lists.to_pylist())
        ]
        return pa.array(matches, pa.list_(pa.int32()))

    return match_rules_udf(tokens)
