"""Corpus operators with their production settings, applied to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from feedwharf.llm.common.encoding import resolve_tokenizer_path
from feedwharf.llm.common.expressions import text_or_empty
from feedwharf.llm.embedding_dedup import cluster_embeddings
from feedwharf.llm.license_scan import scan_licenses
from feedwharf.llm.mixing import MixConfig, plan_mix
from feedwharf.llm.packing import pack_documents
from feedwharf.llm.quality_classifier import fit_quality_model, quality_score
from feedwharf.llm.quality_rules import apply_quality_rules
from feedwharf.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from feedwharf.llm.simhash_dedup import cluster_by_simhash
from feedwharf.llm.token_counts import count_tokens
from feedwharf.llm.url_filter import (
    SiteRule,
    filter_urls,
    label_by_seed_words,
    mine_rules,
)
from feedwharf.sources.tables import read_with_full_parallelism, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_MIX = MixConfig(weights=(1, 2, 3), share=1.0, max_repeats=3)
MIN_QUALITY = 0.5
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with checksums."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def cube_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a weighted mix of sources and return the number of words sampled per document."""
    plan_df = plan_mix(_read_documents(spark, data_dir), SOURCE_MIX)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag those with more than ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    counts_df = count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def lattice_dedup(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the minimum id in each cluster as ``kept``."""
    clusters_df = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=min_cosine
    )
    return clusters_df.withColumn("kept", equal_null("vec_id", "component_id"))


def url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to rules mined from the crawl."""
    pages_df = read_table(spark, data_dir, "pages")
    return filter_urls(pages_df, SITE_RULES, mine_rules(label_by_seed_words(pages_df)))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching license and all detected licenses for each document."""
    scored_licenses = transform("findings", lambda x: struct(x["dice"], x["license"]))
    best_match = array_max(scored_licenses).cast(
        "struct<dice: double, license: string>"
    )
    license_names = array_sort(array_distinct("findings.license"))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        size("findings").cast("bigint").alias("n_findings"),
        array_join(license_names, ",").alias("licenses"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on two thirds of the labels."""
    score = train_quality_scorer(spark, data_dir).alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return cluster_by_simhash(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply thresholds calibrated per language."""
    labels_df = read_table(spark, data_dir, "labels")
    evaluated_df = apply_quality_rules(_read_documents(spark, data_dir), labels_df)
    return evaluated_df.withColumn("failed_rules", array_join("failed_rules", ","))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secret spans, with a checksum of the regex-matched ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def train_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Fit a model on the training split and return a score expression over a ``text`` column.

    The only metadata feature is the text's length bucket. Language and source are excluded so
    that the model cannot learn a direct bias toward any language or source.
    """
    length_bucket = log2(length(text_or_empty("text")) + 1).cast("int")
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = fit_quality_model(
        _read_documents(spark, data_dir), train_labels_df, metadata=[length_bucket]
    )
    return quality_score(spark, model)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_full_parallelism(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))
