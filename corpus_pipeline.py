"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including extra columns of any name. Any column may
contain nulls, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from feedwharf.cli import main
from feedwharf.llm.common.encoding import resolve_tokenizer_path
from feedwharf.llm.mixing import mix_sources
from feedwharf.llm.packing import pack_documents
from feedwharf.llm.queries import (
    MIN_QUALITY,
    SOURCE_MIX,
    TOKENIZER_FILE,
    train_quality_scorer,
)
from feedwharf.llm.secret_scan import redact_secrets
from feedwharf.llm.simhash_dedup import drop_near_duplicates
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.sources.tables import read_with_full_parallelism


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled texts in ``sf_dir``.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or
    dropped together. The 0.5 threshold is inclusive.
    """
    return docs.filter(train_quality_scorer(spark, sf_dir) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted documents.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    return redact_secrets(docs, length_col="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id.

    A null source is treated as its own source, null and empty texts count as zero words, and
    duplicate rows get the same sampling decision.
    """
    return mix_sources(docs, SOURCE_MIX)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and position.

    Null or empty text encodes to just the EOS token. Duplicate rows are each packed.
    """
    chunks_df = pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("simhash_dedup", keep_one_per_group),
    ("secret_scan", scrub_secrets),
    ("cube_mixing", mix_to_weights),
    ("harmonic_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages, materializing each output as Parquet on shared storage."""
    docs = read_with_full_parallelism(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_intermediate(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(["run", "pipeline", *sys.argv[1:]], jobs={"pipeline": run})
