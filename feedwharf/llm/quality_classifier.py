"""Score text quality with a factorisation machine trained on labelled documents.

The model learns interactions between three feature groups: hashed words, structural statistics and
hashed metadata values. Executors extract features from a bounded sample of labelled documents, the
small model is fitted on the driver, and all documents are then scored without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedwharf.llm.common.expressions import column, utf8_bytes
from feedwharf.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

_WORD_BUCKETS = 2**14
_BUCKETS_PER_METADATA_COLUMN = 2**8
_FEATURES_TYPE = pa.struct(
    {
        "buckets": pa.list_(pa.int16()),
        "weights": pa.list_(pa.float32()),
        "structure": pa.list_(pa.float64()),
    }
)

# The fraction of a text's bytes in each of these character classes is a structural feature.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&",
    "|<>{}[]=",
    "\n",
]
_CHARACTER_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars.encode())) for chars in _CHARACTER_CLASSES]
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 7
_FIRST_METADATA_BUCKET = _WORD_BUCKETS + _N_STATISTICS + 1

# Clip scaled statistics to this magnitude so that outliers don't destabilise the model.
_MAX_SCALED = 2
_MIN_STDDEV = 0.02


class Features(NamedTuple):
    """A text's word hash ``buckets``, their ``weights``, and its ``structure`` statistics."""

    buckets: np.ndarray
    weights: np.ndarray
    structure: np.ndarray


def extract_features(text: bytes) -> Features:
    """Extract features from the full UTF-8 encoded text."""
    words = text.lower().split()
    n_words = max(len(words), 1)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    buckets, counts = np.unique(
        (hashes % _WORD_BUCKETS).astype(np.int16), return_counts=True
    )
    bigrams = np.sort(hashes[:-1] << 32 | hashes[1:])
    lines = list(filter(bytes.strip, text.split(b"\n")))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = [
        *(_CHARACTER_CLASS_MASKS @ byte_counts / max(len(text), 1)),
        len(buckets) / n_words,
        counts.max(initial=0) / n_words,
        np.count_nonzero(hashes[:-1] == hashes[1:]) / n_words,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    structure = np.append(ratios, np.log1p([len(words), len(text) / n_words]))
    return Features(buckets, np.sqrt(counts / n_words, dtype=np.float32), structure)


class FeatureScaler(NamedTuple):
    """Standardises structural statistics using their mean and spread in the training set."""

    mean: np.ndarray
    spread: np.ndarray

    def row(
        self, features: Features, metadata: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a sparse input row: word buckets, scaled statistics, a constant, metadata buckets."""
        scaled = np.clip(
            (features.structure - self.mean) / self.spread, -_MAX_SCALED, _MAX_SCALED
        )
        indices = [
            features.buckets,
            np.arange(_WORD_BUCKETS, _FIRST_METADATA_BUCKET),
            metadata,
        ]
        values = [features.weights, scaled, np.ones(1 + len(metadata))]
        return np.concatenate(indices, dtype=np.int32), np.concatenate(
            values, dtype=np.float32
        )


class QualityModel(NamedTuple):
    machine: FactorisationMachine
    scaling: FeatureScaler
    metadata: Sequence[Column | str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a quality model on the documents labelled 1 (good) or 0 (poor) in ``labels``.

    Null ids and null labels are ignored, and multiple labels for an id are averaged. Documents are
    deduplicated by id. With no training data, the model scores every text 0.5. The result does not
    depend on the input file layout.

    Args:
        metadata: Columns or expressions to use as categorical features. Null counts as a value.
        max_rows: Maximum number of training documents, sampled by a hash of their id.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(
        column(id_col).alias("id"),
        utf8_bytes(text_col).alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    valid_labels_df = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    sampled_labels_df = materialize_intermediate(
        valid_labels_df.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id")
        .orderBy(xxhash64("id", lit(training.seed)))
        .limit(max_rows)
    )

    @arrow_udf(from_arrow_type(_FEATURES_TYPE))
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(text.as_py()) for text in texts], _FEATURES_TYPE
        )

    example = struct(
        xxhash64("text"),
        "metadata",
        "label",
        extract_features_udf("text").alias("text"),
    )
    sample = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .select("id", example.alias("example"))
        .groupBy("id")
        .agg(F.min("example").alias("example"))
        .select("id", "example.label", "example.metadata", "example.text.*")
        .toArrow()
        .sort_by("id")
    )
    return _fit(sample, tuple(metadata), training)


def quality_score(
    spark: SparkSession, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return the predicted probability that a row is good, based on its full text and metadata.

    Null text is treated as empty, and identical rows get the same score. Other columns are ignored.
    """
    classifier, scaler = model.machine, model.scaling

    @arrow_udf("double")
    def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = map(
            scaler.row,
            (extract_features(text.as_py()) for text in texts),
            _to_numpy(metadata),
        )
        scores = [classifier.probabilities(SparseRows.of([row]))[0] for row in rows]
        return pa.array(scores, pa.float64())

    ship_library(spark)
    return score_udf(utf8_bytes(text_col), _hash_metadata(model.metadata))


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    n_buckets = _BUCKETS_PER_METADATA_COLUMN
    buckets = (
        _FIRST_METADATA_BUCKET + index * n_buckets + pmod(xxhash64(value), n_buckets)
        for index, value in enumerate(metadata)
    )
    return array(*buckets).cast("array<int>")


def _fit(
    sample: pa.Table, metadata: Sequence[Column | str], training: TrainingConfig
) -> QualityModel:
    doc_features = list(
        map(Features, *(_to_numpy(sample[name]) for name in Features._fields))
    )
    stats = np.array(
        [features.structure for features in doc_features] or [np.zeros(_N_STATISTICS)]
    )
    scaler = FeatureScaler(stats.mean(axis=0), 2 * stats.std(axis=0) + _MIN_STDDEV)
    rows = list(map(scaler.row, doc_features, _to_numpy(sample["metadata"])))
    n_features = _FIRST_METADATA_BUCKET + len(metadata) * _BUCKETS_PER_METADATA_COLUMN
    classifier = FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), n_features, training
    )
    return QualityModel(classifier, scaler, metadata)


def _to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_array.to_numpy(zero_copy_only=False)
