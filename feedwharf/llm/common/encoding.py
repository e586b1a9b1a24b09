"""Encode Arrow arrays of texts with a tokenizer file, in batches of equal byte size.

Texts are split into segments at boundaries that no token can span, so a batch may end in the
middle of a long text. Most segments are frequently repeated words, so each worker caches their
token ids and calls the tokenizer only on cache misses, which makes encoding several times faster.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from feedwharf import storage
from feedwharf.errors import ConfigurationError
from feedwharf.llm.common import boundaries
from feedwharf.llm.common.segment_memory import BatchEncoder, SegmentCache
from feedwharf.workers import ship_library

BATCH_BYTES = 3 * 2**20
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 40 * 2**20
_MAX_FILE_BYTES = 256 * 2**20

# How SentencePiece and byte-level vocabularies represent a space.
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_BYTE_LEVEL_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"

# Splitting on spaces is only safe if this text gives the same ids whole and word by word.
_PROBE_TEXT = "One of the things in New York is that it doesn't sleep as we do"


class Tokenizer(NamedTuple):
    """A batch encoder and a function that finds safe segment boundaries for it.

    ``restores_space`` means the encoder adds a prefix space to each input, so the space at a
    segment boundary must be dropped.
    """

    encode: BatchEncoder
    find_cuts: boundaries.BoundaryFinder = boundaries.nowhere
    restores_space: bool = False


class _EncodedBatch(NamedTuple):
    """The token count per text and the token ids per segment for one batch."""

    lengths: np.ndarray
    ids: pa.DictionaryArray


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return f"{directory.rstrip('/')}/{file_name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a Hugging Face ``.json`` or SentencePiece ``.model`` file to the executors.

    A path without a scheme refers to a local file on the driver.
    """
    suffix = os.path.splitext(path)[1]
    if suffix not in _LOADERS:
        raise ConfigurationError(
            f"{path} is neither a .json nor a .model tokenizer file"
        )
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    if (
        storage.get_disk_usage(spark, storage.require_exists(spark, uri)).n_bytes
        > _MAX_FILE_BYTES
    ):
        raise ConfigurationError(f"{path} is too large for a tokenizer file")
    ship_library(spark)
    return spark.sparkContext.broadcast((suffix, storage.read_bytes(spark, uri)))


@lru_cache(maxsize=1)
def worker_encoder(shared: Broadcast, batch_bytes: int) -> Encoder:
    """Return the encoder that a Python worker reuses across all tasks of one operator."""
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(load_tokenizer(*shared.value), batch_bytes)


def load_tokenizer(suffix: str, content: bytes) -> Tokenizer:
    return _LOADERS[suffix](content)


class Encoder:
    """Encodes arrays of non-null UTF-8 texts without adding special tokens."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        batch_bytes: int = BATCH_BYTES,
        memory_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._tokenizer = tokenizer
        self._batch_bytes = batch_bytes
        self._memory = SegmentCache(tokenizer.encode, memory_bytes, batch_bytes)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materialising its token ids."""
        batch_lengths = (batch.lengths for batch in self._batches(texts))
        return sum(batch_lengths, np.zeros(len(texts), np.int64))

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order, buffering at most one text and one batch."""
        current_idx, chunks = 0, []
        for batch in self._batches(texts):
            ids = np.asarray(batch.ids.dictionary_decode().flatten(), ID_TYPE)
            non_empty = np.flatnonzero(batch.lengths)
            for text_idx, chunk in zip(
                non_empty, np.split(ids, np.cumsum(batch.lengths[non_empty]))
            ):
                while current_idx < text_idx:
                    yield np.frombuffer(b"".join(chunks), ID_TYPE)
                    current_idx, chunks = current_idx + 1, []
                chunks.append(chunk)
        for _ in range(current_idx, len(texts)):
            yield np.frombuffer(b"".join(chunks), ID_TYPE)
            chunks = []

    def _batches(self, texts: pa.Array) -> Iterator[_EncodedBatch]:
        data, offsets = _get_data_and_offsets(texts)
        n_batches = -(-len(data) // self._batch_bytes)
        batch_offsets = np.linspace(0, len(data), n_batches + 1).astype(np.int64)
        consumed_bytes = 0
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            is_boundary = np.zeros(stop - start + 1, bool)
            is_boundary[self._tokenizer.find_cuts(data, start, stop) - start] = True
            if self._tokenizer.restores_space:
                # A trailing space is not a boundary: the letter after it belongs to the next text.
                is_boundary[
                    offsets[(start < offsets) & (offsets <= stop)] - 1 - start
                ] = False
            is_boundary[offsets[(start <= offsets) & (offsets <= stop)] - start] = True
            ends = start + np.flatnonzero(is_boundary)
            bounds = np.append(consumed_bytes, ends[ends > consumed_bytes])
            if len(bounds) > 1:
                segments = self._split(data, bounds, offsets).dictionary_encode()
                ids = self._memory.ids(segments.dictionary)
                token_offsets = np.append(
                    0, np.cumsum(ids.value_lengths().take(segments.indices))
                )
                lengths = np.diff(
                    token_offsets.take(np.searchsorted(bounds, offsets), mode="clip")
                )
                yield _EncodedBatch(
                    lengths, pa.DictionaryArray.from_arrays(segments.indices, ids)
                )
                consumed_bytes = bounds[-1]

    def _split(
        self, data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        chunk = data[bounds[0] : bounds[-1]]
        ends = bounds - bounds[0]
        if self._tokenizer.restores_space:
            spaces = ends[:-1][~np.isin(bounds[:-1], offsets)]
            chunk = np.delete(chunk, spaces)
            ends = ends - np.searchsorted(spaces, ends)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(chunk)]
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers)


def _get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _load_huggingface(content: bytes) -> Tokenizer:
    backend = tokenizers.Tokenizer.from_buffer(content)
    backend.no_truncation()
    backend.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in backend.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = backend.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        return Tokenizer(encode)
    pre_tokenizer = backend.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    if (
        is_byte_level
        and not pre_tokenizer.add_prefix_space
        and backend.normalizer is None
    ):
        encoder = _make_concatenating_encoder(
            encode, backend.get_vocab(with_added_tokens=False)
        )
        return Tokenizer(
            encoder,
            boundaries.make_word_boundary_finder(
                token.content for token in added_tokens
            ),
        )
    splits_words = (
        pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("of the")) > 1
    )
    return _build_tokenizer(encode, splits_words)


def _load_sentencepiece(content: bytes) -> Tokenizer:
    backend = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = backend.id_to_piece(list(range(len(backend))))
    splits_words = not any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE) for piece in pieces
    )
    return _build_tokenizer(
        lambda texts: backend.encode(texts, num_threads=1), splits_words
    )


def _make_concatenating_encoder(
    encode: BatchEncoder, vocabulary: dict[str, int]
) -> BatchEncoder:
    """Build an encoder that encodes a batch's plain words as one text, which halves the time.

    Each word has a single leading space and therefore exactly one byte-level token that starts
    with a space. The ids are split back into words at those tokens.
    """
    word_start_ids = {
        token_id
        for token, token_id in vocabulary.items()
        if token[0] == _BYTE_LEVEL_SPACE
    }

    def encode_concatenated(texts: list[str]) -> list[list[int]]:
        word_mask = [text[:1] == " " and text[1:].isalnum() for text in texts]
        non_words = (text for text, is_word in zip(texts, word_mask) if not is_word)
        encodings = iter(encode(["".join(compress(texts, word_mask)), *non_words]))
        flat_ids = next(encodings)
        starts = [
            pos for pos, token_id in enumerate(flat_ids) if token_id in word_start_ids
        ]
        word_encodings = (
            flat_ids[start:end] for start, end in pairwise([*starts, len(flat_ids)])
        )
        return [next(word_encodings if is_word else encodings) for is_word in word_mask]

    return encode_concatenated


def _build_tokenizer(encode: BatchEncoder, splits_words: bool) -> Tokenizer:
    if splits_words and encode([_PROBE_TEXT]) == [sum(encode(_PROBE_TEXT.split()), [])]:
        return Tokenizer(encode, boundaries.lone_spaces, restores_space=True)
    return Tokenizer(encode)


_LOADERS = {".json": _load_huggingface, ".model": _load_sentencepiece}
