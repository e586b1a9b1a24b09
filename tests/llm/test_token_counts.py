from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from feedwharf.llm import queries
from feedwharf.llm.common.encoding import (
    Encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.support import row_multiset

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\0aA1.,!'éè中。Σ",
    *"\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{AUTOMOBILE}\N{COMBINING ACUTE ACCENT}",
    *"the 's 're 23 <| |> <|endoftext|> <s>".split(),
]


@cache
def loaded(file_name):
    path = Path(resolve_tokenizer_path(file_name))
    return load_tokenizer(path.suffix, path.read_bytes())


@cache
def library_encoder(file_name):
    if file_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=resolve_tokenizer_path(file_name)
        ).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
    ),
    batch_bytes=st.integers(1, 200),
)
def test_splitting_and_batching_preserve_token_ids(file_name, texts, batch_bytes):
    encoder = Encoder(loaded(file_name), batch_bytes, memory_bytes=300)
    expected = list(map(library_encoder(file_name), texts))
    sliced = pa.array(["skipped", *texts])[1:]
    assert [ids.tolist() for ids in encoder.ids(sliced)] == expected
    assert encoder.lengths(sliced).tolist() == list(map(len, expected))


def test_text_is_not_split_when_tokens_span_words():
    multiword_bpe = BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    tokenizer = load_tokenizer(".json", Tokenizer(multiword_bpe).to_str().encode())
    assert Encoder(tokenizer, batch_bytes=1).lengths(pa.array(["a a"])).tolist() == [1]


def test_token_counts_match_reference_for_every_document(
    spark, sample_data, sample_documents, encode
):
    counts = {
        doc_id: len(encode(row["text"])) for doc_id, row in sample_documents.items()
    }
    assert row_multiset(
        queries.token_counts(spark, sample_data).drop("n_bytes")
    ) == Counter((doc_id, count, count > 512) for doc_id, count in counts.items())
