from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from feedwharf.llm.common.encoding import resolve_tokenizer_path
from tests.support import read_parquet_rows


@pytest.fixture(scope="session")
def sample_documents(sample_data: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in read_parquet_rows(f"{sample_data}/documents.parquet")
    }


@pytest.fixture(scope="session")
def sample_labels(sample_data: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(f"{sample_data}/labels.parquet")
    }


@pytest.fixture(scope="session")
def byte_bpe_file() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def encode(byte_bpe_file: str):
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(byte_bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
