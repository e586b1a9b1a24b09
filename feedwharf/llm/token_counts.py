"""Count tokens per document, to budget a training run and to find overlong documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from feedwharf.llm.common.encoding import (
    BATCH_BYTES,
    broadcast_tokenizer,
    worker_encoder,
)
from feedwharf.llm.common.expressions import column, utf8_bytes


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` in UTF-8 and ``n_tokens``, without a shuffle.

    The count matches the tokenizer library's output for the full text, with no special tokens,
    truncation or padding. An Arrow UDF encodes the texts in equal-sized batches, splitting long
    texts only at safe token boundaries, and returns just the counts.

    Null or empty text has zero bytes and zero tokens. Rows with null or duplicate ids are counted
    like any other, extra columns are ignored, and empty input returns no rows.

    Args:
        tokenizer_file: Path to a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.
        batch_bytes: Maximum bytes of text per batch, unless an unsplittable segment is longer.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(worker_encoder(tokenizer, batch_bytes).lengths(texts))

    return docs.select(
        column(id_col),
        length(utf8_bytes(text_col)).cast("bigint").alias("n_bytes"),
        count_tokens_udf(utf8_bytes(text_col)).alias("n_tokens"),
    )
