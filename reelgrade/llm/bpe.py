"""BPE encoding and decoding of a corpus, without a shuffle.

Rows are processed independently, so duplicates are preserved and empty input gives empty output.
Texts are never truncated. A null text is treated as an empty string and has no tokens.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import build_struct_array
from reelgrade.llm.batches import (
    BATCH_BYTES,
    slices_by_weight,
    text_slices,
    with_computed_columns,
)
from reelgrade.llm.bpe_tokenizer import BpeTokenizer
from reelgrade.llm.columns import to_valid_utf8


def load_tokenizer(
    file_name: str, directory: str | os.PathLike | None = None
) -> BpeTokenizer:
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. It is a few megabytes and is broadcast to the executors.
    """
    path = Path(
        os.environ["TOKENIZER_DIR"] if directory is None else directory, file_name
    )
    return BpeTokenizer(path.stem, path.read_bytes())


def encode(
    docs_df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize the text and add ``token_ids``, an array of integers."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(token_ids=tokenizer_bc.value.encode(texts))

    return with_computed_columns(
        docs_df,
        to_valid_utf8(text_col),
        "token_ids array<int>",
        encode_batch,
        _text_slices,
    )


def count_tokens(
    docs_df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` without sending the token ids back to the JVM."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(
            n_tokens=tokenizer_bc.value.encode(texts).value_lengths().cast(pa.int64())
        )

    return with_computed_columns(
        docs_df, to_valid_utf8(text_col), "n_tokens long", count_batch, _text_slices
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text, including special tokens. Null and unknown ids are skipped."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(lists: pa.ListArray) -> pa.StructArray:
        return build_struct_array(decoded=tokenizer_bc.value.decode(lists))

    input_col = F.col(ids_col).try_cast("array<int>")
    return with_computed_columns(
        df, input_col, "decoded string", decode_batch, _list_slices
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, their ``decoded`` text and their checksum ``ids_sha256``, in one pass.

    The checksum uses the token file format: ids as little-endian unsigned 32-bit integers.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return build_struct_array(
            token_ids=ids,
            decoded=tokenizer_bc.value.decode(ids),
            ids_sha256=_checksums(ids),
        )

    schema = "token_ids array<int>, decoded string, ids_sha256 string"
    return with_computed_columns(
        docs_df, to_valid_utf8(text_col), schema, round_trip_batch, _text_slices
    )


def _checksums(ids: pa.ListArray) -> pa.StringArray:
    values = ids.values.to_numpy().astype("<u4")
    bounds = pairwise(ids.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(values[start:end]).hexdigest() for start, end in bounds],
        pa.string(),
    )


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    # Use smaller batches than usual to leave memory for the tokenizer's cache.
    return text_slices(texts, BATCH_BYTES // 2)


def _list_slices(lists: pa.ListArray) -> Iterator[slice]:
    return slices_by_weight(
        lists.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES // 4
    )
