"""Parse formatted conversations to verify that formatting preserved their turns and loss flags."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgrade.llm.batches import map_text_batches
from reelgrade.llm.chat_templates import ChatTemplate

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, status string"
)
_ROWS_PER_OUTPUT_BATCH = 1000


def audit_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each conversation's digest using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of every turn parsed from the formatted text, each
    followed by a newline. ``loss_chars`` and ``loss_sha256`` are the length and hash of the
    unescaped text in segments with the loss flag set.

    Single-part conversations are hashed map-side, so their text is not shuffled. Hashing is
    sequential, so the parts of a longer conversation are co-located and streamed in order.
    """
    mask_expr = (
        "transform(segments, s -> struct(length(s.text) AS n_chars, s.loss)) AS mask"
    )
    parts_df = formatted_df.selectExpr(
        "conv_id", "part", "n_parts", "status", "text", mask_expr
    )
    output_schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    partial_schema = StructType(
        [*output_schema, *parts_df.select("part", "text", "mask").schema.toNullable()]
    )
    output_arrow_schema, partial_arrow_schema = map(
        to_arrow_schema, (output_schema, partial_schema)
    )

    def digest_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _digest_conversation([p], template) if p["n_parts"] == 1 else p
                for p in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, partial_arrow_schema)

    def finalize_digest(rows: Iterator[dict]) -> dict:
        first = next(rows)
        return (
            first
            if first["part"] is None
            else _digest_conversation(chain([first], rows), template)
        )

    def digest_multi_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            finalize_digest(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _ROWS_PER_OUTPUT_BATCH):
            yield pa.RecordBatch.from_pylist(digest_batch, output_arrow_schema)

    partial_df = map_text_batches(parts_df, partial_schema, digest_single_part)
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_text_batches(sorted_df, output_schema, digest_multi_part)


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text, start = part["text"], 0
        formatted_chars += len(text)
        for role, turn_text in template.parse(
            text[0 if part["part"] else len(template.opening) :]
        ):
            turns_hash.update(f"{role}\n{turn_text}\n".encode())
            n_turns += 1
        for segment in part["mask"]:
            if segment["loss"]:
                loss_text = template.unescape(text[start : start + segment["n_chars"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            start += segment["n_chars"]
    return {
        "conv_id": part["conv_id"],
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "status": part["status"],
    }
