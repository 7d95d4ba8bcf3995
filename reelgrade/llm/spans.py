"""Helpers for replacing text spans given as code point offsets."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span, merging overlapping ones. Spans must be sorted by start offset."""

    def iter_unchanged_segments() -> Iterator[str]:
        cursor = 0
        for start, end in spans:
            if start >= cursor:
                yield text[cursor:start]
            cursor = max(cursor, end)
        yield text[cursor:]

    return replacement.join(iter_unchanged_segments())


def replace_spans_batch(
    texts: pa.Array, spans: pa.ListArray, replacement: str
) -> pa.StringArray:
    """Replace the spans in each text. Return null for texts without spans to save data transfer."""
    rewritten = [None] * len(texts)
    for row in spans.value_lengths().to_numpy().nonzero()[0]:
        bounds = ((span["start"], span["end"]) for span in spans[row].as_py())
        rewritten[row] = replace_spans(texts[row].as_py(), bounds, replacement)
    return pa.array(rewritten, pa.string())


def apply_rewrites(
    docs: DataFrame, rewritten: str, text: str, length: str | None
) -> DataFrame:
    """Update the ``text`` and ``length`` columns where ``rewritten`` is non-null, then drop it."""
    updates = {text: F.coalesce(rewritten, text)}
    if length in docs.columns:
        new_length = F.length(rewritten).cast(docs.schema[length].dataType)
        updates[length] = F.coalesce(new_length, length)
    return docs.withColumns(updates).drop(rewritten)
