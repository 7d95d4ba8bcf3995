"""Detect and remove benchmark contamination in training documents using one FM-index per shard.

A shard is a contiguous group of documents within a task. Each task builds a word-level index of its
shards and searches it for every benchmark window, which avoids shuffling the corpus and any skew
from frequent phrases.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
``window`` consecutive words of a benchmark item; a shorter item is a single window. Null and empty
texts have no words, in both documents and items. Long texts are not truncated. Duplicate documents
produce duplicate results, while duplicate items count once. An item with a null id still marks
words as matched but is omitted from ``item_ids``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import (
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    build_struct_array,
)
from reelgrade.llm.batches import BATCH_BYTES, text_slices, with_computed_columns
from reelgrade.llm.columns import to_valid_utf8, temp_column_name
from reelgrade.llm.fm_index import FmIndex
from reelgrade.llm.frames import fits_broadcast
from reelgrade.llm.shared_files import mmap_file
from reelgrade.llm.spans import apply_rewrites, replace_spans_batch
from reelgrade.llm.words import ALPHANUMERIC, lower_case_words
from reelgrade.sources.storage import make_scratch_path, list_matching_paths

DEFAULT_WINDOW_SIZE = 10

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_ITEMS_PER_READ = 4096

ItemReader = Callable[[], Iterable[pa.RecordBatch]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    text: str = "text",
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    ``n_hit`` counts how many of the document's ``n_words`` are covered by a matching window.
    ``item_ids`` lists the matched items as sorted strings. ``spans`` holds the runs of matched
    words as ``start`` and exclusive ``end`` offsets in code points. Larger shards speed up the
    search for large benchmarks.
    """
    search = partial(
        _search_shard, _make_item_reader(benchmark), _validate_window(window)
    )
    split_shards = partial(text_slices, batch_bytes=shard_bytes)
    return with_computed_columns(
        docs, to_valid_utf8(text), _CONTAMINATION_SCHEMA, search, split_shards
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window: int = DEFAULT_WINDOW_SIZE,
    text: str = "text",
    length: str | None = "n_chars",
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove all benchmark windows from the documents, preserving the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_hit_share`` (by default, on
    any match). In the remaining documents, each matched span is replaced with a newline, repeating
    until the removals create no new matches, and the ``length`` column is updated if present.
    Documents with no matches are unchanged.
    """
    search = partial(
        _search_shard, _make_item_reader(benchmark), _validate_window(window)
    )
    keep_col = temp_column_name()
    rewritten_col = temp_column_name()

    def decontaminate_shard(texts: pa.Array) -> pa.StructArray:
        matches = search(texts)
        n_hit = matches.field("n_hit").to_numpy()
        keep_mask = n_hit <= max_hit_share * matches.field("n_words").to_numpy()
        rewritten_texts = np.full(len(texts), None)
        pending_rows = hit_indices = np.flatnonzero(keep_mask & (n_hit > 0))
        while len(pending_rows):
            texts = replace_spans_batch(
                texts.take(hit_indices), matches.field("spans").take(hit_indices), "\n"
            )
            rewritten_texts[pending_rows] = texts.to_numpy(zero_copy_only=False)
            matches = search(texts)
            hit_indices = np.flatnonzero(matches.field("n_hit").to_numpy())
            pending_rows = pending_rows[hit_indices]
        return build_struct_array(
            **{
                keep_col: keep_mask,
                rewritten_col: pa.array(rewritten_texts, pa.string()),
            }
        )

    split_shards = partial(text_slices, batch_bytes=shard_bytes)
    schema = f"{keep_col} boolean, {rewritten_col} string"
    flagged_df = with_computed_columns(
        docs, to_valid_utf8(text), schema, decontaminate_shard, split_shards
    )
    return apply_rewrites(
        flagged_df.where(keep_col).drop(keep_col), rewritten_col, text, length
    )


def _validate_window(window: int) -> int:
    if window < 1:
        raise ValueError("a window needs at least one word")
    return window


def _make_item_reader(benchmark: DataFrame) -> ItemReader:
    """Return an item reader backed by a broadcast if the items fit, else by shared Parquet files."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        F.col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    )
    if fits_broadcast(items_df):
        broadcast_items = spark.sparkContext.broadcast(
            items_df.toArrow().combine_chunks()
        )
        return lambda: broadcast_items.value.to_batches()
    scratch_dir = make_scratch_path(spark, "benchmark")
    items_df.write.parquet(scratch_dir)
    paths = list_matching_paths(spark, f"{scratch_dir}/*.parquet")
    return lambda: (
        batch
        for path in paths
        for batch in pq.ParquetFile(mmap_file(path)).iter_batches(
            _ITEMS_PER_READ, use_threads=False
        )
    )


class _ShardIndex:
    """FM-index over a shard. Each document has a unique sentinel, so matches cannot span documents."""

    def __init__(self, texts: pa.Array):
        self.words = lower_case_words(texts, ALPHANUMERIC)
        encoded = self.words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._ends = self.words.offsets[1:] + np.arange(len(texts))
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        symbols = np.insert(
            encoded.indices.to_numpy(), self.words.offsets[1:], sentinels
        )
        self._index = FmIndex(symbols)

    def occurrences(
        self, items: pa.RecordBatch, window: int
    ) -> tuple[np.ndarray, pa.Table]:
        """Return each match's half-open word range, and the distinct ``(row, item_id)`` pairs."""
        words = lower_case_words(items["text"], ALPHANUMERIC)
        word_counts = np.diff(words.offsets)
        n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
        lengths = np.repeat(np.minimum(word_counts, window), n_windows)
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        first_rows, counts = self._index.search(
            symbols, concat_ranges(words.offsets[:-1], n_windows), lengths
        )

        # Deduplicate identical windows into phrases so that each is located only once.
        matched = np.flatnonzero(counts)
        _, unique_idx, phrase_ids = np.unique(
            first_rows[matched] * (window + 1) + lengths[matched],
            return_index=True,
            return_inverse=True,
        )
        first_rows = first_rows[matched[unique_idx]]
        counts = counts[matched[unique_idx]]
        lengths = lengths[matched[unique_idx]]
        positions = self._index.locate(concat_ranges(first_rows, counts))
        doc_rows = np.searchsorted(self._ends, positions)
        starts = positions - doc_rows

        item_ids = items["item_id"].take(
            np.repeat(np.arange(len(items)), n_windows)[matched]
        )
        phrase_items = _distinct(
            pa.table({"phrase": phrase_ids, "item_id": item_ids}).drop_null()
        )
        phrase_docs = _distinct(
            pa.table(
                {"phrase": np.arange(len(unique_idx)).repeat(counts), "row": doc_rows}
            )
        )
        pairs = phrase_docs.join(
            phrase_items, "phrase", join_type="inner", use_threads=False
        )
        bounds = np.stack([starts, starts + np.repeat(lengths, counts)])
        return bounds, _distinct(pairs.select(["row", "item_id"]))

    def spans(self, is_hit: np.ndarray) -> pa.ListArray:
        """Return each document's runs of matched words as code point spans."""
        hit_indices = np.flatnonzero(is_hit)
        doc_rows = offsets_to_segment_ids(self.words.offsets)[hit_indices]
        # Adding the row index leaves a gap between documents, so runs break at document boundaries.
        is_run_start = np.diff(hit_indices + doc_rows, prepend=-2) > 1
        first = hit_indices[is_run_start]
        last = hit_indices[np.roll(is_run_start, -1)]
        doc_rows = doc_rows[is_run_start]
        byte_offsets = np.stack([self.words.starts[first], self.words.ends[last]])
        starts, ends = self.words.texts.code_points(doc_rows, byte_offsets)
        return build_list_array(
            doc_rows, len(self._ends), build_struct_array(start=starts, end=ends)
        )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _iter_item_batches(read_items: ItemReader) -> Iterator[pa.RecordBatch]:
    return (
        items[batch_slice]
        for items in read_items()
        for batch_slice in text_slices(items["text"])
    )


def _search_shard(
    read_items: ItemReader, window: int, texts: pa.Array
) -> pa.StructArray:
    shard_index = _ShardIndex(texts)
    offsets = shard_index.words.offsets
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int64)
    pairs = pa.schema({"row": pa.int64(), "item_id": pa.string()}).empty_table()
    for items in _iter_item_batches(read_items):
        (starts, ends), batch_pairs = shard_index.occurrences(items, window)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, ends, -1)
        pairs = pa.concat_tables([pairs, batch_pairs.cast(pairs.schema)])
    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    pairs = _distinct(pairs).sort_by([("row", "ascending"), ("item_id", "ascending")])
    item_ids = pairs["item_id"].combine_chunks()
    return build_struct_array(
        n_words=np.diff(offsets),
        n_hit=segment_sums(is_hit, offsets),
        item_ids=build_list_array(pairs["row"].to_numpy(), len(texts), item_ids),
        spans=shard_index.spans(is_hit),
    )
