"""Count a corpus's n-grams of every order into hash tables for Kneser-Ney smoothing.

Every stored value is a plain sum keyed by n-gram. Each batch is pre-aggregated before the shuffle
by hash, and nothing is grouped by context, so frequent words and phrases do not become hot keys.

The highest-order table holds raw counts. Each lower-order table is derived from the distinct n-grams
of the order above and has five values per n-gram: its continuation count (distinct preceding words),
the total count of the (n+1)-grams it prefixes, and how many of those have a count of 1, 2 and 3+.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm import blocks
from reelgrade.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from reelgrade.llm.batches import map_text_batches
from reelgrade.llm.hash_arrays import HashTable
from reelgrade.llm.words import NON_SPACE, lower_case_words

LOWER_ORDER_WIDTH = 5
# Id 0 is reserved for unknown words, and id 1 pads the context before a text's first word.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0
_MAX_BUFFERED_WORDS = 1_000_000


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, including end-of-text tokens, and each text's offset."""
    words = lower_case_words(texts, NON_SPACE)
    hashes = np.insert(words.hashes(), words.offsets[1:], _END_HASH)
    return hashes, lengths_to_offsets(np.diff(words.offsets) + 1)


def padded_ids(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start ids; return the padded ids and token positions."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(padded_offsets[:-1] + order - 1, lengths)
    padded = np.full(padded_offsets[-1], _START_ID)
    padded[positions] = ids
    return padded, positions


def count_words(texts: DataFrame, vocabulary: HashTable) -> tuple[int, int]:
    """Write each token's id and count to ``vocabulary``; return the total and distinct token counts.

    Frequent words get small ids, which reduces the size of the n-gram shuffles.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.zeros(0, np.uint64)
        counts = np.zeros((1, 0), np.int64)
        for batch in batches:
            batch_hashes, batch_counts = np.unique(
                token_hashes(batch["text"])[0], return_counts=True
            )
            hashes, counts, _ = _sum_by_hash(
                np.append(hashes, batch_hashes),
                np.append(counts, [batch_counts], axis=1),
            )
            if len(hashes) > _MAX_BUFFERED_WORDS:
                yield blocks.pack_blocks(
                    blocks.hashes_to_shards(hashes, vocabulary.bits), [hashes, *counts]
                )
                hashes, counts = hashes[:0], counts[:, :0]
        yield blocks.pack_blocks(
            blocks.hashes_to_shards(hashes, vocabulary.bits), [hashes, *counts]
        )

    def write_vocabulary_shard(shard: int, records: np.ndarray) -> pa.RecordBatch:
        hashes, (counts,), _ = _sum_by_hash(records[0].view(np.uint64), records[1:])
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD_ID + (ranks << vocabulary.bits) + shard
        vocabulary.write_shard(shard, hashes, np.stack([ids, counts]))
        return pa.record_batch(
            {"n_tokens": [int(counts.sum())], "n_distinct": [len(hashes)]}
        )

    word_blocks = map_text_batches(texts, blocks.BLOCK_SCHEMA, count_partition)
    word_blocks = blocks.pad_with_empty_blocks(
        word_blocks, vocabulary.bits, n_columns=2
    )
    shard_sizes = blocks.reduce_shards(
        word_blocks, "n_tokens long, n_distinct long", write_vocabulary_shard
    )
    totals_rdd = shard_sizes.agg(F.sum("n_tokens"), F.sum("n_distinct")).rdd
    ((n_tokens, n_distinct),) = totals_rdd.collect()
    # The vocabulary is written, so free its shuffle files before the n-gram shuffles add their own.
    totals_rdd.cleanShuffleDependencies(blocking=True)
    return n_tokens, n_distinct


def count_ngrams(
    texts: DataFrame, vocabulary: HashTable, tables: list[HashTable]
) -> None:
    """Populate ``tables``, listed from unigrams up, in a single job with one shuffle per order."""
    order = len(tables)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = token_hashes(batch["text"])
            ids, positions = padded_ids(vocabulary.get(hashes)[:, 0], offsets, order)
            ngrams = np.stack([ids[positions - lag] for lag in reversed(range(order))])
            yield _aggregate_into_blocks(
                ngrams, np.ones((1, len(positions)), np.int64), tables[-1].bits
            )

    ngram_blocks = map_text_batches(texts, blocks.BLOCK_SCHEMA, count_partition)
    for n in range(order, 0, -1):
        ngram_blocks = blocks.pad_with_empty_blocks(
            ngram_blocks, tables[n - 1].bits, n + tables[n - 1].width
        )
        ngram_blocks = blocks.reduce_shards(
            ngram_blocks, blocks.BLOCK_SCHEMA, partial(_write_ngram_shard, tables[:n])
        )
    ngram_blocks.write.format("noop").mode("append").save()


def _write_ngram_shard(
    tables: list[HashTable], shard: int, records: np.ndarray
) -> pa.RecordBatch:
    """Write one shard of the last table and return its partial counts for the next lower order."""
    n = len(tables)
    hashes, sums, unique_idx = _sum_by_hash(_hash_ngrams(records[:n]), records[n:])
    tables[-1].write_shard(shard, hashes, sums)
    if n == 1:
        return blocks.pack_blocks(unique_idx[:0], [unique_idx[:0]])
    # Skip start-padding contexts, which are stored in the table but are not observed n-grams.
    observed_idx = np.flatnonzero(sums[0])
    ngrams = records[:n].take(unique_idx[observed_idx], axis=1)
    counts = sums[0, observed_idx]
    del hashes, sums, unique_idx
    zeros = np.zeros_like(counts)
    bits = tables[-2].bits
    suffix_blocks = _aggregate_into_blocks(ngrams[1:], [zeros + 1, *[zeros] * 4], bits)
    context_stats = [zeros, counts, counts == 1, counts == 2, counts > 2]
    return pa.concat_batches(
        [suffix_blocks, _aggregate_into_blocks(ngrams[:-1], context_stats, bits)]
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for ids in ngrams:
        hashes = combine_hashes(hashes, ids)
    return hashes


def _sum_by_hash(hashes: np.ndarray, columns: blocks.Columns) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, their column sums, and the index of one record per hash."""
    sort_idx = np.argsort(hashes)
    group_offsets = run_offsets(hashes[sort_idx])
    sums = np.zeros((len(columns), len(group_offsets) - 1), np.int64)
    for column_sums, column in zip(sums, columns):
        if column.any():
            column_sums[:] = np.diff(
                lengths_to_offsets(column[sort_idx])[group_offsets]
            )
    unique_idx = sort_idx[group_offsets[:-1]]
    return hashes[unique_idx], sums, unique_idx


def _aggregate_into_blocks(
    ngrams: np.ndarray, columns: blocks.Columns, bits: int
) -> pa.RecordBatch:
    hashes, sums, unique_idx = _sum_by_hash(_hash_ngrams(ngrams), columns)
    shards = blocks.hashes_to_shards(hashes, bits)
    sort_idx = np.argsort(shards << 32 | ngrams[0, unique_idx] & (2**32 - 1))
    records = [*ngrams.take(unique_idx[sort_idx], axis=1), *sums.take(sort_idx, axis=1)]
    return blocks.pack_blocks(shards[sort_idx], records)


def counts_of_counts(spark: SparkSession, tables: list[HashTable]) -> list[list[int]]:
    """Return each table's total count, then its number of n-grams with count 1, 2, 3, 4 and 5+."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_stats = np.zeros((len(tables), 6), np.int64)
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table, table_stats in zip(tables, count_stats):
                if shard_id < 2**table.bits:
                    shard = table.shard(shard_id)
                    counts = shard.rows[:, 0].astype(np.int64)[shard.codes]
                    table_stats += [
                        counts.sum(),
                        *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                    ]
        yield pa.record_batch(
            {"cell": np.arange(count_stats.size), "n": count_stats.ravel()}
        )

    shard_ids = spark.range(2 ** max(table.bits for table in tables))
    cell_totals = (
        shard_ids.mapInArrow(compute_partition_stats, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    return np.reshape([n for _, n in sorted(cell_totals)], (len(tables), 6)).tolist()
