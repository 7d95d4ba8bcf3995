from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from reelgrade.llm import blocks, frames, shared_files
from reelgrade.llm.arrays import mix64
from reelgrade.llm.batches import slices_by_weight
from reelgrade.llm.checkpoints import materialize_and_clean_shuffles
from reelgrade.llm.hash_arrays import HashTable
from reelgrade.llm.words import NON_SPACE, lower_case_words
from tests.llm.corpus import documents, lower_words
from tests.support import executed_plan

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.text("aAbé \n\x00😀", max_size=40), min_size=2))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = lower_case_words(pa.array(texts)[1:], NON_SPACE)
    expected = [lower_words(text) for text in texts[1:]]
    flat_words = [word.encode() for text in expected for word in text]
    assert words.strings().to_pylist() == flat_words
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len({*flat_words})
        == len({*words.hashes()})
        == len({*zip(flat_words, words.hashes())})
    )


@given(st.lists(st.integers(0, 300)), st.integers(1, 200))
def test_slices_cover_input_and_exceed_limit_by_at_most_one_item(weights, limit):
    parts = [weights[part] for part in slices_by_weight(np.array(weights, int), limit)]
    assert sum(parts, []) == weights
    assert all(part and sum(part[:-1]) <= limit for part in parts)


@given(st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS, st.just(0)), min_size=1))
def test_pack_and_unpack_blocks_round_trip(records):
    shards, *columns = np.array(sorted(records, key=lambda record: record[0])).T
    assert np.array_equal(
        blocks.unpack_blocks(blocks.pack_blocks(shards, columns)), columns
    )


@pytest.mark.parametrize("key_bytes", [4, 8])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, size, key_bytes
):
    table = HashTable(f"file:{tmp_path}", bits=2, width=2, key_bytes=key_bytes)
    hashes = np.sort(mix64(np.arange(size)))
    counts = np.stack([np.arange(size) % 300 + 1, np.full(size, 2**40)])
    for shard in range(4):
        shard_mask = blocks.hashes_to_shards(hashes, 2) == shard
        table.write_shard(shard, hashes[shard_mask], counts[:, shard_mask])
    assert np.array_equal(table.get(hashes[::-1].copy()), counts.T[::-1])
    assert not table.get(mix64(np.arange(size, size + 5000))).any()


def test_remote_file_is_fetched_once_and_memory_mapped(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(shared_files, "_arrow", lambda uri: (remote_fs, "folder/file"))
    uri = f"store://{tmp_path}"
    shared_files.write_file_atomically(uri, b"first")
    assert shared_files.mmap_file(uri).to_pybytes() == b"first"
    shared_files.write_file_atomically(uri, b"second")
    assert shared_files.mmap_file(uri).to_pybytes() == b"first"


def test_lookup_join_distributes_skewed_key_when_too_large_to_broadcast(
    spark, many_partitions, monkeypatch
):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id % 10 > 0, NULL, id) AS key", "0 AS value"
    )
    lookup_df = (
        skewed_df.select("key")
        .distinct()
        .selectExpr("key", "coalesce(key, -1) AS value")
    )
    broadcast_df = frames.lookup_join(skewed_df, lookup_df, "key", F.col("id"))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    shuffled_df = frames.lookup_join(skewed_df, lookup_df, "key", F.col("id"))
    assert "Broadcast" in executed_plan(
        broadcast_df
    ) and "Broadcast" not in executed_plan(shuffled_df)
    expected = [(i, None, -1) if i % 10 else (i, i, i) for i in range(4000)]
    assert sorted(shuffled_df.collect()) == sorted(broadcast_df.collect()) == expected
    assert (
        max(n for _, n in shuffled_df.groupBy(F.spark_partition_id()).count().collect())
        < 1500
    )


@pytest.mark.parametrize(
    "cell", ["word", "struct(id, word)", "array(word, NULL)", "map(1, word)"]
)
def test_broadcast_size_includes_nested_values(spark, monkeypatch, cell):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS word")
    df = df.selectExpr(f"IF(id > 0, {cell}, NULL) AS cell")
    for limit, fits in ((9_000, False), (11_000, True)):
        monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
        assert frames.fits_broadcast(df) == fits


def test_deduplicates_rows_by_non_null_doc_id(spark):
    docs_df = documents(
        spark, ["a", "b", None, "c", "c", "d", "d"], ids=[1, 1, 1, 2, 2, None, None]
    )
    deduplicated_df = frames.deduplicate_by_doc_id(docs_df.select("text", "doc_id"))
    assert sorted(deduplicated_df.collect(), key=str) == [
        ("b", 1),
        ("c", 2),
        ("d", None),
        ("d", None),
    ]


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    counts_df = spark.range(1000).repartition(4).groupBy(F.col("id") % 2).count()
    files_before = list_shuffle_files()
    checkpointed_df = materialize_and_clean_shuffles(counts_df)
    assert list_shuffle_files() <= files_before
    assert (
        sorted(checkpointed_df.collect())
        == sorted(counts_df.collect())
        == [(0, 500), (1, 500)]
    )
    assert list_shuffle_files() - files_before
