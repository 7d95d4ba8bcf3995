import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelgrade.llm import frames
from reelgrade.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

SOURCES = (
    ["hot"] * 700 + ["mid"] * 200 + [None] * 90 + [f"rare{n}" for n in range(3)] * 4
)


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    base_size, remainder = divmod(len(rows), n_shards)
    expected_slots = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.fixture(scope="module")
def mixed(spark):
    return documents(spark, ["text"] * len(SOURCES), sources=SOURCES)


def test_shards_are_stratified_by_source(mixed, many_partitions):
    rows = assign_shards(mixed, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, n_docs in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - n_docs / 7) <= 2 for shard in range(7))


def test_shard_assignment_depends_only_on_seed(mixed, many_partitions, monkeypatch):
    baseline = collect_by_id(assign_shards(mixed, 7))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert collect_by_id(assign_shards(mixed.repartition(5, "source"), 7)) == baseline
    reseeded = collect_by_id(assign_shards(mixed, 7, seed=1))
    assert (
        sum(reseeded[doc_id].shard == baseline[doc_id].shard for doc_id in baseline)
        < len(baseline) / 4
    )


@pytest.mark.parametrize("n_rows", [0, 3, 25])
def test_duplicate_and_null_ids_get_unique_slots(spark, n_rows):
    docs = documents(
        spark, [None] * n_rows, ids=[(None, 1)[n % 2] for n in range(n_rows)]
    )
    docs = with_conflicting_columns(docs, "shard", "slot", "place", "stratum")
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == n_rows and all(row.place == "extra" for row in rows)
    assert_shards_balanced_and_contiguous(rows, 4)


def test_written_shards_are_in_slot_order(mixed, many_partitions, tmp_path):
    write_shards(mixed, str(tmp_path / "shards"), 3)
    ids = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(SOURCES) // 3))
        ids += [row["doc_id"] for row in rows]
    assert sorted(ids) == list(range(len(SOURCES)))


@pytest.mark.parametrize("ids", [range(90), [None] * 30 + [1] * 30 + list(range(30))])
def test_written_rows_match_shard_assignments(spark, tmp_path, ids):
    docs = documents(spark, [f"text {n % 7}" for n in range(90)], ids=ids)
    write_shards(docs, str(tmp_path / "shards"), 4)
    assigned_df = assign_shards(docs, 4)
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select(assigned_df.columns)
        .collect()
    )
    assert_shards_balanced_and_contiguous(written_rows, 4)
    assert len(written_rows) == 90 and set(written_rows) == set(assigned_df.collect())
