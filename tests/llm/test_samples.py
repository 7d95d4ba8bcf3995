import pytest

from reelgrade.llm import samples


@pytest.fixture(scope="module")
def draws(spark):
    hashed_df = spark.range(0, 5000, numPartitions=20).selectExpr(
        "xxhash64(id DIV 2) AS draw", "id"
    )
    boundary_df = spark.range(1).selectExpr(
        f"stack(2, {-(2**63)}L, -1L, {2**63 - 1}L, -2L)"
    )
    return hashed_df.union(boundary_df)


@pytest.mark.parametrize("n", [0, 1, 200, 6000])
def test_bottom_k_returns_lowest_hashes_with_ties_and_boundary_values(draws, n):
    assert (
        samples.bottom_k_by_hash(draws, n, "draw", "id").collect()
        == sorted(draws.collect())[:n]
    )


def test_cutoff_prefilters_rows_to_near_sample_size(draws):
    candidates_df = draws.where(
        samples._hash_level("draw") <= samples._find_cutoff_level(draws, 200, "draw")
    )
    assert 200 <= candidates_df.count() < 300


def test_empty_input_returns_empty_sample(draws):
    assert samples.bottom_k_by_hash(draws.limit(0), 5, "draw", "id").collect() == []
