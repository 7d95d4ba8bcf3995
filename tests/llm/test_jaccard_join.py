import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgrade.llm import frames, jaccard_candidates, jaccard_join
from reelgrade.llm.arrays import mix64
from reelgrade.llm.components import connected_components
from reelgrade.llm.jaccard_join import JaccardJoin
from reelgrade.llm.part_enum import PartEnum, ShingleSets
from reelgrade.sources.storage import get_input_size_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_words,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = lower_words(text)
    n_shingles = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[start : start + width]) for start in range(n_shingles))


def brute_force_similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return sorted(link for link in overlaps if link[2] >= threshold * link[3])


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_near_duplicates(seed: int, n_words: int, n_variants: int) -> list[str]:
    """Generate texts by making small edits to earlier ones. Many pairs fall near a similarity threshold."""
    rng = random.Random(seed)
    variants = [random_text(seed, n_words).split()]
    for _ in range(n_variants):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 1 + n_words // 60)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng.random(), rng.randint(0, 2)
            ).split()
        variants.append(words)
    return [" ".join(words) for words in variants]


@settings(deadline=None)
@given(
    n_common=st.integers(1, 600),
    split=st.floats(0, 1),
    threshold=st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]),
    shape=st.sampled_from([(1, 0), (3, 1), (5, 2)]),
    spare=st.sampled_from([0, 0.25]),
)
def test_shared_signature_cost_exceeds_slack_for_similar_sets(
    n_common, split, threshold, shape, spare
):
    n_differing = int(n_common / threshold) - n_common
    hashes = mix64(np.arange(n_common + n_differing) + 1000 * n_common)
    offset = int(split * n_differing)
    sets = hashes[: offset + n_common], hashes[offset:]
    scheme = PartEnum(threshold, *shape, spare)
    signatures = scheme.signatures(
        ShingleSets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    )
    is_shared = np.isin(
        signatures.hashes,
        np.intersect1d(*(signatures.hashes[signatures.sets == i] for i in (0, 1))),
    )

    def exceeds_slack(i: int, upper: int) -> bool:
        part_counts = np.bincount(
            signatures.parts[
                is_shared & (signatures.sets == i) & (signatures.upper == upper)
            ]
        )
        cost = sum(sum(scheme.costs_of_ignoring[:count]) for count in part_counts)
        return cost > scheme.slack(np.array([len(sets[i])]), np.array([upper]))[0]

    assert n_differing == 0 or all(
        exceeds_slack(i, 0) or exceeds_slack(i, 1) for i in (0, 1)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "is_large"),
    [(4, "0.85", False), (5, "0.8", True), (1, "0.5", True)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, is_large
):
    if is_large:
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
        monkeypatch.setattr(jaccard_candidates, "SIGNATURES_PER_SHARD", 20_000)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    texts = EDGE_CASE_TEXTS + make_near_duplicates(0, 90, 150)
    texts += [
        text
        for n in (3, 9, 20, 45, 200, 700)
        for text in make_near_duplicates(n, n, 20)
    ]
    texts += [f"{random_text(7, 100)} {random_text(n, n // 2)}" for n in range(40)]
    random.Random(0).shuffle(texts)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_shingles", "anchor", "class_id"
    )
    join = JaccardJoin(docs_df, width, float(threshold))

    sets = {i: shingles(text, width) for i, text in enumerate(texts)}
    links = brute_force_similar_pairs(sets, Fraction(threshold))
    roots = reference_connected_components(sets, links)
    classes = reference_connected_components(
        sets, [link for link in links if link[2] == link[3]]
    )
    assert collect_by_id(join.components()) == {
        i: (i, len(sets[i]), roots[i], classes[i]) for i in sets
    }
    inter_class_links = [
        link for link in links if all(classes[i] == i for i in link[:2])
    ]
    assert sorted(join.links().collect()) == inter_class_links


def test_shared_boilerplate_generates_few_candidates(spark):
    docs_df = documents(
        spark,
        [f"{random_text(0, 100)} {random_text(seed, 200)}" for seed in range(1, 300)],
    )
    scheme = PartEnum(Fraction(4, 5))
    assert (
        jaccard_candidates.find_candidate_neighbourhoods(
            docs_df, 5, scheme, 90_000
        ).count()
        < 10
    )


def test_keeps_one_document_per_duplicate_group(spark):
    text = random_text(0, 200)
    texts = [text, text, text + " more", text, None, None, "alone"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[7, 7, -5, None, 1, 2, 2**62])
    )
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -5,
        1,
        2,
        2**62,
        None,
    ]


def test_empty_input_returns_no_rows(no_documents):
    join = JaccardJoin(no_documents)
    assert join.components().collect() == join.links().collect() == []


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    random_nodes = rng.sample(range(1000, 2000), 100)
    edges = [(i, i + 1) for i in range(100)] + list(zip(random_nodes, random_nodes[1:]))
    edges += [(900, i) for i in range(500, 700)] + [(3000, 3000), (5, 6)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    # A size estimate propagated across iterations would have thousands of digits by now.
    assert get_input_size_bytes(components_df).bit_length() < 30
