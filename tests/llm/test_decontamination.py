from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgrade.llm import frames
from reelgrade.llm.decontamination import decontaminate, find_contamination
from reelgrade.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_words,
    random_text,
    sha256,
    with_conflicting_columns,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.lists(st.integers(0, 2), max_size=150)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(texts, items, window):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = lower_words(text, WORD)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for text in texts:
        words, matched_positions, matched_ids = lower_words(text, WORD), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(
    SYMBOLS, st.lists(st.integers(-1, 2), min_size=1, max_size=4), st.integers(1, 20)
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_gap):
    index = FmIndex(np.array([*symbols, 3]), sample_gap)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    texts = EDGE_CASE_TEXTS + [
        random_text(seed, 200, syllables=1) for seed in range(20)
    ]
    items = [(i, random_text(100 + i, 12, syllables=1)) for i in range(8, 30)]
    items += [
        items[0],
        (1, None),
        (2, "?!"),
        (3, "One"),
        (None, "o clock"),
        (4, "a a a a a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_words", "spans", "item_id"
    )
    rows = collect_by_id(
        find_contamination(docs_df, benchmark(spark, items), window=4, shard_bytes=2000)
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for _, row in sorted(rows.items())]
    assert actual == list(brute_force_contamination(texts, items, 4))


def test_overlapping_matches_merge_into_spans_per_document(spark):
    texts = ["é 😀 A b, c d! x (b c d)", "a b c", "x a b", "c d"]
    docs_df = documents(spark, texts, partitions=1).sortWithinPartitions("doc_id")
    rows = collect_by_id(
        find_contamination(docs_df, benchmark(spark, [(1, "a b c d")]), window=3)
    )
    assert [rows[i].spans for i in range(4)] == [[(4, 12), (17, 22)], [(0, 5)], [], []]


def test_span_removal_repeats_until_no_matches_remain(spark):
    texts = ["u v w x a a b b y z", "a b x", "clean", None]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, [(1, "a b")])
    rows = collect_by_id(decontaminate(docs_df, benchmark_df, max_hit_share=0.5))
    cleaned = {doc_id: (row.text, row.n_chars) for doc_id, row in rows.items()}
    assert cleaned == {0: ("u v w x \n y z", 13), 2: ("clean", 5), 3: (None, None)}
    assert collect_by_id(decontaminate(docs_df, benchmark_df)).keys() == {2, 3}


def test_handles_empty_documents_or_benchmark(spark, odd_documents, no_documents):
    assert (
        find_contamination(no_documents, benchmark(spark, [(1, "a")])).collect() == []
    )
    assert collect_by_id(
        decontaminate(odd_documents, benchmark(spark, []))
    ) == collect_by_id(odd_documents)
    null_text_df = find_contamination(
        documents(spark, [None]), benchmark(spark, [(1, "a")])
    )
    assert null_text_df.first()[-4:] == (0, 0, [], [])
