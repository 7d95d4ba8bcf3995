import hashlib
import json
import os
import random
import string
import struct
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgrade.llm import bpe, bpe_merges, bpe_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    sha256,
    with_conflicting_columns,
)

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
CHARACTERS = "aaeSt'1.<| \n\té\u0301Σİß\u00a0\u3000\x1c日😀"
FRAGMENTS = [*CHARACTERS, "  ", "'re", "<|endoftext|>", "ing"]


def tokenizer_path(file_name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file_name)


@cache
def both(file_name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    return bpe.load_tokenizer(file_name), Tokenizer.from_file(
        str(tokenizer_path(file_name))
    )


def reference_round_trip(file_name: str, text: str | None) -> tuple[list[int], str]:
    reference = both(file_name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("file_name", FILES)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encode_and_decode_match_tokenizers_library(file_name, texts):
    tokenizer = both(file_name)[0]
    ids = tokenizer.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(file_name, text) for text in texts]


def apply_merges_sequentially(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


@settings(deadline=None, max_examples=300)
@given(seed=st.integers(0), n_letters=st.integers(1, 4), n_draws=st.integers(1, 12))
def test_merge_table_matches_sequential_merges_on_long_words(seed, n_letters, n_draws):
    rng, pair_to_token = random.Random(seed), {}
    for _ in range(n_draws):
        n_tokens = n_letters + len(pair_to_token)
        pair_to_token.setdefault(
            (rng.randrange(n_tokens), rng.randrange(n_tokens)), n_tokens
        )
    merges = [(*pair, token) for pair, token in pair_to_token.items()]

    def generate_word(n_runs: int) -> list[int]:
        lengths = rng.choices([1, 2, 3, 20, 21], [9, 3, 2, 1, 1], k=n_runs)
        return np.repeat(rng.choices(range(n_letters), k=n_runs), lengths).tolist()

    words = [generate_word(n_runs) for n_runs in (30, 1, 3, 30)]
    table = bpe_merges.MergeTable(np.array(merges))
    tokens, offsets = table.apply(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]


def test_merge_reach_is_unbounded_when_token_is_used_before_definition():
    assert bpe_merges._reach(np.array([(0, 1, 2), (2, 0, 3)])) == 3
    assert bpe_merges._reach(np.array([(2, 0, 3), (0, 1, 2)])) > 2**32


@pytest.mark.parametrize("file_name", FILES)
@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "acgt", "aaaaaaaab", "=======-.", "日本語"]
)
def test_long_word_encoding_matches_tokenizers_library(file_name, letters):
    text = "".join(random.Random(0).choices(letters, k=20_000))
    assert both(file_name)[0].encode(pa.array([text])).to_pylist() == [
        reference_round_trip(file_name, text)[0]
    ]


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe_tokenizer, "_REMEMBERED_CHUNKS", 50)
    tokenizer = bpe.load_tokenizer(FILES[0])
    for text in (f"{random_text(seed, 200)} <|endoftext|>" for seed in range(3)):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(FILES[0], text)[0]
        ]


@pytest.mark.parametrize("file_name", FILES)
def test_encodes_edge_case_documents_without_truncation(odd_documents, file_name):
    tokenizer = bpe.load_tokenizer(file_name)
    docs_df = with_conflicting_columns(odd_documents, "token_ids", "decoded")
    rows = collect_by_id(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    actual = [(rows[i].token_ids, rows[i].decoded) for i in range(len(EDGE_CASE_TEXTS))]
    assert actual == [reference_round_trip(file_name, text) for text in EDGE_CASE_TEXTS]


def test_decode_skips_invalid_token_ids(spark):
    tokenizer, reference = both(FILES[1])
    data = [(0, None), (1, [31373, None, -1, 10**6, 2**40, 995]), (2, [164, 32])]
    rows = collect_by_id(
        bpe.decode(spark.createDataFrame(data, ["doc_id", "token_ids"]), tokenizer)
    )
    assert [rows[i].decoded for i in range(3)] == [
        "",
        "hello world",
        reference.decode([164, 32]),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert bpe.encode_and_decode(no_documents, both(FILES[0])[0]).collect() == []


def test_rejects_unsupported_normalizer():
    config = json.loads(tokenizer_path(FILES[1]).read_text()) | {
        "normalizer": {"type": "Strip"}
    }
    with pytest.raises(bpe_tokenizer.UnsupportedTokenizerError):
        bpe.BpeTokenizer("stripping", json.dumps(config).encode())
