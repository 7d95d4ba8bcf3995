"""Tests for the toxicity model, using synthetic texts with invented words as insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelgrade.llm.block_max import BlockMaxIndex, SparseRows
from reelgrade.llm.toxicity import FitSettings, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["zorg", "blarg", "frak", "smeg", "drokk"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = matrix.nonzero()
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return 400 synthetic texts, of which every fourth is toxic."""
    insults = (
        random.Random(n).choices(INSULTS, k=3 * (n % 4 == 0)) for n in range(400)
    )
    return [" ".join([random_text(n, 100), *words]) for n, words in enumerate(insults)]


def labels(spark, n_docs: int = 300):
    rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(n_docs)]
    edge_case_rows = [(None, 1), (1, None), (2, 7), (10**9, 1), *rows[:5]]
    return spark.createDataFrame(rows + edge_case_rows, "doc_id long, label int")


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_nearest_neighbors_match_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (380, 30)) * (rng.random((380, 30)) < 0.1)
    examples, queries = vectors[:300], vectors[300:]
    index = BlockMaxIndex(to_sparse_rows(examples / 4), 30, block_size)
    assert all(map(np.array_equal, index.examples(), to_sparse_rows(examples / 4)))
    neighbors, scores = index.nearest(to_sparse_rows(queries / 4), k=7)
    dot_products = queries @ examples.T / 16
    expected_top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert np.array_equal(
        scores, np.take_along_axis(dot_products, expected_top_k, axis=1)
    )
    assert np.array_equal(neighbors, np.where(scores > 0, expected_top_k, -1))


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(0.1, 1, 6400)[:, None]), 1)
    score_blocks, scored = index._score_blocks, []
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored.extend(args[0]) or score_blocks(*args),
    )
    assert index.nearest(to_sparse_rows(np.ones((1, 1))), k=2)[0].tolist() == [
        [6399, 6398]
    ]
    assert len(scored) < 10


def test_classifies_unlabeled_documents_with_nearest_neighbor_evidence(spark, texts):
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "score", "label", "evidence"
    )
    model = ToxicityModel.fit(docs.union(docs.limit(9)), labels(spark))
    rows = collect_by_id(model.score(docs))
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert {doc_id for doc_id, row in rows.items() if row.score >= 0.5} == set(
        range(0, 400, 4)
    )
    assert rows[400].evidence == [] and rows[400].score == rows[401].score

    vectors = model.tf_idf.vectors(pa.array(texts))
    dense = np.zeros((400, len(model.tf_idf.vocabulary)))
    dense[np.repeat(np.arange(400), np.diff(vectors.offsets)), vectors.terms] = (
        vectors.weights
    )
    similarities = dense[:300] @ dense[304]
    evidence = rows[304].evidence
    assert [e.similarity for e in evidence] == pytest.approx(
        sorted(similarities)[::-1][:15]
    )
    assert [e.similarity for e in evidence] == pytest.approx(
        [similarities[e.doc_id] for e in evidence]
    )


def test_vocabulary_excludes_common_weakly_predictive_word(spark, texts):
    biased_texts = [
        f"{text} you" if n % 4 < 2 else text for n, text in enumerate(texts)
    ]
    model = ToxicityModel.fit(documents(spark, biased_texts), labels(spark))
    assert len(model.tf_idf.vectors(pa.array(["you"])).terms) == 0


@pytest.mark.parametrize("n_labels", [0, 400])
def test_save_and_load_preserve_scores_and_evidence(spark, texts, tmp_path, n_labels):
    docs = documents(spark, [*texts, None, ""], partitions=1)
    model = ToxicityModel.fit(docs, labels(spark).limit(n_labels))
    model.save(spark, f"{tmp_path}/model.npz")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.npz")
    assert collect_by_id(loaded.score(docs)) == collect_by_id(model.score(docs))


def test_fit_respects_size_limits(spark, texts):
    docs = documents(spark, texts)
    model = ToxicityModel.fit(
        docs, labels(spark), FitSettings(max_words=3, max_postings=20)
    )
    assert len(model.tf_idf.vocabulary) == 3 and 0 < len(model.ids) <= 20
    assert (
        len(ToxicityModel.fit(docs, labels(spark), FitSettings(max_examples=60)).ids)
        <= 60
    )


def test_fit_without_labels_predicts_constant_low_score(
    spark, odd_documents, no_documents
):
    for docs in (odd_documents, no_documents):
        model = ToxicityModel.fit(docs, labels(spark).limit(0))
        (score,) = {row.score for row in model.score(odd_documents).collect()}
        assert score < 0.5 and model.score(no_documents).collect() == []
