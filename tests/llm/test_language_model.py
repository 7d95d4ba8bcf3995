import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from reelgrade.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_words,
    random_text,
    with_conflicting_columns,
)

START, END = " start", " end"


def tokens(text: str | None) -> list[str]:
    return [*lower_words(text), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {n: self.estimate(counts) for n, counts in self.counts.items()}
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[context] * backoff_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(
        [random_text(seed, 300, syllables=2) for seed in range(9)], 3
    )
    words = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in [(START, START), ("ka", "lo"), ("unknown", "ka"), ("ka", "unknown")]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_texts = EDGE_CASE_TEXTS + [random_text(seed, 300) for seed in range(20)]
    texts = train_texts + [
        random_text(seed, 300) + " unheard of" for seed in range(20, 25)
    ]
    model = LanguageModel.train(
        documents(spark, train_texts), order, ngrams_per_shard=3000
    )
    rows = collect_by_id(
        model.score(
            with_conflicting_columns(documents(spark, texts), "score", "n_tokens")
        )
    )
    expected = list(map(ReferenceKneserNey(train_texts, order).score, texts))
    assert [rows[i].score for i in range(len(texts))] == pytest.approx(expected)
    assert rows[0].perplexity == pytest.approx(10 ** -rows[0].score)


def test_saved_model_can_be_loaded_but_not_overwritten(spark, odd_documents, tmp_path):
    model_dir = str(tmp_path / "a model")
    train_df = documents(spark, ["one one two"])
    model = LanguageModel.train(train_df, folder=model_dir, ngrams_per_shard=1)
    assert LanguageModel.load(spark, model_dir) == model
    expected = ReferenceKneserNey(["one one two"], 3).score("one")
    assert collect_by_id(model.score(odd_documents))[3].score == pytest.approx(expected)
    with pytest.raises(FileExistsError):
        LanguageModel.train(train_df, folder=model_dir)


def test_model_trained_on_empty_corpus_has_no_known_tokens(odd_documents, no_documents):
    model = LanguageModel.train(no_documents)
    assert {
        (row.n_known, row.score) for row in model.score(odd_documents).collect()
    } == {(0, 0)}
    assert model.score(no_documents).collect() == []
