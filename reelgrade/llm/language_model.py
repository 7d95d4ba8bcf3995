"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training corpus, without pruning, and writes the counts to sorted
hash arrays in shared storage. Workers memory-map these arrays, so each executor holds one copy of
the pages it needs and scoring requires no shuffle. Only a few totals are collected to the driver.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null
or empty text yields only that token. Long texts are not truncated and rows are not deduplicated.
All out-of-vocabulary words map to one unknown token; a model trained on an empty corpus contains
only that token.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm import ngram_counts
from reelgrade.llm.arrays import combine_hashes, segment_sums, build_struct_array
from reelgrade.llm.batches import with_computed_columns
from reelgrade.llm.blocks import shard_bits
from reelgrade.llm.columns import to_valid_utf8
from reelgrade.llm.hash_arrays import HashTable
from reelgrade.llm.shared_files import create_file, qualify_path
from reelgrade.sources.storage import any_path_matches, make_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Vocabulary size estimate: at most about one distinct word per this many bytes, unless text is noise.
_BYTES_PER_DISTINCT_WORD = 32
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and metadata of a trained n-gram model."""

    folder: str
    n_tokens: int
    n_distinct: int
    vocabulary_bits: int
    ngram_bits: int
    # Per order, from unigrams up: the total count, then the number of n-grams with count 1, 2, 3, 4, 5+.
    tallies: list[list[int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        text: str = "text",
        ngrams_per_shard: int = 1_000_000,
    ) -> "LanguageModel":
        """Train a model and write it to a new folder, by default under shared scratch storage.

        Each worker needs about ``250 * ngrams_per_shard`` bytes of memory.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        folder = qualify_path(
            spark, folder or make_scratch_path(spark, "language-model")
        )
        if any_path_matches(spark, folder):
            raise FileExistsError(folder)
        texts = docs.select(F.col(text).cast("string").alias("text"))
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        vocabulary_bits = shard_bits(
            n_bytes // _BYTES_PER_DISTINCT_WORD, ngrams_per_shard
        )
        vocabulary = _vocabulary(folder, vocabulary_bits)
        n_tokens, n_distinct = ngram_counts.count_words(texts, vocabulary)
        ngram_bits = shard_bits(n_tokens, ngrams_per_shard)
        tables = _ngram_tables(folder, order, ngram_bits)
        ngram_counts.count_ngrams(texts, vocabulary, tables)
        count_stats = ngram_counts.counts_of_counts(spark, tables)
        model = cls(
            folder, n_tokens, n_distinct, vocabulary_bits, ngram_bits, count_stats
        )
        create_file(spark, f"{folder}/model.json", json.dumps(asdict(model)).encode())
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a fully trained model from ``folder``, even if it has moved since training."""
        metadata = json.loads(spark.read.text(f"{folder}/model.json").first()[0])
        return cls(**metadata | {"folder": qualify_path(spark, folder)})

    def score(
        self, docs: DataFrame, text: str = "text", pseudo_count: float = 0.1
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, the log10 probability ``score`` and ``perplexity``.

        Also add ``unigram_score`` as a baseline: the log10 probability under a unigram model with
        additive smoothing by ``pseudo_count``.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            hashes, offsets = ngram_counts.token_hashes(texts)
            ids, counts = _vocabulary(self.folder, self.vocabulary_bits).get(hashes).T
            smoothed_total = self.n_tokens + pseudo_count * (self.n_distinct + 1)
            scores = segment_sums(np.log10(self._probabilities(ids, offsets)), offsets)
            return build_struct_array(
                n_tokens=np.diff(offsets),
                n_known=segment_sums(counts > 0, offsets),
                unigram_score=segment_sums(
                    np.log10((counts + pseudo_count) / smoothed_total), offsets
                ),
                score=scores,
                perplexity=10 ** (-scores / np.diff(offsets)),
            )

        return with_computed_columns(
            docs, to_valid_utf8(text), _SCORES_SCHEMA, score_batch
        )

    def _probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute token probabilities by interpolating each order, starting from a uniform base."""
        tables = _ngram_tables(self.folder, len(self.tallies), self.ngram_bits)
        ids, positions = ngram_counts.padded_ids(ids, offsets, len(tables))
        probabilities = np.full(len(positions), 1 / (self.n_distinct + 1))
        hashes = np.zeros(len(ids), np.uint64)
        total, n1, n2, *n3_plus = self.tallies[0]
        context_stats = np.array([[0, total, n1, n2, sum(n3_plus)]])
        # Tokens with an unseen context back off to the lower-order probability.
        active_idx = np.arange(len(positions) if total else 0)
        for table, count_stats in zip(tables, self.tallies):
            hashes = combine_hashes(np.roll(hashes, 1), ids)
            if table is tables[-1]:
                counts = table.get(hashes[positions[active_idx]])[:, 0]
            else:
                rows = table.get(hashes)
                counts = rows[positions[active_idx], 0]
            discounts = np.array([0.0, *_estimate_discounts(count_stats)])
            backoff_mass = context_stats[:, 2:] @ discounts[1:]
            discounted = counts - discounts[np.minimum(counts, 3)]
            probabilities[active_idx] = (
                discounted + backoff_mass * probabilities[active_idx]
            ) / context_stats[:, 1]
            if table is not tables[-1]:
                active_idx = np.flatnonzero(rows[positions - 1, 1])
                context_stats = rows.take(positions[active_idx] - 1, axis=0)
        return probabilities


def _vocabulary(folder: str, bits: int) -> HashTable:
    return HashTable(f"{folder}/vocabulary", bits, width=2, key_bytes=8)


def _ngram_tables(folder: str, order: int, bits: int) -> list[HashTable]:
    widths = [*[ngram_counts.LOWER_ORDER_WIDTH] * (order - 1), 1]
    return [
        HashTable(f"{folder}/{n}-grams", bits, width)
        for n, width in enumerate(widths, 1)
    ]


def _estimate_discounts(count_stats: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not all(count_stats[1:5]):
        return _FALLBACK_DISCOUNTS
    ratio = count_stats[1] / (count_stats[1] + 2 * count_stats[2])
    discounts = [
        k - (k + 1) * ratio * count_stats[k + 1] / count_stats[k] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
