"""TF-IDF vectors over a vocabulary selected to discriminate between two classes of text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import find_sorted, offsets_to_segment_ids, segment_sums
from reelgrade.llm.batches import map_text_batches
from reelgrade.llm.block_max import SparseRows
from reelgrade.llm.words import ALPHANUMERIC, lower_case_words

_FILTER_BITS = 20


@dataclass(frozen=True)
class TfIdf:
    """A vocabulary of sorted word hashes, with the inverse document frequency of each."""

    vocabulary: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, vocabulary: np.ndarray) -> "TfIdf":
        """Fit IDF weights from the vocabulary's document frequencies in the ``text`` column."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The last element holds the total document count.
            counts = np.zeros(len(vocabulary) + 1, np.int64)
            for batch in batches:
                np.add.at(counts, _term_counts(batch["text"], vocabulary).terms, 1)
                counts[-1] += len(batch)
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        counts = np.zeros(len(vocabulary) + 1)
        partial_counts = map_text_batches(texts, "term long, n long", count_doc_freqs)
        for term, n in partial_counts.groupBy("term").sum("n").collect():
            counts[term] = n
        return cls(vocabulary, np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized vectors with sublinear TF; empty for texts with no known term."""
        offsets, terms, counts = _term_counts(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        norms = np.sqrt(segment_sums(weights**2, offsets))
        return SparseRows(offsets, terms, weights / np.repeat(norms, np.diff(offsets)))


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    words = lower_case_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    # Most words are out of vocabulary; a hash prefix filter rejects them faster than a search.
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[vocabulary >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefix_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    terms = find_sorted(vocabulary, hashes[candidates])
    rows = np.searchsorted(words.offsets, candidates[terms >= 0], side="right") - 1
    row_term_keys, counts = np.unique(
        rows << 32 | terms[terms >= 0], return_counts=True
    )
    offsets = np.searchsorted(row_term_keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(offsets, row_term_keys & (2**32 - 1), counts)


def select_discriminative_words(
    examples: DataFrame, max_words: int, min_g_statistic: float, min_lift: float
) -> np.ndarray:
    """Return the sorted hashes of the words in ``text`` most associated with ``label`` 1.

    Words are ranked by the G statistic of their presence against the label. With enough examples,
    even a weak association is significant for a common word, so a word must also be more than
    ``min_lift`` times as frequent in positives as in negatives. Deduplicate the texts first, or
    every word of a heavily duplicated text will appear discriminative.
    """
    counts = _presence_counts(examples).groupBy("word").sum("positive", "negative")
    counts = counts.toDF("word", "positive", "negative")
    class_counts = dict(examples.groupBy("label").count().collect())
    n_positive = class_counts.get(1, 0)
    n_negative = class_counts.get(0, 0)
    positive = F.col("positive")
    negative = F.col("negative")
    g_statistic = 2 * (
        _log_likelihood(positive, negative)
        + _log_likelihood(n_positive - positive, n_negative - negative)
        - _log_likelihood(F.lit(n_positive), F.lit(n_negative))
    )
    selected = counts.where(positive * n_negative > min_lift * negative * n_positive)
    selected = selected.where(g_statistic >= min_g_statistic).orderBy(
        g_statistic.desc(), "word"
    )
    words = [row.word for row in selected.limit(max_words).collect()]
    return np.sort(np.array(words, np.int64).view(np.uint64))


def _log_likelihood(a: Column, b: Column) -> Column:
    return sum(F.when(n > 0, n * F.log(n / (a + b))).otherwise(0.0) for n in (a, b))


def _presence_counts(examples: DataFrame) -> DataFrame:
    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = lower_case_words(batch["text"], ALPHANUMERIC)
            hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
            pairs, _ = np.unique(
                word_ids << 32 | offsets_to_segment_ids(words.offsets),
                return_counts=True,
            )
            labels = batch["label"].to_numpy()[pairs & (2**32 - 1)]
            counts = np.bincount(2 * (pairs >> 32) + labels, minlength=2 * len(hashes))
            yield pa.record_batch(
                {
                    "word": hashes.view(np.int64),
                    "positive": counts[1::2],
                    "negative": counts[::2],
                }
            )

    schema = "word long, positive long, negative long"
    return map_text_batches(examples.select("text", "label"), schema, count_by_label)
