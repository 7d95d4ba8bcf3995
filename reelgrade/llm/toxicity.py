"""Toxicity scoring by k-nearest neighbours, with the labelled neighbours returned as evidence.

Texts are compared by exact cosine similarity of their TF-IDF vectors over words associated with
toxicity; with the full vocabulary, similarity would reflect topic instead. Neighbour votes are
weighted by similarity and converted to a probability by Platt scaling fitted on held-out examples.

A score depends only on the text, which is never truncated. A text with no vocabulary terms, such as
a null or empty one, has no neighbours and gets the calibrated probability for such examples. Unless
the training examples include both labels, all texts get the same score.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    build_struct_array,
)
from reelgrade.llm.batches import with_computed_columns
from reelgrade.llm.block_max import BlockMaxIndex, SparseRows
from reelgrade.llm.columns import to_valid_utf8
from reelgrade.llm.frames import broadcast_if_small, deduplicate_by_doc_id
from reelgrade.llm.model_files import load_arrays, save_arrays
from reelgrade.llm.samples import bottom_k_by_hash
from reelgrade.llm.tf_idf import TfIdf, select_discriminative_words
from reelgrade.sources.storage import materialize

_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
)
# Neighbour weight is similarity / (cosine distance + this floor), which bounds a duplicate's vote.
_DISTANCE_FLOOR = 0.5
# Weight of a non-toxic pseudo-neighbour, which limits the influence of distant neighbours.
_ABSTENTION_WEIGHT = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class FitSettings:
    """Training settings that cap the data collected and broadcast, regardless of corpus size.

    The sample consists of the labelled rows with the lowest seeded text hashes, up to
    ``max_examples`` rows and ``max_postings`` non-zero vector entries in total.
    """

    n_neighbours: int = 15
    max_examples: int = 100_000
    max_postings: int = 4_000_000
    max_words: int = 4096
    # Critical value of the G statistic at p = 0.001.
    min_evidence: float = 10.83
    # Minimum ratio of a word's frequency in toxic texts to its frequency in non-toxic texts.
    min_lift: float = 5.0
    # One in this many examples is held out of vocabulary selection to calibrate the votes.
    calibration_folds: int = 5
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples, their ids and labels, and a calibration curve."""

    tf_idf: TfIdf
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
    ):
        """Fit the model from rows of ``doc_id`` and ``label`` (1 for toxic, 0 otherwise).

        Labels that are null, not 0 or 1, or have no matching document are skipped. If an id has
        several labels, the maximum is used. Document frequencies are computed over all documents.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
        )
        deduped = deduplicate_by_doc_id(texts)
        sample = _sample_examples(deduped, labels, settings)
        examples = deduped.join(broadcast_if_small(sample), "doc_id")
        train_examples = examples.where(~F.col("calibrates"))
        vocabulary = select_discriminative_words(
            train_examples, settings.max_words, settings.min_evidence, settings.min_lift
        )
        tf_idf = TfIdf.fit(texts.select("text"), vocabulary)
        table, vectors = _collect_vectors(examples, tf_idf, settings.max_postings)
        ids, targets, is_holdout = (
            table[c].to_numpy() for c in ("doc_id", "label", "calibrates")
        )

        order = _order_by_length_and_top_term(vectors)
        index = BlockMaxIndex(vectors.take(order), len(vocabulary))
        model = cls(tf_idf, index, ids[order], targets[order], settings.n_neighbours)
        holdout = np.flatnonzero(is_holdout)
        votes = model._votes_of_others(vectors.take(holdout), ids[holdout])
        return replace(model, curve=_fit_platt_scaling(votes, targets[holdout]))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new file so it can score without the training corpus or labels."""
        save_arrays(
            spark,
            location,
            vocabulary=self.tf_idf.vocabulary,
            idf=self.tf_idf.idf,
            ids=self.ids,
            labels=self.labels,
            n_neighbours=self.n_neighbours,
            curve=self.curve,
            **self.index.examples()._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Load a model written by ``save`` and rebuild its index."""
        arrays = load_arrays(spark, location)
        examples = SparseRows(*(arrays[name] for name in SparseRows._fields))
        return cls(
            TfIdf(arrays["vocabulary"], arrays["idf"]),
            BlockMaxIndex(examples, len(arrays["vocabulary"])),
            arrays["ids"],
            arrays["labels"],
            int(arrays["n_neighbours"]),
            tuple(arrays["curve"].tolist()),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (toxicity probability) and ``evidence`` (ranked nearest neighbours)."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            to_valid_utf8(text),
            _SCORES_SCHEMA,
            lambda t: model_bc.value._score(t),
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        neighbours, similarities = self.index.nearest(
            self.tf_idf.vectors(texts), self.n_neighbours
        )
        rows, ranks = np.nonzero(similarities)
        hits = neighbours[rows, ranks]
        evidence = build_struct_array(
            doc_id=self.ids[hits],
            label=self.labels[hits],
            similarity=similarities[rows, ranks],
        )
        intercept, slope = self.curve
        scores = _sigmoid(intercept + slope * self._votes(neighbours, similarities))
        return build_struct_array(
            score=scores, evidence=build_list_array(rows, len(texts), evidence)
        )

    def _votes(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the fraction of the total vote weight that comes from toxic neighbours."""
        weights = similarities / (1 - similarities + _DISTANCE_FLOOR)
        is_toxic = np.append(self.labels, 0)[neighbours]
        return (weights * is_toxic).sum(axis=1) / (
            weights.sum(axis=1) + _ABSTENTION_WEIGHT
        )

    def _votes_of_others(self, vectors: SparseRows, ids: np.ndarray) -> np.ndarray:
        """Return leave-one-out votes for examples that are already in the index."""
        neighbours, similarities = self.index.nearest(vectors, self.n_neighbours + 1)
        is_self_match = (np.append(self.ids, 0)[neighbours] == ids[:, None]) & (
            neighbours >= 0
        )
        is_self_match[:, -1] |= ~is_self_match.any(axis=1)
        return self._votes(neighbours, np.where(is_self_match, 0, similarities))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: FitSettings
) -> DataFrame:
    """Sample distinct examples as ``doc_id``, ``label``, ``draw`` (hash) and ``calibrates``."""
    targets = labels.select(
        F.col("doc_id").cast("long"), F.col("label").try_cast("int")
    )
    targets = (
        targets.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    hashed = texts.select(
        "doc_id", F.xxhash64(F.lit(settings.seed), "text").alias("draw")
    )
    deduped = hashed.join(targets, "doc_id").groupBy("draw", "label")
    deduped = materialize(deduped.agg(F.min("doc_id").alias("doc_id")))
    is_holdout = F.pmod("draw", F.lit(settings.calibration_folds)) == 0
    sample = bottom_k_by_hash(deduped, settings.max_examples, "draw", "label")
    return materialize(sample.withColumn("calibrates", is_holdout))


def _collect_vectors(
    examples: DataFrame, tf_idf: TfIdf, max_postings: int
) -> tuple[pa.Table, SparseRows]:
    """Collect examples and their vectors in hash order, up to ``max_postings`` total entries."""

    def vectorize_batch(texts: pa.Array) -> pa.StructArray:
        offsets, terms, weights = tf_idf.vectors(texts)
        entries = build_struct_array(term=terms, weight=weights)
        return build_struct_array(
            vector=pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
        )

    schema = "vector array<struct<term: long, weight: double>>"
    vectorized = with_computed_columns(examples, F.col("text"), schema, vectorize_batch)
    vectorized = materialize(vectorized.drop("text"))
    sizes = (
        vectorized.select("draw", F.size("vector").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_postings, side="right"
    )
    if cutoff < len(sizes):
        vectorized = vectorized.where(F.col("draw") < sizes["draw"][cutoff].as_py())
    table = vectorized.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    vectors = table["vector"].combine_chunks()
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    return table, SparseRows(
        lengths_to_offsets(vectors.value_lengths().to_numpy()), terms, weights
    )


def _order_by_length_and_top_term(vectors: SparseRows) -> np.ndarray:
    """Sort non-empty row indices by length bucket and top term to keep block-max bounds tight."""
    lengths = np.diff(vectors.offsets)
    non_empty = np.flatnonzero(lengths)
    by_weight_desc = np.lexsort(
        (-vectors.weights, offsets_to_segment_ids(vectors.offsets))
    )
    top_terms = vectors.terms[by_weight_desc[vectors.offsets[non_empty]]]
    return non_empty[np.lexsort((top_terms, np.log2(lengths[non_empty]).astype(int)))]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope using Newton's method with a capped step size.

    A weak prior keeps the probabilities close to the raw votes when there are few examples.
    """
    prior_mean = np.array([-3.0, 8.0])
    l2_penalty = 0.05
    features = np.stack([np.ones(len(votes)), votes], axis=1)
    coefs = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (probs - labels) + l2_penalty * (coefs - prior_mean)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])
