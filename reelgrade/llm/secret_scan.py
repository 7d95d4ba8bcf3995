"""Credential detection using regex rules and formats learned from labelled examples.

The regex rules match assigned values, access keys and long hex strings. One automaton is inferred
per credential label, plus one for benign long tokens. Every candidate in the corpus is then scored
by its log-likelihood ratio of being a credential, which also detects keys that appear without an
identifying keyword.

Texts are scanned in full regardless of length; null and empty texts have no matches. Rows are
processed independently, so duplicate rows give duplicate results. Without examples, only the regex
rules apply.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from reelgrade.llm.automata import Automaton, infer_automaton
from reelgrade.llm.batches import map_text_batches, with_computed_columns
from reelgrade.llm.columns import to_valid_utf8, temp_column_name
from reelgrade.llm.model_files import load_arrays, save_arrays
from reelgrade.llm.samples import bottom_k_by_hash
from reelgrade.llm.spans import apply_rewrites, replace_spans_batch
from reelgrade.llm.words import TextBytes, Words, byte_class
from reelgrade.sources.storage import materialize


class _Rule(NamedTuple):
    """Capture group 1 of ``pattern`` is a secret if it has at least ``min_length`` characters."""

    pattern: bytes
    min_length: int


_RULES = {
    "assign": _Rule(
        rb"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        rb"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": _Rule(rb"(AKIA[A-Z0-9]+)", 18),
    "hex": _Rule(rb"([0-9a-f]{16,})", 16),
}
LEARNED = "learned"
KINDS = (*_RULES, LEARNED)
BENIGN_LABEL = "ordinary"

_CANDIDATE_BYTES = byte_class(rb"[A-Za-z0-9+/_-]")
_MIN_CANDIDATE_LENGTH = 12
_MAX_EXAMPLE_LENGTH = 512
_MAX_LABELS = 64
_SPAN_TYPE = """struct<kind: string, start: long, end: long, format: string, bits: double,
    match_start: long>"""


@dataclass(frozen=True)
class Formats:
    """One automaton per credential label, plus background automata for non-credentials."""

    credentials: dict[str, Automaton]
    alternatives: tuple[Automaton, ...]

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the formats to a new file so that later deliveries are scanned consistently.

        A format learned from few examples can leak them: treat the file as equally sensitive.
        """
        automata = (*self.credentials.values(), *self.alternatives)
        save_arrays(
            spark,
            location,
            labels=np.array(list(self.credentials), str),
            n_states=[len(automaton.moves) for automaton in automata],
            moves=np.concatenate([automaton.moves for automaton in automata]),
            log_chances=np.concatenate(
                [automaton.log_chances for automaton in automata]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Formats":
        """Load formats written by ``save``."""
        arrays = load_arrays(spark, location)
        labels = arrays["labels"].tolist()
        split_indices = arrays["n_states"].cumsum()[:-1]
        tables = (
            np.split(arrays[name], split_indices) for name in ("moves", "log_chances")
        )
        automata = tuple(map(Automaton, *tables))
        return cls(dict(zip(labels, automata)), automata[len(labels) :])

    def judge(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        """Return each slice's most likely label and its log2 odds against the best alternative."""
        if not self.credentials:
            return pa.nulls(len(starts), pa.string()), np.full(len(starts), -np.inf)
        buf = np.frombuffer(data, np.uint8)
        scores = np.array(
            [a.log_likelihoods(buf, starts, ends) for a in self.credentials.values()]
        )
        background = np.array(
            [a.log_likelihoods(buf, starts, ends) for a in self.alternatives]
        )
        labels = pa.array(list(self.credentials)).take(scores.argmax(axis=0))
        return labels, scores.max(axis=0) - background.max(axis=0)


def label_by_patterns(
    docs: DataFrame, max_per_label: int = 2000, text: str = "text"
) -> DataFrame:
    """Extract weakly labelled ``label``/``value`` examples from a corpus for ``learn_formats``.

    Regex matches are labelled with their kind and all other candidates with ``BENIGN_LABEL``. For
    each label, keep the ``max_per_label`` distinct values with the lowest hashes across the corpus.
    """

    def take_bottom_k(table: pa.Table) -> pa.Table:
        return table.take(
            np.unique(table["hash"].to_numpy(), return_index=True)[1][:max_per_label]
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = {}
        for batch in batches:
            for label, words, _ in _find_labelled_matches(batch["text"]):
                hashes = words.hashes().view(np.int64)
                values = words.strings().cast(pa.binary())
                matches = pa.table({"hash": hashes, "value": values})
                matches = matches.filter(
                    words.ends - words.starts <= _MAX_EXAMPLE_LENGTH
                )
                samples[label] = take_bottom_k(
                    pa.concat_tables([matches, samples.get(label, matches[:0])])
                )
        for label, table in samples.items():
            yield from table.append_column(
                "label", pa.repeat(label, len(table))
            ).to_batches()

    texts = docs.select(F.col(text).alias("text"))
    partials = map_text_batches(
        texts, "hash long, value binary, label string", sample_partition
    )
    return _sample_per_label(partials, max_per_label).select(
        "label", F.col("value").cast("string")
    )


def learn_formats(examples: DataFrame, max_per_label: int = 2000) -> Formats:
    """Infer formats from ``label``/``value`` rows, where ``BENIGN_LABEL`` marks non-credentials.

    At most ``max_per_label`` distinct values per label are used, sampled by hash. Nulls and values
    longer than 512 bytes are skipped.
    """
    hashed = examples.select(
        "label", "value", F.xxhash64("value").alias("hash")
    ).dropna()
    valid_examples = hashed.where(F.octet_length("value") <= _MAX_EXAMPLE_LENGTH)
    values = {}
    for row in sorted(_sample_per_label(valid_examples, max_per_label).collect()):
        values.setdefault(row.label, []).append(row.value.encode())
    benign = infer_automaton(values.pop(BENIGN_LABEL, ()))
    random = infer_automaton(())
    return Formats(
        {label: infer_automaton(v) for label, v in values.items()}, (benign, random)
    )


def _sample_per_label(examples: DataFrame, max_per_label: int) -> DataFrame:
    deduped = materialize(examples.distinct())
    labels = deduped.select("label").distinct().take(_MAX_LABELS + 1)
    if len(labels) > _MAX_LABELS:
        raise ValueError(f"examples may have {_MAX_LABELS} labels at most")
    by_label = (deduped.where(F.col("label") == row.label) for row in labels)
    samples = (bottom_k_by_hash(df, max_per_label, "hash", "value") for df in by_label)
    return reduce(DataFrame.union, samples, deduped.limit(0))


def find_secrets(
    docs: DataFrame, formats: Formats, min_bits: float = 16.0, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of code point spans, sorted by ``start`` and then ``KINDS`` order.

    Each rule's matches are leftmost and non-overlapping. A candidate outside those matches is
    reported as kind ``LEARNED`` if ``bits`` is at least ``min_bits``. ``bits`` is the log2 odds of
    its most likely ``format`` against both a benign token and random characters.

    ``start`` is the offset of the secret itself and ``match_start`` the offset of the full match.
    They differ only for assignments, where the match begins at the keyword.
    """
    formats_bc = docs.sparkSession.sparkContext.broadcast(formats)

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(
            secrets=_scan_for_secrets(texts, formats_bc.value, min_bits)
        )

    return with_computed_columns(
        docs, to_valid_utf8(text), f"secrets array<{_SPAN_TYPE}>", scan_batch
    )


def redact_secrets(
    docs: DataFrame,
    formats: Formats,
    min_bits: float = 16.0,
    placeholder: str = "[REDACTED]",
    text: str = "text",
    length: str | None = "n_chars",
) -> DataFrame:
    """Redact the spans detected by ``find_secrets`` and update the ``length`` column if present.

    Overlapping spans are merged into one placeholder. Rows without secrets are unchanged.
    """
    formats_bc = docs.sparkSession.sparkContext.broadcast(formats)
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        secrets = _scan_for_secrets(texts, formats_bc.value, min_bits)
        return build_struct_array(
            **{redacted_col: replace_spans_batch(texts, secrets, placeholder)}
        )

    redacted = with_computed_columns(
        docs, to_valid_utf8(text), f"{redacted_col} string", redact_batch
    )
    return apply_rewrites(redacted, redacted_col, text, length)


class _LabelledMatches(NamedTuple):
    """The matched values for one label, with the starting byte offset of each full match."""

    label: str
    values: Words
    match_starts: np.ndarray


def _matches(kind: str, rule: _Rule, content: TextBytes) -> _LabelledMatches:
    # Prefilter with Arrow's regex engine, which is much faster but only reports which texts match.
    has_match = pc.match_substring_regex(content.cut(content.offsets), rule.pattern)
    pattern = re.compile(rule.pattern)
    bounds = [
        (match.start(), *match.span(1))
        for row in pc.indices_nonzero(has_match).to_pylist()
        for match in pattern.finditer(content.data, *content.offsets[row : row + 2])
        if len(match[1]) >= rule.min_length
    ]
    match_starts, starts, ends = np.array(bounds, np.int64).reshape(-1, 3).T
    values = Words(content, starts, ends, np.searchsorted(starts, content.offsets))
    return _LabelledMatches(kind, values, match_starts)


def _find_labelled_matches(texts: pa.Array) -> list[_LabelledMatches]:
    """Return each rule's matches, followed by the candidates that overlap none of them."""
    content = TextBytes.of(texts)
    matches = [_matches(kind, rule, content) for kind, rule in _RULES.items()]
    token_mask = content.matches(_CANDIDATE_BYTES).copy()
    # Only interior dots are part of a candidate, which excludes sentence-ending periods.
    is_dot = np.frombuffer(content.data, np.uint8) == ord(".")
    is_dot[content.offsets[:-1][np.diff(content.offsets) > 0]] = False
    is_dot[content.offsets[1:][np.diff(content.offsets) > 0] - 1] = False
    token_mask[1:-1] |= is_dot[1:-1] & token_mask[:-2] & token_mask[2:]
    _, starts, ends, offsets = content.runs(token_mask)

    is_candidate = ends - starts >= _MIN_CANDIDATE_LENGTH
    for _, spans, _ in matches:
        overlaps = np.searchsorted(ends, spans.starts, "right"), np.searchsorted(
            starts, spans.ends
        )
        for lo, hi in zip(*overlaps):
            is_candidate[lo:hi] = False
    unmatched = (
        starts[is_candidate],
        ends[is_candidate],
        lengths_to_offsets(is_candidate)[offsets],
    )
    return [
        *matches,
        _LabelledMatches(
            BENIGN_LABEL, Words(content, *unmatched), starts[is_candidate]
        ),
    ]


def _scan_for_secrets(
    texts: pa.Array, formats: Formats, min_bits: float
) -> pa.ListArray:
    _, groups, match_starts = zip(*_find_labelled_matches(texts))
    content = groups[0].texts
    kinds = np.repeat(np.arange(len(KINDS)), [len(words.starts) for words in groups])
    bounds = np.concatenate([(words.starts, words.ends) for words in groups], axis=1)
    labels, bits = formats.judge(content.data, *bounds)
    secret_indices = np.flatnonzero(
        (kinds != KINDS.index(LEARNED)) | (bits >= min_bits)
    )
    secret_indices = secret_indices[
        np.argsort(bounds[0, secret_indices], kind="stable")
    ]
    rows = content.rows_at(bounds[0, secret_indices])
    byte_offsets = np.vstack([bounds, np.concatenate(match_starts)])
    starts, ends, match_starts = content.code_points(
        rows, byte_offsets[:, secret_indices]
    )
    spans = build_struct_array(
        kind=pa.array(KINDS).take(kinds[secret_indices]),
        start=starts,
        end=ends,
        format=labels.take(secret_indices),
        bits=bits[secret_indices],
        match_start=match_starts,
    )
    return build_list_array(rows, len(texts), spans)
