"""Rule-based quality filtering of documents and their source hosts.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts, so a host is not
rejected on the evidence of only a few documents. Everything runs in the JVM.

Words are split on ASCII whitespace. A null or empty text has no words and fails as too short. Long
texts are not truncated; repeats are detected by sorting. Rows are not deduplicated. A document with
no host is checked against the document-level rules only, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.columns import to_valid_utf8, temp_column_name
from reelgrade.llm.frames import broadcast_if_small, lookup_join, salt_column
from reelgrade.sources.storage import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Bounds on the prior weight, in documents, regardless of how similar the hosts are.
_PRIOR_WEIGHTS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and for rejecting all documents from a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_capital_share: float = 0.5
    max_dup_line_share: float = 0.5
    mean_word_lengths: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5
    host_margin_in_deviations: float = 2.0

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Map each rule name to a condition that is true when the ``metrics`` struct violates it."""
        n_words = metrics["n_words"]
        n_chars = metrics["word_chars"]
        n_lines = metrics["n_lines"]
        min_mean_length, max_mean_length = self.mean_word_lengths
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "repeated_lines": metrics["n_dup_lines"]
            > self.max_dup_line_share * n_lines,
            "symbols": metrics["n_symbols"] > self.max_symbols_per_word * n_words,
            "capitals": metrics["n_capitals"] > self.max_capital_share * n_chars,
            "word_length": ~n_chars.between(
                min_mean_length * n_words, max_mean_length * n_words
            ),
        }


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of ``QUALITY_METRICS`` for a non-null text column.

    Characters are counted as code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any trigram
    that occurs more than once.
    """
    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _words_in_repeated_windows(words),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(QUALITY_METRICS, counts)
            )
        )

    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` and its nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _words_in_repeated_windows(words: Column) -> Column:
    def build_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("content"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_pair_positions(index: Column) -> Column:
            starts = trigrams[index - 1]["start"], trigrams[index]["start"]
            return F.array(*(start + offset for start in starts for offset in range(3)))

        indices = F.sequence(F.lit(1), F.size(trigrams) - 1)
        duplicate_idx = F.filter(
            indices, lambda i: trigrams[i]["content"] == trigrams[i - 1]["content"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_idx, get_pair_positions)))
        )

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, _let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def extract_domain(origin: Column) -> Column:
    """Return a URL's host, or a non-URL value itself, lowercased and without ``www.``; null if empty."""
    trimmed = F.trim(origin.cast("string"))
    host = F.regexp_extract(
        trimmed, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*))", 1
    )
    domain = F.lower(F.coalesce(F.nullif(host, F.lit("")), trimmed))
    return F.nullif(F.regexp_replace(domain, r"^www\.", ""), F.lit(""))


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed failure rate and a rejection flag.

    A host is rejected if its rate, minus a margin of posterior standard deviations, exceeds both
    ``max_host_failure_rate`` and the corpus-wide rate.
    """
    count_exprs = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    host_counts = materialize(
        doc_results.where("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_docs") + prior_weight
    )
    stddev = F.sqrt(F.abs(rate * (1 - rate)) / (F.col("n_docs") + prior_weight + 1))
    lower_bound = rate - rules.host_margin_in_deviations * stddev
    is_rejected = lower_bound > max(rules.max_host_failure_rate, prior_mean)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and weight of a beta-binomial distribution by Kleinman's method of moments."""
    n_hosts, n_docs, n_failed, sum_squared_sizes, weighted_sum_squares = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n_docs)",
            "sum(n_failed)",
            "sum(pow(n_docs, 2))",
            "sum(pow(n_failed, 2) / n_docs)",
        ).first()
    )
    min_weight, max_weight = _PRIOR_WEIGHTS
    if not n_hosts:
        return 0.0, max_weight
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_squares - n_failed * mean - variance * (n_hosts - 1)
    if overdispersion <= 0:
        return mean, max_weight
    weight = (
        variance
        * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
        / overdispersion
        - 1
    )
    return mean, min(max(weight, min_weight), max_weight)


def _apply_quality_rules(
    docs: DataFrame, row: Column, rules: QualityRules, text: str, origin: str
) -> DataFrame:
    """Return ``row`` with its metrics and quality flags. Metrics are materialized as they are read twice."""
    host = extract_domain(F.col(origin))
    metrics = compute_quality_metrics(to_valid_utf8(text))
    doc_metrics = materialize(
        docs.select(row.alias("row"), host.alias("host"), metrics.alias("m"))
    )
    violations = (
        F.when(condition, name)
        for name, condition in rules.failures(F.col("m")).items()
    )
    doc_results = doc_metrics.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    doc_results = doc_results.withColumn("failed", F.size("failed_rules") > 0)
    host_results = evaluate_hosts(doc_results, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    # Duplicates have identical metrics, so include the rest of the row to spread them across partitions.
    joined = lookup_join(
        doc_results, host_results, "host", spread_by=F.struct("row", "m").cast("string")
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined.withColumns(
        {"host_rejected": host_rejected, "kept": ~(F.col("failed") | host_rejected)}
    )


def judge_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    origin: str = "source",
) -> DataFrame:
    """Replace the text column with its ``QUALITY_METRICS``, ``failed_rules`` and quality flags.

    The ``origin`` column holds a URL or a source name. A document is ``kept`` if it passes every
    rule and its ``host`` is not rejected.
    """
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != text
    ]
    placeholder_col = temp_column_name()
    results = _apply_quality_rules(
        docs,
        F.struct(*passthrough_cols, F.lit(0).alias(placeholder_col)),
        rules,
        text,
        origin,
    )
    row = F.col("row")
    for name in QUALITY_METRICS:
        row = row.withField(name, F.col("m")[name])
    for name in ("failed_rules", "host", "host_failure_rate", "host_rejected", "kept"):
        row = row.withField(name, F.col(name))
    return results.select(row.alias("row")).select("row.*").drop(placeholder_col)


def keep_quality_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    origin: str = "source",
) -> DataFrame:
    """Return the documents that ``judge_documents`` marks as ``kept``, unchanged.

    Text is never materialized. Rejected documents are removed by an anti join on a 96-bit hash of
    text and origin, so ids may be null, duplicated or missing. ``doc_id`` only salts the join key,
    so that duplicate texts do not cause skew when the rejected keys are too large to broadcast.
    """
    doc_id = to_valid_utf8("doc_id") if "doc_id" in docs.columns else F.lit("")
    hash_inputs = to_valid_utf8(text), to_valid_utf8(origin), salt_column(docs, doc_id)
    fingerprint = F.struct(
        F.xxhash64(*hash_inputs).alias("high"), F.hash(*hash_inputs).alias("low")
    )
    results = _apply_quality_rules(docs, fingerprint, rules, text, origin)
    join_key = temp_column_name()
    rejected_keys = materialize(
        results.where("NOT kept").select(F.col("row").alias(join_key)).distinct()
    )
    return docs.join(
        broadcast_if_small(rejected_keys), fingerprint == F.col(join_key), "left_anti"
    )
