import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelgrade.llm import frames, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS + ["a a a", "a a a a", "a b c a b c", "a b c A b c"]
    texts += [random_text(seed, 60, syllables=1) for seed in range(10)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_words", "kept", "host", "m", "failed"
    )
    rows = collect_by_id(quality.judge_documents(docs_df))
    actual = [tuple(rows[i][name] for name in METRIC_NAMES) for i in range(len(texts))]
    assert actual == list(map(brute_force, texts))
    assert [i for i in sorted(rows) if rows[i].kept][:2] == [12, 13]


def test_each_rule_flags_only_its_target_defect(spark):
    # Synthetic texts, each corrupted to violate exactly one rule.
    clean_text = random_text(0, 100)
    bad_texts = {
        "too_short": random_text(0, 49),
        "repeated_words": " ".join([random_text(0, 30)] * 3),
        "repeated_lines": clean_text + "\nmenu" * 5,
        "symbols": clean_text.replace(" ", "## "),
        "capitals": clean_text.upper(),
        "word_length": random_text(0, 100, syllables=40),
    }
    rows = collect_by_id(
        quality.judge_documents(documents(spark, [clean_text, *bad_texts.values()]))
    )
    assert [rows[i].failed_rules for i in sorted(rows)] == [
        [],
        *([rule] for rule in bad_texts),
    ]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_host_rejection_requires_sufficient_sample_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    host_counts = {f"good{i}.example": (30, i % 5) for i in range(12)}
    host_counts |= {"spam.example": (5, 45), "small.example": (1, 3), None: (1, 40)}
    pages = [
        (host and f"https://{('www.', '')[i % 2]}{host.upper()}:80/{i}", i < n_good)
        for host, (n_good, n_bad) in host_counts.items()
        for i in range(n_good + n_bad)
    ]
    texts = [
        random_text(i, 60) if is_good else "short"
        for i, (_, is_good) in enumerate(pages)
    ]
    docs_df = documents(
        spark, texts, ids=[None] * len(texts), sources=[url for url, _ in pages]
    )
    filtered_df = quality.keep_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    actual = Counter(
        row[0]
        for row in filtered_df.select(quality.extract_domain(F.col("source"))).collect()
    )
    del host_counts["spam.example"]
    assert actual == {host: n_good for host, (n_good, _) in host_counts.items()}


def test_estimates_beta_prior_from_host_failure_counts(spark):
    rng = np.random.default_rng(0)
    failures = rng.binomial(30, rng.beta(2, 8, 2000)).tolist()
    hosts_df = spark.createDataFrame(enumerate(failures), "host long, n long")
    outcomes_df = hosts_df.selectExpr(
        "host", "explode(transform(sequence(1, 30), k -> k <= n)) failed"
    )
    for row in quality.evaluate_hosts(outcomes_df).collect():
        assert row.host_failure_rate == pytest.approx((row.n_failed + 2) / 40, abs=0.02)


def test_empty_input_returns_no_rows(no_documents):
    assert quality.judge_documents(no_documents).collect() == []


@pytest.mark.parametrize(
    "operator", [quality.judge_documents, quality.keep_quality_documents]
)
def test_duplicates_from_one_host_are_distributed_across_partitions(
    spark, monkeypatch, many_partitions, operator
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    docs_df = documents(
        spark, [random_text(0, 60)] * 1000 + ["short"] * 50, sources=["a"] * 1050
    )
    rows = (
        operator(docs_df)
        .select("doc_id", F.spark_partition_id().alias("task"))
        .collect()
    )
    n_expected = 1050 if operator is quality.judge_documents else 1000
    assert sorted(row.doc_id for row in rows) == list(range(n_expected))
    assert max(Counter(row.task for row in rows).values()) < 400


def test_quality_filter_does_not_require_doc_id(spark):
    docs_df = documents(spark, [random_text(0, 60), "short", None]).drop("doc_id")
    assert [row.text for row in quality.keep_quality_documents(docs_df).collect()] == [
        random_text(0, 60)
    ]
