import os

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from reelgrade.llm.bpe import load_tokenizer
from reelgrade.llm.token_counts import (
    TokenLedger,
    delete_deltas,
    document_counts,
    insert_deltas,
    update_deltas,
)
from tests.llm.corpus import with_conflicting_columns


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
    return lambda *rows: spark.createDataFrame(rows, schema)


def totals(ledger) -> dict:
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_totals_reflect_inserts_deletes_and_updates(ledger, counts):
    row_a = ("a", "en", "v1", 5, 20)
    row_b = ("b", "en", "v1", 7, 30)
    null_row = (None,) * 5
    assert totals(ledger) == {}
    ledger.commit(0, insert_deltas(counts(row_a, row_a, row_b, null_row)))
    updates = update_deltas(counts(row_b), counts(("b", "de", "v2", 9, 30)))
    ledger.commit(1, delete_deltas(counts(row_a)), updates)
    ledger.commit(2, insert_deltas(counts()))
    expected = {
        row_a[:3]: (1, 5, 20),
        ("b", "de", "v2"): (1, 9, 30),
        null_row[:3]: (1, 0, 0),
    }
    assert totals(ledger) == expected


def test_commit_is_idempotent_for_replayed_batches(spark, ledger, counts):
    deltas = insert_deltas(counts(("a", "en", "v1", 5, 20)))
    assert [ledger.commit(batch_id, deltas) for batch_id in ("x/*", "y", "y")] == [
        True,
        True,
        False,
    ]
    assert not TokenLedger(spark, ledger.folder).commit("x/*", deltas)
    assert totals(ledger) == {("a", "en", "v1"): (2, 10, 40)}


@pytest.mark.parametrize("wrong", [("b", "en", "v1", 5, 20), ("a", "en", "v1", 4, 20)])
def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    ledger, counts, wrong
):
    valid_df = counts(("a", "en", "v1", 5, 20))
    ledger.commit(0, insert_deltas(valid_df))
    with pytest.raises(PySparkException, match="impossible totals"):
        ledger.commit(1, delete_deltas(counts(wrong)))
    assert totals(ledger) == {("a", "en", "v1"): (1, 5, 20)}
    assert ledger.commit(1, delete_deltas(valid_df)) and totals(ledger) == {}


def test_totals_are_grouped_by_tokenizer_version(ledger, odd_documents, no_documents):
    docs = with_conflicting_columns(odd_documents, "n_tokens", "tokenizer_version")
    expected = {}
    for file_name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = load_tokenizer(file_name)
        deltas = (
            insert_deltas(document_counts(df, tokenizer)) for df in (docs, no_documents)
        )
        ledger.commit(file_name, *deltas)
        reference_tokenizer = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], file_name)
        )
        for doc in docs.collect():
            group_key = (doc.source, doc.lang, tokenizer.version)
            text = doc.text or ""
            doc_counts = (
                1,
                len(reference_tokenizer.encode(text, add_special_tokens=False)),
                len(text.encode()),
            )
            expected[group_key] = tuple(
                map(sum, zip(expected.get(group_key, (0, 0, 0)), doc_counts))
            )
    assert totals(ledger) == expected
