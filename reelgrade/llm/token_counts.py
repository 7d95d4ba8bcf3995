"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

A commit reads only the stored totals and the batch's deltas, never the corpus. Deltas are partially
aggregated before the shuffle, so a source of any size emits one row per task.

A null source or language forms its own group, and a null or empty text counts as a document with
zero tokens. Long texts are not truncated, and duplicate rows are each counted. Groups with no
documents are omitted.
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgrade.llm.bpe import count_tokens
from reelgrade.llm.bpe_tokenizer import BpeTokenizer
from reelgrade.llm.columns import to_valid_utf8
from reelgrade.sources.storage import any_path_matches
from reelgrade.sources.versions import VersionStore

GROUP = ("source", "lang", "tokenizer_version")
_TOTAL_COLUMNS = ("n_documents", "n_tokens", "n_bytes")


def document_counts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, the ``GROUP`` columns, ``n_tokens`` and ``n_bytes`` for each document.

    Store these rows: deleting or updating a document later requires its previous counts.
    """
    counts = count_tokens(docs.select("doc_id", "source", "lang", "text"), tokenizer)
    version = F.lit(tokenizer.version).alias("tokenizer_version")
    n_bytes = F.octet_length(to_valid_utf8("text")).cast("long").alias("n_bytes")
    return counts.select("doc_id", "source", "lang", version, "n_tokens", n_bytes)


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with these counts."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents that were inserted with these counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updating document counts, including any change of group."""
    return delete_deltas(before).union(insert_deltas(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = (
        F.lit(1),
        F.coalesce("n_tokens", F.lit(0)),
        F.coalesce("n_bytes", F.lit(0)),
    )
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP),
        *(
            (sign * metric.cast("long")).alias(name)
            for name, metric in zip(_TOTAL_COLUMNS, metrics)
        ),
    )


@dataclass(frozen=True)
class TokenLedger:
    """Versioned token totals stored in a directory. Concurrent writers are not supported.

    Each commit writes a new version whose name includes the hashed batch id. The totals and the id
    are therefore published atomically, and an interrupted commit publishes neither.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return the last committed ``n_documents``, ``n_tokens`` and ``n_bytes`` per ``GROUP``."""
        columns = [
            *(f"{name} string" for name in GROUP),
            *(f"{name} long" for name in _TOTAL_COLUMNS),
        ]
        schema = StructType.fromDDL(", ".join(columns))
        snapshot = VersionStore(self.spark, self.folder).read(schema)
        return (
            self.spark.createDataFrame([], schema).limit(0)
            if snapshot is None
            else snapshot
        )

    def has_committed(self, batch_id: str | int) -> bool:
        return any_path_matches(
            self.spark, f"{self.folder}/*-{_hash_batch_id(batch_id)}/table/_SUCCESS"
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply deltas idempotently; return False and do nothing if the batch is already committed.

        A batch that subtracts more than a group contains fails and leaves the totals unchanged.
        """
        if self.has_committed(batch_id):
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.totals())
        totals = combined.groupBy(*GROUP).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )
        has_docs = F.col("n_documents") > 0
        is_valid = (F.least(*_TOTAL_COLUMNS) >= 0) & (
            has_docs | (F.greatest(*_TOTAL_COLUMNS) == 0)
        )
        error_msg = F.concat(
            F.lit("impossible totals: "), F.to_json(F.struct(*GROUP, *_TOTAL_COLUMNS))
        )
        validated = totals.where(
            F.when(is_valid, has_docs).otherwise(F.raise_error(error_msg))
        )
        store = VersionStore(self.spark, self.folder)
        store.publish(validated, f"{store.begin()}-{_hash_batch_id(batch_id)}")
        return True


def _hash_batch_id(batch_id: str | int) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()
