"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages except the last preserve the input schema.

See each operator's module for edge case handling. In summary: null or empty text fails the quality
rules, and later stages pass it through unchanged or encode it as an empty token list. Rows with
the same id are collapsed during deduplication. Other columns are passed through, including nulls,
and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm import bpe, decontamination, quality, secret_scan
from reelgrade.llm.batches import limit_arrow_batch_size
from reelgrade.llm.jaccard_join import JaccardJoin
from reelgrade.llm.reports import TOKENIZER_FILE, read_corpus_table
from reelgrade.sources.storage import make_scratch_path, releases_checkpoints
from reelgrade.sources.versions import VersionStore


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return quality.keep_quality_documents(docs)


@releases_checkpoints
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by 5-word shingle Jaccard similarity >= 0.8, keeping the lowest id per group."""
    limit_arrow_batch_size(spark)
    return JaccardJoin(docs, width=5, threshold=0.8).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    limit_arrow_batch_size(spark)
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


@releases_checkpoints
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, using formats learned from the input documents."""
    limit_arrow_batch_size(spark)
    formats = secret_scan.learn_formats(secret_scan.label_by_patterns(docs))
    return secret_scan.redact_secrets(docs, formats)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids, a token count and digests of the ids and decoded text."""
    limit_arrow_batch_size(spark)
    encoded_df = bpe.encode_and_decode(docs, bpe.load_tokenizer(TOKENIZER_FILE))
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs are written to ``store``, which defaults to a new path in the shared scratch directory.
    Reusing the store of an earlier run resumes after the last fully written stage.
    """
    store = store or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _read_latest_table(
            VersionStore(spark, f"{store}/{name}"), partial(stage, spark, docs, sf_dir)
        )
    return docs


@releases_checkpoints
def _read_latest_table(
    results: VersionStore, run_stage: Callable[[], DataFrame]
) -> DataFrame:
    if results.latest() is None:
        results.publish(run_stage())
    return results.spark.read.parquet(f"{results.latest()}/table")


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet, benchmark.parquet"
    )
    parser.add_argument(
        "--store", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, args.data, args.store)
    for name, _ in STAGES:
        table_path = f"{VersionStore(spark, f'{args.store}/{name}').latest()}/table"
        print(name, spark.read.parquet(table_path).count(), table_path, sep="\t")


if __name__ == "__main__":
    main()
