import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = random_text(9, 12)
# Synthetic test data; the password is not a real credential.
TEXTS = [
    random_text(0, 200),
    random_text(0, 200),
    random_text(0, 200) + " and so on",
    random_text(1, 200).upper(),
    f"{random_text(2, 100)} {PASSAGE} {random_text(3, 100)}",
    f"{random_text(4, 100)} password=0123456789abcdef00",
    random_text(5, 100),
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, PASSAGE)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("stage", "n_kept"), list(zip(STAGES.values(), [4, 14, 30, 30, 30]))
)
def test_stage_handles_edge_case_and_duplicate_rows(spark, folder, stage, n_kept):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "component_id", "spans", "secrets", "n_tokens"
    )
    result_df = stage(spark, docs_df, folder)
    assert stage is corpus_pipeline.encode or result_df.dtypes == docs_df.dtypes
    assert [row["a.b"] for row in result_df.collect()] == ["extra"] * n_kept


def test_cli_reports_row_count_per_stage(
    spark, sample_tables, tmp_path, monkeypatch, capsys
):
    stages = [
        (f"keep_{n}", lambda _, docs_df, __, n=n: docs_df.limit(n)) for n in (5, 2)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(["--data", sample_tables, "--store", str(tmp_path)])
    first, last = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert (first[:2], last[:2]) == (["keep_5", "5"], ["keep_2", "2"])
    assert spark.read.parquet(last[2]).count() == 2
