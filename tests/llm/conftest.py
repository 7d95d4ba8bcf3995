import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def sample_texts(sample_tables) -> dict[int, str]:
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
