import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def odd(spark):
    return with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample}/documents.parquet")
