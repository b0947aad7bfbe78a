import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, column name collisions."""
    return with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
