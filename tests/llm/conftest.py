import pytest

from tests.llm.corpora import make_edge_case_rows, make_documents_df


@pytest.fixture(scope="session")
def awkward(spark):
    """DataFrame of edge-case documents with extra columns that conflict with internal column names."""
    return make_documents_df(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [], clashing=True)
