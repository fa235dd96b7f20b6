import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def odd_labels(spark):
    rows = [
        (None, 1, 1),
        (1, None, None),
        (2, 1, 0),
        (2, 0, 1),
        (5, 1, 0),
        (5, 1, 0),
        (404, 0, 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
