import os

import pytest

from tests.llm.corpora import make_documents_df, edge_case_rows


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder that holds the vocabulary files", pytrace=False
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
