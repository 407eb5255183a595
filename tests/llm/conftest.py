import os

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture
def odd_documents(table):
    return with_conflicting_columns(table(EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


@pytest.fixture
def no_documents(table):
    return table([], DOCUMENT_SCHEMA)
