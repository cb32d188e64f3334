import os

import pytest

from ludica.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def definition():
    return tokenizer_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture()
def documents(spark):
    """A table from texts or (id, text) pairs, with columns that the operators don't expect."""

    def make(texts):
        rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "own", None, 7) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, id string, n long")

    return make
