import os

import pytest

from vintage.llm import bpe

SCHEMA = "doc_id long, text string, id string, doc long, hash string, kept string, count int, first int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1, None, "no", 2, 3) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
