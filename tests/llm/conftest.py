import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, ties, repeated rows, clashing columns."""
    prose = " ".join(f"word{i % 97} and{i % 31}" for i in range(60))
    rows = [(1, prose, "a"), (2, prose, "a"), (2, prose, "a"), (3, None, "a"), (4, "", None), (5, " \t\n", "b"),
            (6, prose + " tail", "b"), (7, "x" * 70_000, "b"), (8, "éa b 'tis it's<|endoftext|> 12", None),
            (None, "a text without a key", "c"), (9, "one\ntwo\none\ntwo", "c")]
    return spark.createDataFrame([(*r, "clash", 0) for r in rows],
                                 "doc_id long, text string, source string, ids string, n_tokens int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
