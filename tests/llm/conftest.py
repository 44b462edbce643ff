import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and long texts, repeated rows and ids, and columns with clashing names."""
    prose = "The quick fox ran to the old barn and hid there for a day. It was cold, and the wind blew in the dark. "
    rows = [(1, prose * 2, "a", "x", 1), (1, prose * 2, "a", "x", 1), (2, None, None, None, None), (3, "", "a", "y", 0),
            (4, " \n\t ", "b", "z", 2), (None, prose + "End.", "b", "z", 3), (None, "one two", None, "w", 4),
            (5, "wordİ " * 30_000, "c", "v", 5), (6, "x" * 200_000, "c", "u", 6), (7, prose + "End.", "b", "z", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string, n_words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
