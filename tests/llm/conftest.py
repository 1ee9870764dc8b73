"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from tenderloom.llm.queries import TOKENIZER_FILE
from tenderloom.session import session_settings
from tests.llm.texts import table


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes texts as the ``documents`` table and returns the data directory."""

    def write_documents(texts):
        documents = table(texts, lang=["en"] * len(texts), source=[None] * len(texts))
        pq.write_table(documents, tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_documents
