from __future__ import annotations

import os
from pathlib import Path

import pytest

from fieldtally.llm.corpus import TOKENIZER_FILE, load_tokenizer
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, table


@pytest.fixture(scope="session")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd") / "documents")
    table(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).coalesce(2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id > 1000")
