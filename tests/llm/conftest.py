import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from railgauge.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    docs = edge_case_documents()
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=docs,
        labels=[
            (4, 1, 0),
            (4, 1, 0),
            (5, None, None),
            (None, 1, 1),
            (1, 0, 1),
            (8, 1, 0),
            (9, 0, 1),
        ],
        benchmark=[
            (1, docs[3][1][40:200]),
            (2, None),
            (None, "ONE"),
            (10, "la " * 12),
            (10, "la"),
        ],
        pages=[
            (1, None),
            (None, "http://a.net/es/"),
            (2, "no scheme"),
            (2, "no scheme"),
            (3, "://"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
