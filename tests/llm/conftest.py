"""Fixtures for a small edge-case corpus, the sample corpus and a tokenizer."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import generate_edge_case_documents, create_documents_df
from tests.support import read_table_rows
from zonecast.llm.queries import TOKENIZER_FILE
from zonecast.llm.word_cache import load_encoder_factory, resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(corpus_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]


@pytest.fixture(scope="session")
def awkward_rows() -> list[tuple]:
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def awkward_docs(spark, awkward_rows):
    return create_documents_df(spark, awkward_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_cache(tokenizer_file):
    return load_encoder_factory(tokenizer_file)()
