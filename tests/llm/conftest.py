"""Shared corpus and vocabulary fixtures for the text operator tests."""

import pytest

from sandglass.llm.corpus import resolve_tokenizer_path
from sandglass.llm.jobs import PIECE_MODEL
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
