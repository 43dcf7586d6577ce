"""Shared fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from floorwise.llm import queries


@pytest.fixture(scope="session")
def library():
    """Return the reference byte-level tokenizer from the `tokenizers` library."""
    return Tokenizer.from_file(str(queries.get_tokenizer_path(queries.BPE_FILE)))
