"""Shared tokenizer vocabulary fixture."""

import pytest

from acerto.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
