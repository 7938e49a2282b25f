"""The tokenizer file that the encoding tests use."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from arenaflow.llm.tokens import default_tokenizer

    return default_tokenizer()
