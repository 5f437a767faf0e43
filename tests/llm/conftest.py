"""Tokenizer files for the tests of this folder."""

import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
