import os

import pytest

from wardlens.llm.queries import TOKENIZER_NAME


@pytest.fixture(scope="session")
def sample_corpus(sample_hospital) -> str:
    """Return the sample data directory, which contains both the corpus and hospital tables."""
    return sample_hospital


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
