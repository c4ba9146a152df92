from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from matinee.llm import bpe, queries


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the vocabulary with the Hugging Face ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(bpe.tokenizer_path(queries.TOKENIZER_FILE))
