"""Shared tokenizer fixtures."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from daymend.llm.queries import build_word_tokenizer
from daymend.llm.tokenizing import DocumentTokenizer, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> DocumentTokenizer:
    return build_word_tokenizer()


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """A reference encoder that tokenizes the whole text with the ``tokenizers`` library and appends the EOS ID."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]
