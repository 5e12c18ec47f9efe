from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from eventweir.llm.queries import WORD_TOKENIZER
from eventweir.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets the token IDs of a full text directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
