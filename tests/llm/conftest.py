import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from frostdock.llm import queries
from frostdock.llm.tokens import TextEncoder


@pytest.fixture
def encoder() -> TextEncoder:
    return queries.default_encoder()


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
