from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from cutline.llm.vocabulary import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps a full text to token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None, BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
