"""Long texts are encoded in parts that give the same ids as the whole text."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaar.llm.queries import tokenizer_path
from bazaar.llm.token_files import _between_words, _encoded
from bazaar.llm.tokens import WordTokens

TEXT = "Several words, of Ünequal length \n\n and one " + "very" * 30 + "-long one.  "


@pytest.mark.parametrize("most", [1, 7, 40, 1000])
def test_parts_give_the_ids_of_the_whole_text(most):
    tokens, data = WordTokens(tokenizer_path()), np.frombuffer(TEXT.encode(), np.uint8)
    parts = list(_between_words(data, most))
    assert b"".join(part.tobytes() for part in parts).decode() == TEXT
    encoded = [_encoded(tokens, part, np.array([0, len(part)]), b"") for part in parts]
    ids = [int(i) for found, _ in encoded for i in found]
    assert ids == Tokenizer.from_file(tokenizer_path()).encode(TEXT, add_special_tokens=False).ids
    assert sum(int(size[0]) for _, size in encoded) == len(ids)
