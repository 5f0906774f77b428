"""Token ids of single words, for tokenizers that never join what white space separates."""

from __future__ import annotations

import os
import re
import struct
from functools import cache

#: Words whose tokens a task keeps at hand; beyond that it starts anew.
KEPT_WORDS = 400_000

#: A word of Latin letters, with a comma or full stop at most: no normal form or contraction changes it but lower case.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stay, others follow from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokens(dict):
    """From a word's UTF-8 bytes to its token ids, as little-endian unsigned integers of ``width`` bytes.

    The ids are those that the tokenizer gives the word inside any text:
    without added tokens, truncation or padding.  Two bytes are enough for a
    vocabulary of up to 65,536 tokens.  Plain words go straight to the
    vocabulary's merges, which is several times faster; on loading, a sample
    shows whether that gives the same ids for the tokenizer at hand.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if max(self.tokenizer.get_vocab().values()) < 2**16 else 4
        self.merge = self.tokenizer.model.tokenize
        self.letters, self.plain = byte_letters(), True
        self.marks = {mark: self.packed(self._ids(mark)) for mark in ("", ",", ".")}
        sample = ["Tokens", "naïve,", "ÉTÉ.", "Übergröße", "a", "was,", "mañana", "internationalisation."]
        if self._ids(" \n ".join(sample)) != [i for word in sample for i in self._ids(word)]:
            raise ValueError("this tokenizer's tokens depend on the white space around a word")
        self.plain = all(self[word.encode()] == self.packed(self._ids(word)) for word in sample)
        self.clear()

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode()
        match = PLAIN.fullmatch(text) if self.plain else None
        if match:
            letters, mark = match[1].lower(), match[2]
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            ids = self.packed([token.id for token in self.merge(letters)]) + self.marks[mark]
        else:
            ids = self.packed(self._ids(text))
        self[word] = ids
        return ids


@cache
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, loaded once for all tasks that a Python worker runs."""
    return WordTokens(path)
