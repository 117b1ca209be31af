"""Token ids of whole texts by a word-level tokenizer file of the tokenizers library.

The tokenizer drops white space and never joins characters across it, so a text's ids are its
words' ids in order. Words repeat, so each worker encodes a word once and keeps its ids.
"""

from __future__ import annotations

import re
import string
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

KEPT_WORDS = 150_000  # a worker's memory for words; beyond it, new words are encoded each time
_SEPARATORS = re.compile("[\x1c-\x1f]")  # str.split() counts these as white space, tokenizers do not


def _byte_characters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.bytes = str.maketrans({chr(b): c for b, c in enumerate(_byte_characters())})

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        if len(core) < len(word) and core.lower().isalpha():  # lower-casing can add a mark that punctuation then joins
            return self[core] + self[word[len(core) :]]
        if word.isalpha() and unicodedata.is_normalized("NFC", word) and "Σ" not in word:
            letters = word.lower()
            if letters != word:
                return self[letters]
            ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.bytes))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < KEPT_WORDS and len(word) <= 40:
            self[word] = packed
        return packed

    def of_text(self, text: str) -> bytes:
        words = text.split(" ") if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
