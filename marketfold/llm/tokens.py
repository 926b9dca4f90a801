"""Token ids of whole texts through a public tokenizer, with words remembered between texts."""

from __future__ import annotations

import re
import struct
from functools import cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lower-case letters a-z and of Latin-1, which are in normal form, then ASCII punctuation. The
#: tokenizer splits between the two parts and nowhere else.
PLAIN = re.compile("([a-z\xdf-\xf6\xf8-\xff]*)([!-/:-@\\[-`{-~]*)")


class WordIds:
    """Ids as little-endian 32-bit bytes, for tokenizers that fold case and drop white space.

    Such a tokenizer treats words apart, so each word is encoded once and then looked up.
    """

    def __init__(self, definition: str, most_words: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the vocabulary writes the two bytes of a Latin-1 letter.
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self.known: dict[bytes, bytes] = {}
        self.most_words = most_words

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN.fullmatch(text.lower())
        if plain and not plain[2]:
            ids = [t.id for t in self.model.tokenize(plain[1].translate(self.letters))]
        elif plain and plain[1]:
            return self.lookup(plain[1].encode()) + self.lookup(plain[2].encode())
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def lookup(self, word: bytes) -> bytes:
        if word not in self.known:
            self.known[word] = self.encode_word(word)
        return self.known[word]

    def encode(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").translate(LOWER).split()
        if len(self.known) > self.most_words:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.lookup(word)
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_ids(definition: str) -> WordIds:
    """One instance for each worker process, shared by its tasks."""
    return WordIds(definition)
