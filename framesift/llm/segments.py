"""Cutting texts where byte-level BPE always cuts, and remembering what each word encodes to.

The split pattern of byte-level BPE never joins a visible character with a
space after it, and a space before a visible character always starts a new
match.  A text can therefore be cut before every such space and the parts
encoded one by one: their ids, joined, are those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Cuts at the spaces that start a match, and takes them away.
split_words = re.compile(r" (?=\S)").split
not_plain = re.compile(r" (?:\s|\Z)").search


class WordMemo(dict):
    """Word -> what the space and the word encode to, computed on first use.

    Memory is bounded: words longer than ``longest`` are not kept, and a
    full memo starts anew, which frequent words survive at little cost.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 150_000, longest: int = 48):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, word: str) -> bytes:
        found = self.encode(" " + word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found

    def encode_text(self, text: str) -> bytes:
        head, *words = split_words(text) if not_plain(text) else text.split(" ")
        return b"".join([self.encode(head), *map(self.__getitem__, words)])
