"""Reuse of token ids between equal pieces of text.

Byte-level BPE tokenizers never merge across a single space that stands between
two visible characters: the space opens the next token.  So a text can be cut
before such spaces and its pieces encoded on their own.  Most pieces are common
words, whose ids are then looked up instead of computed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

CUT = re.compile(r"(?<=\S) (?=\S)")
MORE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")  # a space beside other white space


def cut(text: str) -> list[str]:
    """The pieces of a text, without the single spaces between them."""
    if text[:1] == " " or text[-1:] == " " or MORE_SPACE.search(text):
        return CUT.split(text)
    return text.split(" ")


class Remembered(dict):
    """Results of ``compute`` for strings, computed when first asked for.

    At most ``limit`` strings of up to ``longest`` characters are kept, the first that were
    seen, which include nearly all common ones; others are computed each time.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int, longest: int = 40) -> None:
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value


class PieceCache:
    """Encodes texts through ``encode``, which returns the ids of a piece as bytes, and remembers common pieces."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 1_600_000) -> None:
        self.encode = encode
        self.known = Remembered(lambda piece: encode(" " + piece), limit)

    def __call__(self, text: str) -> bytes:
        head, *rest = cut(text)
        return self.encode(head) + b"".join(map(self.known.__getitem__, rest))
