"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs step by step gives each prefix of a word one fixed last token.  That
token is found from left to right: among the vocabulary's tokens that end at a
position, it is the one that can follow the last token of the prefix before it.
Two tokens can stand side by side if encoding their joint text gives just them.
The back-pointers then spell out the word's ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplink.llm.pieces import PieceCache, Remembered

# The words that merges never cross, as byte-level tokenizers of this family define them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of a byte-level BPE vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in reversed(merges)}
        self.endings = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.special.values():
                self.endings.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self.endings.make_automaton()
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.can_follow = lru_cache(1 << 18)(self._can_follow)
        self.words = Remembered(self._encode_word, 100_000)
        self.edges = lru_cache(1 << 17)(self._edges)

    def _edges(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that form a token's left (0) or right (1) edge while it is merged, the smallest
        first, each with the rank of the merge that takes it up."""
        out, until = [(token, NEVER)], token
        while until in self.parts:
            pair = self.parts[until]
            out.append((pair[side], self.rank[pair]))
            until = pair[side]
        return out[::-1]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins the edges of two neighbours before both are complete.

        Of equal merges the leftmost comes first.
        """
        a, b = self.edges(left, 1), self.edges(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            joined = self.rank.get((x, y), NEVER)
            if joined < x_until and joined <= y_until and joined < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _encode_word(self, text: str) -> bytes:
        word = text.encode()
        n, follows = len(word), self.can_follow
        last, size_of = [-1] * (n + 1), [0] * (n + 1)  # for every prefix its last token, and that token's length
        for end, (token, size) in self.endings.iter(word.decode("latin-1")):
            end += 1
            if last[end] < 0 and (size == end or follows(last[end - size], token)):
                last[end], size_of[end] = token, size
        ids, at = [], n
        while at:
            ids.append(last[at])
            at -= size_of[at]
        return pack(f"<{len(ids)}i", *ids[::-1])

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; special tokens written in it get their own ids."""
        if not any(token in text for token in self.special):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        return b"".join(
            pack("<i", self.special[part]) if part in self.special else self.encode_packed(part)
            for part in self.special_cut.split(text))

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return np.frombuffer(self.encode_packed(text), "<i4").tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def _codec(path: str) -> tuple[BytePairCodec, PieceCache]:
    codec = BytePairCodec(path)
    return codec, PieceCache(codec.encode_packed, limit=1_200_000)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_all(texts: pa.Array, cache: PieceCache) -> pa.Array:
    coded = []
    for at in range(0, len(texts), 256):
        coded += [cache(t or "") for t in texts.slice(at, 256).to_pylist()]
    ends = np.cumsum([0, *map(len, coded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def _decode_all(lists: pa.Array, codec: BytePairCodec) -> pa.Array:
    """Texts of lists of ids; taking the flat values apart is far faster than converting row by row."""
    lists = lists.fill_null([]) if lists.null_count else lists
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(int)
    values = lists.flatten().to_numpy()
    return pa.array([codec.decode(values[low:high].tolist()) for low, high in zip(ends[:-1], ends[1:])], pa.string())


def encode_text(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column as an array; NULL encodes as an empty text.

    ``vocabulary`` is a path that every executor can read.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_all(texts, _codec(vocabulary)[1])

    return encode(text)


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of an array of token ids; NULL decodes as an empty list."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode_all(lists, _codec(vocabulary)[0])

    return decode(ids)


def round_trip(text: Column | str, vocabulary: str) -> Column:
    """A struct of a text's ``ids`` and of ``decoded``, the text made from them, for checks of a vocabulary.

    One call does both, so a worker loads the vocabulary once.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        codec, cache = _codec(vocabulary)
        ids = _encode_all(texts, cache)
        return pa.StructArray.from_arrays([ids, _decode_all(ids, codec)], ["ids", "decoded"])

    return there_and_back(text)
