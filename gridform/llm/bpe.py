"""Byte-level BPE token ids with a cache of words."""

from __future__ import annotations

import base64
import json
from array import array
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS, CACHED_LENGTH = 250_000, 24
"""Words that a worker remembers, and their characters: a few dozen MB."""


class _Blank(Exception):
    """A word is empty or holds white space."""


class _Words(dict):
    """Ids of words, as bytes of unsigned 32-bit numbers, behind a fixed ``lead``."""

    def __init__(self, encode, lead: str):
        self.encode, self.lead = encode, lead

    def __missing__(self, word: str) -> bytes:
        if word.split() != [word]:
            raise _Blank
        # A stop or comma behind a letter is a token of its own.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.encode(word[-1])
        else:
            ids = self.encode(self.lead + word)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


class ByteBpe:
    """Ids of whole texts, equal to those of the tokenizer in ``definition``, its
    JSON file's content, whose vocabulary is also given as ``ranks``.

    A single space or line break between visible characters begins a new token,
    so texts without longer blank runs fall into independent words.  Other texts
    are encoded whole.  Texts that hold an added token, such as an end-of-text
    mark, go to the tokenizer itself, which gives that token its own id.
    """

    def __init__(self, ranks: bytes, definition: str):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.whole = lambda text: array("I", encoding.encode_ordinary(text)).tobytes()
        self.spaced, self.plain = _Words(self.whole, " "), _Words(self.whole, "")
        self.line_break = self.whole("\n")
        self.tokens = [token for token, _ in sorted(table.items(), key=lambda entry: entry[1])]
        self.definition = definition
        self.added = [token["content"] for token in json.loads(definition)["added_tokens"]]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        start = self.plain[first] if first or not rest else b""
        return start + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str, added: bool = True) -> bytes:
        """The ids of ``text``, four bytes each in the machine's order.  Without
        ``added``, the strings of added tokens are text like any other."""
        if added and any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        try:
            return self.line_break.join(map(self._line, text.split("\n")))
        except _Blank:
            return self.whole(text)


@lru_cache(maxsize=1)
def byte_bpe(ranks: bytes, definition: str) -> ByteBpe:
    """The encoder of two files' contents, kept by a worker between its tasks."""
    return ByteBpe(ranks, definition)
