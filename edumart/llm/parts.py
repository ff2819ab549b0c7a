"""Cached encoding of texts by parts that a byte-level tokenizer never joins.

The split pattern of byte-level BPE matches white space in a way that depends
on the white space alone: a run keeps its last character for what follows, a
single space belongs to the next word, and any other single white-space
character stands by itself.  A text can therefore be cut there, each distinct
part encoded once, and the ids put together again, with the same ids as
encoding the whole text.  Words repeat, so most parts come from the cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable

SPACE = "\t-\r \x85\xa0  -     　"
RUN = re.compile(f"[{SPACE}][{SPACE}]|\0")
PART = re.compile(f"[{SPACE}]+(?![^{SPACE}])|(?! )[{SPACE}]| ?[^{SPACE}]+")


# Without any of these a text has no run.  Looking for each of them is much faster than the pattern.
SIGNS = ["  ", " \n", "\n ", "\n\n", *re.findall(f"(?![ \n])[{SPACE}\0]", "".join(map(chr, range(0x3001))))]


def may_have_runs(text: str) -> bool:
    for sign in SIGNS:
        if sign in text:
            return True
    return False


def split_parts(text: str) -> list[str]:
    """The parts of a text; joined, they are the text."""
    if may_have_runs(text) and RUN.search(text):
        return PART.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PartEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_many`` encodes a list of parts, each to such bytes.  The cache is
    emptied when it holds ``limit`` parts, which bounds a worker's memory.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self.encode_many = encode_many
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_parts(t) for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self.encode_many(new), strict=True))
        return [b"".join(map(known.__getitem__, parts)) for parts in split]
