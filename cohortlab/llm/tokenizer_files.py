"""Reading a tokenizer file once on the driver and using it in Python tasks.

The file's text travels with the task, so executors need no copy of it. Each
Python worker builds the tokenizer once and keeps it for later batches.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Pre-tokens whose merged form a worker remembers before it starts over.
REMEMBERED = 400_000


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` JSON file (a few megabytes at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load(text: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_tokens(text: str) -> dict[str, int]:
    """Special strings that the tokenizer takes out of a text before anything else, with their ids."""
    found = {}
    for token in json.loads(text)["added_tokens"]:
        if token["normalized"] or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"added token {token['content']!r} is matched by a rule that is not supported")
        found[token["content"]] = token["id"]
    return found


def special_pattern(specials: dict[str, int]) -> re.Pattern:
    """Matches the special strings, the longest first; without any, nothing."""
    names = sorted(specials, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, names)) + ")" if names else "((?!))")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes get
    the code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merged(dict):
    """What a function gives for each pre-token, remembered up to ``REMEMBERED`` entries."""

    def __init__(self, merge, known=()):
        super().__init__(known)
        self._merge, self._known = merge, dict(known)

    def __missing__(self, piece: str):
        if len(self) - len(self._known) >= REMEMBERED:
            self.clear()
            self.update(self._known)
        value = self._merge(piece)
        if len(piece) <= 64:
            self[piece] = value
        return value
