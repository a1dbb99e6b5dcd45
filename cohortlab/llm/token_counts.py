"""Token counts per document, with a shortcut for words that are one token.

Many words of a corpus are single tokens of the vocabulary. Which vocabulary
strings encode alone as exactly one token is proven once per worker by running
the merges on each of them; texts are then cut into pre-tokens, those strings
count as one, and only the remaining pre-tokens are merged. No pre-token
crosses white space, so the count of a whole word is remembered for the next
time that the word occurs.

The cutting below equals the tokenizer's own for texts in common alphabets
that are already composed (NFC). A text with any other character is given to
the tokenizer as a whole, so every count is the tokenizer's.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .frames import carry
from .tokenizer_files import Merged, byte_letters, load, read_tokenizer, special_pattern, special_tokens

#: The tokenizer's pattern for pre-tokens of lower-cased text.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters outside common alphabets and punctuation, separators that only Python takes for
#: white space, and letters whose lower case depends on their neighbours or is more than one letter.
UNUSUAL = re.compile("[^\\x00-\\x1B\\x20-\\u012F\\u0131-\\u0377\\u0391-\\u03A1\\u03A4-\\u0481\\u2010-\\u2027\\u20AC]")


class TokenCounter:
    """Counts tokens of texts exactly as ``tokenizers`` does without begin and end tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load(tokenizer_json)
        self.specials = special_pattern(special_tokens(tokenizer_json))
        self.letters = byte_letters()
        self.whole = whole_tokens(tokenizer_json)
        self.words = Merged(self._count_word, self.whole)

    def _count_word(self, word: str) -> int:
        return sum(self.whole.get(piece) or self._merge(piece) for piece in PRE_TOKEN.findall(word))

    def _merge(self, piece: str) -> int:
        return len(self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, piece.encode()))))

    def count(self, text: str) -> int:
        if UNUSUAL.search(text) or not unicodedata.is_normalized("NFC", text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if "<" not in text:
            return self._plain(text)
        parts = self.specials.split(text)  # text, special, text, ...
        return len(parts) // 2 + sum(map(self._plain, parts[::2]))

    def _plain(self, text: str, size: int = 1 << 18) -> int:
        """Tokens of a text without special strings, read about ``size`` characters at a time."""
        total = start = 0
        while start < len(text):
            stop = text.find(" ", start + size)
            stop = len(text) if stop < 0 else stop
            total += sum(map(self.words.__getitem__, text[start:stop].lower().split()))
            start = stop
        return total


@lru_cache(maxsize=4)
def whole_tokens(tokenizer_json: str) -> dict[str, int]:
    """Vocabulary strings that, standing alone as a pre-token, merge into one token.

    A string is listed only if the pattern keeps it in one piece and the
    merges end in a single token.
    """
    model = load(tokenizer_json).model
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    ending = json.loads(tokenizer_json)["model"]["end_of_word_suffix"] or ""
    proven = {}
    for entry in json.loads(tokenizer_json)["model"]["vocab"]:
        if not entry.endswith(ending) or not all(c in byte_of for c in entry[: len(entry) - len(ending)]):
            continue
        letters = entry[: len(entry) - len(ending)]
        try:
            word = bytes(byte_of[c] for c in letters).decode()
        except UnicodeDecodeError:
            continue
        if word and PRE_TOKEN.findall(word) == [word] and len(model.tokenize(letters)) == 1:
            proven[word] = 1
    return proven


@lru_cache(maxsize=4)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def token_counts(
    docs: DataFrame, tokenizer_path: str, text: str = "text", id_column: str = "doc_id", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row per input row, in one pass without a shuffle. A null text counts
    as empty (0 bytes, 0 tokens); repeated rows give repeated results; a null
    id stays null; other columns are not read. An empty table gives no rows.
    ``tokenizer_path`` is a file of the ``tokenizers`` library, read on the
    driver.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counter = _counter(tokenizer_json)
        n_bytes, n_tokens = [], []
        for value in batch["text"]:
            value = value.as_py() or ""
            n_bytes.append(len(value.encode()))
            n_tokens.append(counter.count(value))
        return {
            "n_bytes": pa.array(n_bytes, pa.int64()),
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_()),
        }

    return carry(docs, id_column, text, count, "n_bytes long, n_tokens long, over_limit boolean")
