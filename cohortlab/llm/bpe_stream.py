"""Byte-level BPE as a streaming transducer: encode and decode in constant memory.

Merging looks at a whole pre-token, and a pre-token can be as long as the text
(a file without spaces). Yet the merge list itself bounds how far to the right
a token boundary can depend on: a merge is only prevented by an earlier merge
that takes its right part away, which in turn depends on earlier merges
further right, and so on down the list. ``sufficient_lookahead`` computes the
longest such chain. The encoder merges a window, emits the tokens that end
at least that far before the window's end, and goes on from there.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, which
holds back an unfinished character until the next token completes it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .frames import carry
from .tokenizer_files import Merged, byte_letters, load, read_tokenizer, special_pattern, special_tokens

#: The pattern of byte-level vocabularies for pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Runs of pre-tokens between white space, each with the space before it, or white space alone.
STRETCH = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Separators that only Python takes for white space.
NOT_WHITE = re.compile("[\x1c-\x1f]")
#: White space other than one space or one line end between two words.
UNEVEN = re.compile(r"[^\S \n]|[ \n][ \n]|\A[ \n]\Z|[ \n]\Z")
#: Characters of a text that are encoded at a time.
BLOCK = 1 << 16
#: Bytes of a merged window beyond the lookahead: its tokens up to there are final. At least the longest token.
AHEAD = 4096


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes right of a token can decide where the token ends, for any text.

    A rule (a, b) fails to join a and b if an earlier rule has taken the end
    of b: b itself, or the right part that b was made from, or its right part.
    ``reach[x]`` is how far right of ``x`` the rules seen so far look that
    join ``x`` to something. Letters of byte-level vocabularies are one byte
    each.
    """
    parts: dict[str, str] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        beyond, end = 0, right
        while end:
            beyond = max(beyond, reach.get(end, 0))
            end = parts.get(end, "")
        reach[left] = max(reach.get(left, 0), len(right) + beyond)
        parts.setdefault(left + right, right)
    return max(reach.values(), default=0)


class Transducer:
    """Encodes texts to token ids and decodes ids to text, piece by piece."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.model = load(tokenizer_json).model
        self.letters = byte_letters()
        self.special_ids = special_tokens(tokenizer_json)
        self.specials = special_pattern(self.special_ids)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        size = max([*model["vocab"].values(), *self.special_ids.values()]) + 1
        self.bytes_of: list[bytes] = [b""] * size
        for entry, i in model["vocab"].items():
            self.bytes_of[i] = b"".join(bytes([byte_of[c]]) if c in byte_of else c.encode() for c in entry)
        for entry, i in self.special_ids.items():
            self.bytes_of[i] = entry.encode()
        self.stretches = Merged(self._encode_stretch)
        self.spaced = Merged(lambda word: self._encode_stretch(" " + word))

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's token ids as little-endian unsigned 32-bit integers, in pieces."""
        for i, part in enumerate(self.specials.split(text)):
            if i % 2:
                yield self.special_ids[part].to_bytes(4, "little")
            else:
                yield from self._encode_plain(part)

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            stop = self._stable_cut(text, start + BLOCK)
            yield b"".join(self._encode_block(text[start:stop]))
            start = stop

    def _encode_block(self, block: str) -> Iterator[bytes]:
        if NOT_WHITE.search(block):
            yield from map(self.stretches.__getitem__, PRE_TOKEN.findall(block))
        elif UNEVEN.search(block):
            yield from map(self.stretches.__getitem__, STRETCH.findall(block))
        else:
            for i, line in enumerate(block.split("\n")):
                if i:
                    yield self.stretches["\n"]
                first, *others = line.split(" ")
                if first:
                    yield self.stretches[first]
                yield from map(self.spaced.__getitem__, others)

    @staticmethod
    def _stable_cut(text: str, at: int) -> int:
        """The first place from ``at`` on where a space follows and precedes other characters."""
        while 0 <= (at := text.find(" ", at)) < len(text) - 1:
            if not text[at - 1].isspace() and not text[at + 1].isspace():
                return at
            at += 1
        return len(text)

    def _encode_stretch(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in [stretch] if stretch.isalpha() else PRE_TOKEN.findall(stretch):
            letters = "".join(map(self.letters.__getitem__, piece.encode()))
            ids.extend(self._merge(letters))
        return array("I", ids).tobytes()

    def _merge(self, letters: str) -> Iterator[int]:
        """Merge a pre-token through a window that moves over it; emit a token once nothing to come can change it."""
        start, window = 0, self.lookahead + AHEAD
        while start < len(letters):
            last = start + window >= len(letters)
            stable, done = window - (0 if last else self.lookahead), 0
            for token in self.model.tokenize(letters[start : start + window]):
                if done + len(token.value) > stable:
                    break
                done += len(token.value)
                yield token.id
            start += done

    def decode(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """Text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in pieces:
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(piece, "<u4").tolist())))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> Transducer:
    return Transducer(tokenizer_json)


def _round_trip(codec: Transducer, text: str, keep: list[bytes] | None = None) -> tuple[int, str, str]:
    """Number of tokens, digest of the ids, digest of the decoded text; the ids go to ``keep`` if given."""
    ids, decoded, n = hashlib.sha256(), hashlib.sha256(), 0

    def encoded() -> Iterator[bytes]:
        nonlocal n
        for piece in codec.encode(text):
            ids.update(piece)
            n += len(piece) // 4
            if keep is not None:
                keep.append(piece)
            yield piece

    for out in codec.decode(encoded()):
        decoded.update(out.encode())
    return n, ids.hexdigest(), decoded.hexdigest()


def round_trip_digests(
    docs: DataFrame, tokenizer_path: str, text: str = "text", id_column: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text.

    ``with_ids`` adds the token ids themselves as an array.

    One row per input row, without a shuffle. A null text counts as empty
    (0 tokens, digests of no bytes); repeated rows give repeated results; a
    null id stays null; other columns are not read; an empty table gives no
    rows. Texts of any length are encoded in blocks.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def digest(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = transducer(tokenizer_json)
        n_tokens, ids_sha256, decoded_sha256, ids = [], [], [], []
        for value in batch["text"]:
            keep: list[bytes] | None = [] if with_ids else None
            n, of_ids, of_text = _round_trip(codec, value.as_py() or "", keep)
            n_tokens.append(n)
            ids_sha256.append(of_ids)
            decoded_sha256.append(of_text)
            if keep is not None:
                ids.append(np.frombuffer(b"".join(keep), "<u4").astype(np.int32))
        return {
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "ids_sha256": pa.array(ids_sha256, pa.string()),
            "decoded_sha256": pa.array(decoded_sha256, pa.string()),
        } | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if with_ids else {})

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return carry(docs, id_column, text, digest, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The token ids of every document as an array, for writing tokenized corpora.

    A null text gives an empty array; the other cases are those of
    ``round_trip_digests``.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = transducer(tokenizer_json)
        rows = [np.frombuffer(b"".join(codec.encode(v.as_py() or "")), "<u4").astype(np.int32) for v in batch["text"]]
        return {"ids": pa.array(rows, pa.list_(pa.int32()))}

    return carry(docs, id_column, text, encode, "ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", id_column: str = "doc_id") -> DataFrame:
    """Texts of arrays of token ids, the inverse of ``encode_documents``; null ids give a null text."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructType

    tokenizer_json = read_tokenizer(tokenizer_path)
    source = encoded.select(F.col(id_column).alias("id"), F.col(ids).cast("array<int>").alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = transducer(tokenizer_json)
        for batch in batches:
            texts = [
                None if v.as_py() is None else "".join(codec.decode([np.array(v.as_py(), "<u4").tobytes()]))
                for v in batch["ids"]
            ]
            yield pa.RecordBatch.from_pydict({id_column: batch["id"], "text": pa.array(texts, pa.string())})

    return source.mapInArrow(decode, StructType().add(id_column, source.schema["id"].dataType).add("text", StringType()))
