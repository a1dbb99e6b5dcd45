"""Words, word windows and their hashes for whole Arrow batches of text.

Python tasks of this package read Arrow batches. Working word by word in
Python would cost more than the rest of a job, so these helpers look at the
UTF-8 bytes of many texts at once with NumPy: where words start and end, a
64-bit hash of every word, and a 64-bit hash of every run of ``k`` words.
Texts are handled in small slices, so memory stays bounded
whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice holds (a longer text is a slice of its own); arrays over them fit a core's cache.
SLICE_BYTES = 1 << 18
#: Bytes hashed at a time inside a slice.
_HASH_BYTES = 1 << 16

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64

#: Byte -> whether it belongs to a word, when words are separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Byte -> whether it belongs to a word, when words are ASCII letters and digits and all of non-ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Byte -> byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Texts:
    """Texts ``first_row`` .. of a batch: their bytes, and where each text starts in them."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a slice: byte ranges, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are texts

    def text_of(self) -> np.ndarray:
        """The index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, everything[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(texts: Texts, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Byte ranges of all words; a word never runs from one text into the next."""
    inside = is_word[texts.data]
    n = len(inside)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    cut = edges[(edges > 0) & (edges < n)]
    begins[cut] = inside[cut]
    stops[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    x ^= x >> np.uint64(32)
    x *= _MIX_B
    x ^= x >> np.uint64(29)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(_HASH_BYTES + 1, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    if not _TABLES:
        _TABLES["up"] = _powers(_BASE)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64))
        _TABLES["byte"] = mix((np.arange(1, 257, dtype=np.uint64)) * _MIX_A)
    return _TABLES


def word_hashes(data: np.ndarray, words: Words, is_word: np.ndarray = NOT_SPACE) -> np.ndarray:
    """A 64-bit hash of every word's bytes.

    Each byte counts with a power of an odd base; the sum over a word is
    divided by the power at its start, so equal words get equal hashes
    wherever they stand.
    """
    t = _tables()
    byte = np.where(is_word, t["byte"], np.uint64(0))
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        start = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, start + _HASH_BYTES, "right")))
        if words.ends[j - 1] - start > _HASH_BYTES:  # one word longer than a hashing step
            out[i] = _long_word(data[start : words.ends[i]], byte)
        else:
            value = byte[data[start : words.ends[j - 1]]]
            value *= t["up"][: len(value)]
            at = words.starts[i:j] - start
            out[i:j] = np.add.reduceat(value, at) * t["down"][at]
        i = j
    out += (words.ends - words.starts).astype(np.uint64) * _MIX_A
    return mix(out)


def _long_word(data: np.ndarray, byte: np.ndarray) -> np.uint64:
    t, total, scale = _tables(), 0, 1
    for at in range(0, len(data), _HASH_BYTES):
        part = byte[data[at : at + _HASH_BYTES]]
        total += int((part * t["up"][: len(part)]).sum()) * scale
        scale = scale * pow(_BASE, _HASH_BYTES, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def run_hashes(items: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every run of ``k`` consecutive hashes (``len(items) - k + 1`` of them).

    Runs of doubled length are joined from two halves; the last step joins
    two overlapping runs that together cover ``k`` items.
    """
    if len(items) < k:
        return np.zeros(0, np.uint64)
    run, length = items, 1
    while length < k:
        step = min(length, k - length)
        run = mix(run[:-step] * _MIX_A + run[step:])
        length += step
    return run


def run_minima(values: np.ndarray, k: int) -> np.ndarray:
    """The least of every ``k`` consecutive values."""
    run, length = values, 1
    while length < k:
        step = min(length, k - length)
        run = np.minimum(run[:-step], run[step:])
        length += step
    return run


def whole_runs(words: Words, k: int) -> np.ndarray:
    """Whether the run of ``k`` words that starts at each position stays inside one text."""
    text = words.text_of()
    return text[: max(0, len(text) - k + 1)] == text[k - 1 :]
