"""Passages that occur more than once in a corpus, found by a count-min prefilter.

A window is a run of consecutive words of one document. Counting all windows
of a corpus exactly would shuffle one row for every word. Most windows occur
once, so a first pass counts them in a count-min sketch, which can only
overestimate. Its counters are spread over the executors and grow in number with
the corpus; what travels to the tasks is a bitmap of fixed size, of the counters
that passed one. The second pass groups exactly those windows that the
sketch calls repeated; those which turn out to stand alone are sent back to
their document, and what is left is repeated for certain.

Windows enter the sketch through an anchor: the run of fewer words with the least
hash inside the window. Equal windows have equal anchors at different places,
so an anchor is counted at least as often as its window, while neighbouring
windows mostly share one anchor and the sketch stays sparse.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import words as W
from .frames import pieces

#: Words in a window.
WINDOW = 35
#: Words in an anchor.
ANCHOR = 20
#: Units (words or bytes) in a slice of texts; arrays over them fit a core's cache.
SLICE_UNITS = 1 << 15
#: Bits that tell which counters passed one. Beyond so many counters, several share a bit.
FILTER = 1 << 29
#: Blocks of counters that are merged on their own.
BLOCKS = 1 << 13
#: Counters for each anchor, at least, so that few anchors meet by chance.
ROOM = 32
#: Entries that a task gathers before it hands them on.
_GATHER = 4 << 20


#: Finds what windows consist of: where each unit lies, and its hash.
Units = Callable[[W.Texts], tuple[W.Words, np.ndarray]]


def by_words(texts: W.Texts) -> tuple[W.Words, np.ndarray]:
    """The words of the texts and their hashes."""
    words = W.find_words(texts)
    return words, W.word_hashes(texts.data, words)


@dataclass
class Slice:
    """The windows of a slice of texts: where each starts, and which anchor stands for it."""

    texts: W.Texts
    words: W.Words
    hashes: np.ndarray  # of each word
    starts: np.ndarray  # first word of each window
    anchors: np.ndarray  # hashes of the anchors that stand for any window
    anchor_of: np.ndarray  # index into ``anchors`` for each window


def windowed(
    column: pa.Array, window: int, units: Units = by_words, anchor: int = ANCHOR, unit_bytes: int = 6
) -> Iterator[Slice]:
    """Slices of a text column, cut into windows of ``window`` units each (words, unless told otherwise).

    A unit has about ``unit_bytes``, which decides on the size of the slices.
    """
    length = min(anchor, 1 + 2 * window // 3)
    for texts in W.slices(column, SLICE_UNITS * unit_bytes):
        words, hashes = units(texts)
        starts = np.flatnonzero(W.whole_runs(words, window))
        runs = W.run_hashes(hashes, length)
        # The high half of the hash decides, then the leftmost place.
        places = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
        least = W.run_minima(places, window - length + 1)[starts] & np.uint64(0xFFFFFFFF)
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        yield Slice(texts, words, hashes, starts, runs[least[new].astype(np.int64)], np.cumsum(new) - 1)


def _cells(anchors: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """The counters of each anchor, one in either half; there are a power of two."""
    half = counters // 2
    other = anchors * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(65 - half.bit_length())
    return (anchors & np.uint64(half - 1)).view(np.int64), other.view(np.int64) + half


def _sketch_entries(cells: np.ndarray, width: int) -> pa.RecordBatch:
    """Counted places by block of ``width`` counters; more than two of one place tell nothing more.

    A place is stored as its distance from the one before. The low bytes come first;
    the high ones are mostly zero, so the shuffle's compression takes them away.
    """
    cells = np.sort(cells)
    more = np.zeros(len(cells), bool)
    more[2:] = cells[2:] == cells[:-2]
    cells = cells[~more]
    places = cells & (width - 1)
    first = np.flatnonzero(np.diff(cells - places, prepend=-1))
    steps = np.diff(places, prepend=0)
    steps[first] = places[first]
    used = _place_bytes(width)
    parts = np.split(steps.astype("<u2" if used == 2 else "<u4").view(np.uint8).reshape(len(steps), -1)[:, :used], first[1:])
    return pa.RecordBatch.from_pydict(
        {"block": pa.array(cells[first] // width), "cells": pa.array([p.T.tobytes() for p in parts], pa.binary())}
    )


def _place_bytes(width: int) -> int:
    return max(2, ((width - 1).bit_length() + 7) // 8)


def _passed_one(parts: list[bytes], width: int) -> np.ndarray:
    """Counters of a block that passed one, from the entries of all tasks."""
    places = []
    for part in parts:
        planes = np.frombuffer(part, np.uint8).reshape(_place_bytes(width), -1)
        places.append(np.cumsum(sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))))
    places = np.sort(np.concatenate(places))
    return places[1:][places[1:] == places[:-1]]


def counters_for(texts: DataFrame, anchor_gap: float) -> int:
    """How many counters the texts need, when an anchor comes every ``anchor_gap`` bytes."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = FILTER
    while counters < ROOM * size / anchor_gap and counters < FILTER * BLOCKS // 8:
        counters *= 2
    return counters


def build_sketch(
    texts: DataFrame, window: int = WINDOW, units: Units = by_words, anchor: int = ANCHOR, unit_bytes: int = 6
) -> Broadcast:
    """The merged sketch of all texts (one column ``text``): which counters passed one, packed as bits.

    Tasks count their own part; counters are summed block by block on the
    executors. What reaches the driver has at most ``FILTER`` bits. A unit has
    about ``unit_bytes``, which decides on the number of counters.
    """
    # Of so many runs in a window, the least changes about every half of their number.
    counters = counters_for(texts, unit_bytes * (window - min(anchor, 1 + 2 * window // 3) + 2) / 2)
    width = counters // BLOCKS
    groups = FILTER // width  # blocks whose bits fall together are merged together

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for s in windowed(batch["text"], window, units, anchor, unit_bytes):
                gathered.extend(_cells(s.anchors, counters))
                size += 2 * len(s.anchors)
                if size > _GATHER:
                    yield _sketch_entries(np.concatenate(gathered), width)
                    gathered, size = [], 0
        if size:
            yield _sketch_entries(np.concatenate(gathered), width)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 64):
            bits = []
            for parts in batch["parts"]:
                passed, by_block = np.zeros(width, bool), {}
                for part in parts:
                    by_block.setdefault(part["block"].as_py(), []).append(part["cells"].as_py())
                for own in by_block.values():
                    passed[_passed_one(own, width)] = True
                bits.append(zlib.compress(np.packbits(passed).tobytes(), 1))
            yield pa.RecordBatch.from_pydict({"place": batch["place"], "bits": pa.array(bits, pa.binary())})

    merged = (
        texts.mapInArrow(count, "block long, cells binary")
        .groupBy((F.col("block") % groups).alias("place")).agg(F.collect_list(F.struct("block", "cells")).alias("parts"))
        .mapInArrow(merge, "place long, bits binary")
    )
    parts = [(row.place * width // 8, bytes(row.bits)) for row in merged.collect()]
    return texts.sparkSession.sparkContext.broadcast(Sketch(counters, FILTER, parts))


class Sketch:
    """A merged sketch; the bits are unpacked where they are first looked at."""

    def __init__(self, counters: int, size: int, parts: list[tuple[int, bytes]]):
        self.counters = counters
        self.size = size
        self.parts = parts  # first byte and compressed bits

    @cached_property
    def bits(self) -> np.ndarray:
        bits = np.zeros(self.size // 8, np.uint8)
        for at, packed in self.parts:
            part = np.frombuffer(zlib.decompress(packed), np.uint8)
            bits[at : at + len(part)] = part
        return bits

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Whether each anchor may have been counted more than once."""
        places = (c & (self.size - 1) for c in _cells(anchors, self.counters))
        one, two = (self.bits[c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1 for c in places)
        return (one & two).astype(bool)

    def suspects(self, s: Slice) -> np.ndarray:
        """First words of the windows that the sketch calls repeated."""
        return s.starts[self.repeated(s.anchors)[s.anchor_of]]


def _suspected(texts: DataFrame, sketch: Broadcast, window: int) -> DataFrame:
    """Windows that the sketch calls repeated (hash, more, owner, place).

    ``texts`` has the columns owner (64 bits) and text. Grouped by the 96 bits of
    hash and more, equal windows are already reduced to one row within each task,
    so a passage that a third of all documents share is no burden.
    """

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch["owner"].to_numpy()
            for s in windowed(batch["text"], window):
                at = sketch.value.suspects(s)
                if not len(at):
                    continue
                text = np.searchsorted(s.words.first, at, "right") - 1
                other = W.run_hashes(W.mix(s.hashes + np.uint64(1)), window)
                yield pa.RecordBatch.from_pydict({
                    "hash": pa.array(W.run_hashes(s.hashes, window)[at].view(np.int64)),
                    "more": pa.array((other[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "owner": pa.array(owner[s.texts.first_row + text]),
                    "place": pa.array((at - s.words.first[text]).astype(np.int32)),
                })

    return texts.mapInArrow(suspected, "hash long, more int, owner long, place int")


def lone_suspects(texts: DataFrame, sketch: Broadcast, window: int = WINDOW) -> DataFrame:
    """Windows that the sketch calls repeated but that occur once: (owner, places), by owner."""
    return (
        _suspected(texts, sketch, window)
        .groupBy("hash", "more")
        .agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("owner"), F.min("place").alias("place"))
        .filter("n = 1")
        .groupBy("owner")
        .agg(F.collect_list(F.struct("place", "hash")).alias("lone"))
    )


def first_owners(texts: DataFrame, sketch: Broadcast, window: int = WINDOW) -> DataFrame:
    """For each window that the sketch calls repeated, the smallest owner that has it: (owner, hashes), by owner."""
    return (
        _suspected(texts, sketch, window)
        .groupBy("hash", "more").agg(F.min("owner").alias("owner"))
        .groupBy("owner").agg(F.collect_list("hash").alias("first"))
    )


def _with_lone(docs: DataFrame, text: str, carried: Column, window: int) -> tuple[DataFrame, Broadcast]:
    """Every row (``row``, ``text``) beside the windows of it that only the sketch calls repeated."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(carried.alias("row"), body.alias("text"))
    sketch = build_sketch(source.select("text"), window)
    owned = source.withColumn("owner", F.xxhash64("row", "text"))
    lone = lone_suspects(owned.select("owner", "text"), sketch, window)
    return owned.join(lone, "owner", "left").select("row", "text", "lone"), sketch


def _removed_words(s: Slice, sketch: Sketch, lone: pa.Array, window: int) -> np.ndarray:
    """Whether each word of the slice lies in a window that occurs elsewhere too."""
    at = sketch.suspects(s)
    repeated = np.zeros(len(s.words.starts) + 1, np.int32)
    repeated[at] = 1
    hashes = W.run_hashes(s.hashes, window).view(np.int64)
    for i in range(len(s.texts)):
        alone = lone[s.texts.first_row + i]
        if alone.is_valid:
            place = alone.values.field("place").to_numpy() + s.words.first[i]
            same = hashes[place] == alone.values.field("hash").to_numpy()
            repeated[place[same]] = 0
    return _covered(repeated, window)


def _later_words(s: Slice, sketch: Sketch, first: pa.Array, window: int) -> np.ndarray:
    """Whether each word of the slice lies in a window that occurs earlier too."""
    at = sketch.suspects(s)
    repeated = np.zeros(len(s.words.starts) + 1, np.int32)
    repeated[at] = 1
    hashes = W.run_hashes(s.hashes, window).view(np.int64)[at]
    bounds = np.searchsorted(at, s.words.first)
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = first[s.texts.first_row + i]
        if high > low and own.is_valid:
            different, place = np.unique(hashes[low:high], return_index=True)
            repeated[at[low + place[np.isin(different, own.values.to_numpy())]]] = 0
    return _covered(repeated, window)


def _covered(repeated: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in a window that starts at a marked one."""
    cover = repeated.copy()
    np.subtract.at(cover, np.minimum(np.flatnonzero(repeated) + window, len(repeated) - 1), 1)
    return np.cumsum(cover)[:-1] > 0


def _kept(s: Slice, i: int, removed: np.ndarray) -> bytes:
    """The words of text ``i`` that stay, joined by one space."""
    first, last = s.words.first[i], s.words.first[i + 1]
    if not removed[first:last].any():
        return b" ".join(s.texts.bytes_of(i).split())
    data = s.texts.data
    stay = np.flatnonzero(~removed[first:last]) + first
    return b" ".join([data[a:b].tobytes() for a, b in zip(s.words.starts[stay], s.words.ends[stay], strict=True)])


def repeated_passages(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", window: int = WINDOW
) -> DataFrame:
    """Words of every document, how many lie in repeated windows, and a digest of the others.

    A word is removed if any window of ``window`` words over it starts anywhere
    else too, in the same or another document. One row per input row. A null
    text has no words; texts shorter than a window lose nothing; repeated rows
    repeat each other's windows; a null id stays null; other columns are not
    read; an empty table gives no rows.
    """
    rows, sketch = _with_lone(docs, text, F.col(id_column), window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, n_removed, digests = [], [], []
            for s in windowed(batch["text"], window):
                removed = _removed_words(s, sketch.value, batch["lone"], window)
                total = np.concatenate([[0], np.cumsum(removed)])[s.words.first]
                n_words.append(np.diff(s.words.first))
                n_removed.append(np.diff(total))
                digests += [hashlib.sha256(_kept(s, i, removed)).hexdigest() for i in range(len(s.texts))]
            yield pa.RecordBatch.from_pydict({
                id_column: batch["row"],
                "n_words": pa.array(np.concatenate(n_words).astype(np.int64)),
                "n_removed": pa.array(np.concatenate(n_removed).astype(np.int64)),
                "kept_sha256": pa.array(digests, pa.string()),
            })

    schema = T.StructType([T.StructField(id_column, rows.schema["row"].dataType)])
    for field in T.StructType.fromDDL("n_words long, n_removed long, kept_sha256 string"):
        schema = schema.add(field)
    return rows.mapInArrow(run, schema)


def _cut_out(s: Slice, i: int, removed: np.ndarray) -> str:
    """Text ``i`` without its removed words and the white space after them; the rest stays as it is."""
    first, last = s.words.first[i], s.words.first[i + 1]
    edges = np.flatnonzero(np.diff(removed[first:last], prepend=False, append=False)).reshape(-1, 2) + first
    begin, end = s.texts.offsets[i], s.texts.offsets[i + 1]
    stay, at = [], begin
    for low, high in edges:
        stay.append(s.texts.data[at : s.words.starts[low]].tobytes())
        at = s.words.starts[high] if high < last else end
    stay.append(s.texts.data[at:end].tobytes())
    cut = b"".join(stay).decode()
    return cut.rstrip(" \t\n\v\f\r") if at == end else cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; all rows and columns stay.

    Of every passage, the copy in the document with the smallest id stays, and so do
    white space and line ends around what is cut. Texts without an earlier copy
    stay as they are, null included; a text that is nothing but later copies
    becomes empty. Ids that are no whole numbers are compared by a hash. Rows with
    the same id don't count as earlier than each other.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.struct("*").alias("row"), body.alias("text"), F.col(id_column).alias("id"))
    sketch = build_sketch(source.select("text"), window)
    whole = isinstance(source.schema["id"].dataType, T.IntegralType)
    # Rows without an id come after the others.
    last = F.xxhash64("row").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    order = F.coalesce(F.col("id").cast("long"), last) if whole else F.xxhash64("id", "row")
    owned = source.select("row", "text", order.alias("owner"))
    first = first_owners(owned.select("owner", "text"), sketch, window)
    # The text travels once, inside its row.
    rows = owned.select("owner", "row").join(first, "owner", "left").select("row", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            cut: list[str | None] = []
            for s in windowed(pc.struct_field(batch["row"], text), window):
                removed = _later_words(s, sketch.value, batch["first"], window)
                total = np.concatenate([[0], np.cumsum(removed)])[s.words.first]
                cut += [_cut_out(s, i, removed) if n else None for i, n in enumerate(np.diff(total))]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "cut": pa.array(cut, pa.string())})

    schema = T.StructType([rows.schema["row"]]).add("cut", "string")
    cut = rows.mapInArrow(run, schema)
    return cut.select(F.col("row").withField(text, F.coalesce("cut", F.col("row").getField(text))).alias("row")).select("row.*")
