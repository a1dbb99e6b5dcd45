"""Byte strings that an earlier document already has, found with suffix arrays.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller id. A count-min sketch first tells which places can
share a string with another place at all. Around each of them, the strings
that have the same anchor (the 32 bytes with the least hash inside the string)
form a context. Equal strings have equal anchors, so all contexts of an anchor
meet in one task. There a suffix array of the different contexts brings equal
strings side by side, and the smallest id among them is the document that
keeps the string. Only that document is told; wherever a suspected string is not
reported as kept, it is removed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import words as W
from .frames import pieces
from .substring_dedup import Slice, build_sketch, windowed
from .suffix_order import ranges, suffix_order

#: Bytes in a string.
LENGTH = 50
#: Bytes in an anchor. Shorter ones are fewer, but everyday phrases fill them.
ANCHOR = 32
#: Contexts that share a suffix array; equal strings of several arrays are brought together afterwards.
TOGETHER = 16
#: Contexts that are worked on at a time.
BLOCK = 10_000
#: Documents whose contexts are gathered, reduced and packed together.
GATHERED = 3000

_BYTE = W.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def by_bytes(texts: W.Texts) -> tuple[W.Words, np.ndarray]:
    """Every byte as a unit of its own."""
    n = np.arange(len(texts.data) + 1)
    return W.Words(n[:-1], n[1:], texts.offsets), _BYTE[texts.data]


def _whole(strings: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each context, from the hashes of its first and last string and its length."""
    return W.mix(strings[begin] * np.uint64(0x5851F42D4C957F2D) + strings[end] + (end - begin).astype(np.uint64))


def _contexts(s: Slice, repeated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Suspected contexts of a slice: anchor, first and last string, hash of the whole context."""
    first = np.flatnonzero(np.diff(s.anchor_of, prepend=-1))
    last = np.append(first[1:], len(s.anchor_of))[repeated] - 1
    begin, end = s.starts[first[repeated]], s.starts[last] if len(last) else last
    return s.anchors[repeated], begin, end, _whole(W.run_hashes(s.hashes, LENGTH), begin, end)


@dataclass
class Contexts:
    """Contexts with their anchors, hashes and the smallest id known to have each."""

    anchor: np.ndarray
    whole: np.ndarray
    id: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def take(self, rows: np.ndarray) -> Contexts:
        size = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = np.empty(offsets[-1], np.uint8)
        for at in range(0, len(rows), 1 << 14):  # places take eight times the memory of the bytes
            part = slice(at, at + (1 << 14))
            data[offsets[at] : offsets[min(at + (1 << 14), len(rows))]] = self.data[ranges(self.offsets[rows[part]], size[part])]
        return Contexts(self.anchor[rows], self.whole[rows], self.id[rows], offsets, data)

    def distinct(self) -> Contexts:
        """One of each context, with its smallest id, sorted by anchor."""
        by = np.lexsort((self.id, self.whole, self.anchor))
        anchor, whole = self.anchor[by], self.whole[by]
        new = np.ones(len(by), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
        return self.take(by[new])

    def pack(self) -> bytes:
        """All of it compressed, but for the hashes, which the bytes give again; neighbours share an anchor."""
        size = np.diff(self.offsets).astype(np.uint8)
        columns = [np.diff(self.anchor, prepend=np.uint64(0)), self.id]
        planes = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 8).T) for c in columns]
        return zlib.compress(b"".join(x.tobytes() for x in [*planes, size, self.data]), 1)

    @staticmethod
    def unpack(n: int, packed: bytes) -> Contexts:
        data = np.frombuffer(zlib.decompress(packed), np.uint8)
        anchor, ids = (
            np.ascontiguousarray(data[8 * n * i : 8 * n * (i + 1)].reshape(8, -1).T).view(np.uint64).reshape(-1)
            for i in range(2)
        )
        offsets = np.concatenate([[0], np.cumsum(data[16 * n : 17 * n].astype(np.int64))])
        data = data[17 * n :]
        whole = _whole(W.run_hashes(_BYTE[data], LENGTH), offsets[:-1], offsets[1:] - LENGTH)
        return Contexts(np.cumsum(anchor, dtype=np.uint64), whole, ids.view(np.int64), offsets, data)

    @staticmethod
    def join(parts: list[Contexts]) -> Contexts:
        size = np.concatenate([np.diff(p.offsets) for p in parts])
        column = lambda name: np.concatenate([getattr(p, name) for p in parts])
        return Contexts(column("anchor"), column("whole"), column("id"), np.concatenate([[0], np.cumsum(size)]), column("data"))


def _gather(sketch: Broadcast, shards: int):
    """Distinct suspected contexts of some documents at a time, packed by shard (a range of anchors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, GATHERED):
            ids, parts = batch["id"].to_numpy(), []
            for s in windowed(batch["text"], LENGTH, by_bytes, ANCHOR, unit_bytes=1):
                if not len(s.starts):
                    continue
                anchor, begin, end, whole = _contexts(s, sketch.value.repeated(s.anchors))
                own = ids[s.texts.first_row + np.searchsorted(s.texts.offsets, begin, "right") - 1]
                size = end - begin + LENGTH
                data = s.texts.data[ranges(begin, size)]
                parts.append(Contexts(anchor, whole, own, np.concatenate([[0], np.cumsum(size)]), data))
            if not parts:
                continue
            found = Contexts.join(parts).distinct()
            shard = (found.anchor >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            full, first, count = np.unique(shard, return_index=True, return_counts=True)
            packed = [found.take(np.arange(a, a + n)).pack() for a, n in zip(first, count, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(full.astype(np.int32)), "n": pa.array(count.astype(np.int32)), "packed": pa.array(packed, pa.binary())
            })

    return run


def _keepers(table: pa.Table) -> pa.Table:
    """Which strings of the contexts of a shard are kept, and by which document."""
    parts = [Contexts.unpack(n.as_py(), p.as_py()) for n, p in zip(table["n"], table["packed"], strict=True)]
    found = Contexts.join(parts).distinct()
    kept, at = np.zeros(len(found.id), np.int64), 0
    while at < len(kept):
        to = min(at + BLOCK, len(kept)) - 1
        to = int(np.searchsorted(found.anchor, found.anchor[to], "right"))  # no anchor is divided
        kept[at:to] = _kept_strings(found.take(np.arange(at, to)))
        at = to
    some = kept > 0
    return pa.table({
        "id": pa.array(found.id[some]), "whole": pa.array(found.whole[some].view(np.int64)), "kept": pa.array(kept[some])
    })


def _kept_strings(found: Contexts) -> np.ndarray:
    """One bit for each string of a context: whether no context of the anchor has it with a smaller id."""
    anchor, ids, offsets, data = found.anchor, found.id, found.offsets, found.data
    size = np.diff(offsets)
    kept = (1 << (size - LENGTH + 1)) - 1
    start = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    count = np.diff(np.append(start, len(anchor)))
    shared = np.repeat(count > 1, count)
    if not shared.any():
        return kept
    which = np.flatnonzero(shared)
    group = np.repeat(np.arange(len(start)), count)[which]
    within = (np.arange(len(anchor)) - np.repeat(start, count))[which]
    # Contexts one after the other, each followed by 1, the last of a suffix array by 0.
    length = size[which] + 1
    at = np.cumsum(length) - length
    letters = np.ones(length.sum(), np.int64)
    letters[ranges(at, size[which])] = data[ranges(offsets[which], size[which])].astype(np.int64) + 2
    opens = np.flatnonzero(within % TOGETHER == 0)
    first = np.append(at[opens], len(letters))
    letters[first[1:] - 1] = 0
    order = suffix_order(letters, first)

    owner = np.repeat(np.arange(len(which)), length)
    order = order[order - at[owner[order]] <= size[which][owner[order]] - LENGTH]
    text = np.lib.stride_tricks.sliding_window_view((letters - 2).astype(np.uint8), LENGTH)[order]
    array = np.searchsorted(first, order, "right")
    new = np.ones(len(order), bool)
    new[1:] = (array[1:] != array[:-1]) | (text[1:] != text[:-1]).any(axis=1)
    begin = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[which][owner[order]], begin)
    several = np.flatnonzero((count > TOGETHER)[group[owner[order[begin]]]])
    if len(several):  # anchors whose contexts fill more than one suffix array
        key = np.empty((len(several), 8 + LENGTH), np.uint8)
        key[:, :8] = group[owner[order[begin[several]]]].astype("<u8").view(np.uint8).reshape(-1, 8)
        key[:, 8:] = text[begin[several]]
        _, same = np.unique(key.view(f"V{8 + LENGTH}").reshape(-1), return_inverse=True)
        over_all = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(over_all, same, least[several])
        least[several] = over_all[same]
    least = np.repeat(least, np.diff(np.append(begin, len(order))))
    keeps = order[least >= ids[which][owner[order]]]
    bits = np.bincount(owner[keeps], 2.0 ** (keeps - at[owner[keeps]]), len(which))
    kept[which] = bits.astype(np.int64)
    return kept


def _removed(s: Slice, sketch: Broadcast, told: pa.Array) -> np.ndarray:
    """Whether each byte of the slice lies in a string that an earlier document has."""
    change = np.zeros(len(s.texts.data) + 1, np.int64)
    if not len(s.starts):
        return change[:-1] > 0
    _, begin, end, whole = _contexts(s, sketch.value.repeated(s.anchors))
    text = np.searchsorted(s.texts.offsets, begin, "right") - 1
    marked = W.mix(whole + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    told = told.slice(s.texts.first_row, len(s.texts))
    owner = np.repeat(np.arange(len(told)), told.value_lengths().fill_null(0).to_numpy())
    told = told.flatten()
    known = W.mix(told.field("whole").to_numpy().view(np.uint64) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by = np.argsort(known)
    known, kept = known[by], told.field("kept").to_numpy()[by]
    bits = np.zeros(len(marked), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, marked), len(known) - 1)
        bits = np.where(known[at] == marked, kept[at], 0)
    strings = ranges(begin, end - begin + 1)
    place = strings - np.repeat(begin, end - begin + 1)
    gone = strings[(np.repeat(bits, end - begin + 1) >> place & 1) == 0]
    change[gone] += 1
    change[gone + LENGTH] -= 1
    return np.cumsum(change)[:-1] > 0


def repeated_bytes(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the remaining bytes.

    One row per input row; ids are integers. A null text is empty. A missing
    id is later than all others; rows with equal ids take nothing from each
    other; texts under 50 bytes keep everything; other columns are not read; an
    empty table gives no rows.
    """
    last = (1 << 63) - 1
    source = docs.select(
        F.col(id_column).cast("long").alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    sketch = build_sketch(source.select("text"), LENGTH, by_bytes, ANCHOR, unit_bytes=1)
    # Several shards for each task, so that a task holds a small part of the contexts at a time.
    shards = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = (
        source.select("id", "text")
        .mapInArrow(_gather(sketch, shards), "shard int, n int, packed binary")
        .groupBy("shard").applyInArrow(_keepers, "id long, whole long, kept long")
        .groupBy("id").agg(F.collect_list(F.struct("whole", "kept")).alias("told"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, removed, spans, digests = [], [], [], []
            for s in windowed(batch["text"], LENGTH, by_bytes, ANCHOR, unit_bytes=1):
                gone, at = _removed(s, sketch, batch["told"]), s.texts.offsets
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = at[1:-1][at[1:-1] < len(gone)]
                opens[edges] = gone[edges]
                total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
                sizes.append(np.diff(at))
                removed.append(total(gone))
                spans.append(total(opens))
                rest, ends = s.texts.data[~gone], np.cumsum(sizes[-1] - removed[-1])
                digests += [hashlib.sha256(part).hexdigest() for part in np.split(rest, ends[:-1])]
            yield pa.RecordBatch.from_pydict({
                id_column: batch["row"], "n_bytes": pa.array(np.concatenate(sizes)),
                "n_removed": pa.array(np.concatenate(removed)), "n_spans": pa.array(np.concatenate(spans)),
                "kept_sha256": pa.array(digests, pa.string()),
            })

    schema = T.StructType([T.StructField(id_column, T.LongType())])
    for field in T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string"):
        schema = schema.add(field)
    return source.join(kept, "id", "left").select("row", "text", "told").mapInArrow(run, schema)
