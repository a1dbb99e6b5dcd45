"""Benchmark items that occur in training documents, as a prefix-filtered set join.

A benchmark item is looked for through its windows of consecutive words. A
document that contains a window contains every shingle of it, so it is enough
to look for the rarest one. Documents are joined with those rarest shingles
only; the place of a match tells where the window would start, which must lie
inside the document, and then every word of the window is compared.

Benchmarks are small beside the corpus, but not without bound: their distinct
windows are found on Spark, where copies of an item fall together, and indexed in
blocks of limited size, each of which is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from . import words as W
from .frames import pieces

#: Words in a window; a shorter item is one window.
WINDOW = 13
#: Words in a shingle; shorter windows are one shingle.
SHINGLE = 3
#: Windows that are indexed, sent to the executors and searched at a time.
BLOCK = 1 << 19
#: A document counts as contaminated from this part of its words on (1 in ...).
LEAST_PART = 20


def _hashed(column: pa.Array) -> Iterator[tuple[W.Texts, W.Words, np.ndarray]]:
    """Words of ASCII letters, digits and all of non-ASCII, in lower case, with their hashes."""
    for texts in W.slices(column):
        data = W.LOWER[texts.data]
        words = W.find_words(texts, W.ALNUM)
        yield texts, words, W.word_hashes(data, words, W.ALNUM)


@dataclass
class Windows:
    """Distinct windows of a block of benchmark items."""

    words: np.ndarray  # word hashes, one row of WINDOW for each window, zeros after short ones
    lengths: np.ndarray
    items: list[list[str]]  # ids of the items that have the window
    key: np.ndarray | None = None  # the shingle by which each window is looked up
    offset: np.ndarray | None = None  # and its place in the window

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shingles of all windows: window, place, hash."""
        found = []
        for size in np.unique(self.lengths):
            which = np.flatnonzero(self.lengths == size)
            width = min(SHINGLE, int(size))
            for place in range(int(size) - width + 1):
                part = self.words[which, place : place + width]
                found.append((which, np.full(len(which), place), W.run_hashes(part.reshape(-1), width)[::width]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def look_up_by(self, counts: dict[int, int]) -> Windows:
        """Choose the rarest shingle of every window, given how often each occurs in the documents."""
        window, place, shingle = self.shingles()
        often = np.array([counts.get(int(h), 0) for h in shingle.view(np.int64)])
        order = np.lexsort((place, shingle, often, window))
        first = order[np.unique(window[order], return_index=True)[1]]
        by_key = first[np.argsort(shingle[first], kind="stable")]
        which = window[by_key]
        return Windows(
            self.words[which], self.lengths[which], [self.items[i] for i in which], shingle[by_key], place[by_key]
        )

    @cached_property
    def maybe(self) -> np.ndarray:
        """Top bits of the keys, for a fast first look."""
        bits = np.zeros(1 << 20, bool)
        bits[self.key >> np.uint64(44)] = True
        return bits

    def occurrences(self, words: W.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence in a slice of documents."""
        starts, windows = [], []
        text = words.text_of()
        for width in range(1, SHINGLE + 1):
            if not (np.minimum(self.lengths, SHINGLE) == width).any():
                continue
            runs = W.run_hashes(hashes, width)
            at = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
            low, high = np.searchsorted(self.key, runs[at], "left"), np.searchsorted(self.key, runs[at], "right")
            n = high - low
            at = np.repeat(at, n)
            window = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            start, length = at - self.offset[window], self.lengths[window]
            inside = (start >= 0) & (start + length <= len(hashes)) & (np.minimum(length, SHINGLE) == width)
            start, window, length = start[inside], window[inside], length[inside]
            inside = text[start] == text[start + length - 1]
            start, window, length = start[inside], window[inside], length[inside]
            for i in range(WINDOW):
                here = np.minimum(start + i, len(hashes) - 1)
                same = (hashes[here] == self.words[window, i]) | (i >= length)
                start, window, length = start[same], window[same], length[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of items (id, text): hashes of their words, and the ids that have each (window, ids)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for texts, words, hashes in _hashed(batch["text"]):
                windows, rows = [], []
                for i in range(len(texts)):
                    own = hashes[words.first[i] : words.first[i + 1]]
                    if len(own):
                        cuts = np.lib.stride_tricks.sliding_window_view(own, min(WINDOW, len(own)))
                        windows += [w.tobytes() for w in cuts]
                        rows += [texts.first_row + i] * len(cuts)
                yield pa.RecordBatch.from_pydict({
                    "window": pa.array(windows, pa.binary()), "id": batch["id"].take(pa.array(rows, pa.int64()))
                })

    found = items.mapInArrow(cut, "window binary, id string").distinct()
    return found.groupBy("window").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def windows_of(rows: list[Row]) -> Windows | None:
    """Windows (window, ids) as a search takes them; None if there are none."""
    if not rows:
        return None
    matrix = np.zeros((len(rows), WINDOW), np.uint64)
    lengths = np.array([len(row.window) // 8 for row in rows])
    for i, row in enumerate(rows):
        matrix[i, : lengths[i]] = np.frombuffer(row.window, np.uint64)
    return Windows(matrix, lengths, [row.ids for row in rows])


def shingle_counts(texts: DataFrame, windows: Windows) -> dict[int, int]:
    """How often the shingles of the windows occur in all texts (column ``text``)."""
    wanted = np.unique(windows.shingles()[2])
    widths = np.unique(np.minimum(windows.lengths, SHINGLE)).tolist()
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        maybe = np.zeros(1 << 20, bool)
        maybe[wanted >> np.uint64(44)] = True
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, _, hashes in _hashed(batch["text"]):
                for width in widths:
                    runs = W.run_hashes(hashes, width)
                    runs = runs[maybe[runs >> np.uint64(44)]]
                    at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                    counts += np.bincount(at[wanted[at] == runs], minlength=len(wanted))
        seen = counts > 0
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(wanted[seen].view(np.int64)), "n": pa.array(counts[seen])})

    counted = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {row.shingle: row.n for row in counted.collect()}


def _search(rows: DataFrame, index: Broadcast) -> DataFrame:
    """Add the occurrences of one block of windows to ``hit`` (word numbers) and ``items`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, hits, items = [], batch["hit"].to_pylist(), batch["items"].to_pylist()
            for texts, words, hashes in _hashed(batch["text"]):
                n_words.append(np.diff(words.first))
                if index.value is None:
                    continue
                start, window = index.value.occurrences(words, hashes)
                row = np.searchsorted(words.first, start, "right") - 1
                for i in np.unique(row).tolist():
                    own = row == i
                    at, length = start[own] - words.first[i], index.value.lengths[window[own]]
                    change = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.subtract.at(change, at + length, 1)
                    i_row = texts.first_row + i
                    hits[i_row] = np.union1d(hits[i_row], np.flatnonzero(np.cumsum(change))).astype(np.int32).tolist()
                    items[i_row] = sorted({*items[i_row], *(x for w in np.unique(window[own]) for x in index.value.items[w])})
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "text": batch["text"], "n_words": pa.array(np.concatenate(n_words).astype(np.int64)),
                "hit": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string())),
            })

    return rows.mapInArrow(run, rows.schema)


def _searched(
    docs: DataFrame, benchmark: DataFrame, carried: Column, text: str, item_id: str, item_text: str
) -> DataFrame:
    rows = docs.select(
        carried.alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"),
    )
    texts = rows.select("text")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    found = materialize(item_windows(items))
    blocks = 1 + found.count() // BLOCK
    for block in range(blocks):
        windows = windows_of(found.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect())
        if windows is not None:
            windows = windows.look_up_by(shingle_counts(texts, windows))
        if block:
            rows = materialize(rows)
        rows = _search(rows, docs.sparkSession.sparkContext.broadcast(windows))
    return rows


def _contaminated() -> Column:
    return (F.size("hit") > 0) & (F.size("hit") * LEAST_PART >= F.col("n_words"))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items they come from.

    One row per document row. Null texts and items have no words; an item
    without words never occurs. Repeated documents give repeated results,
    repeated items count once; an item without an id marks words but is not
    listed. Other columns are not read; an empty table on either side
    gives no rows or no hits.
    """
    found = _searched(docs, benchmark, F.col(id_column), text, item_id, item_text)
    return found.select(
        F.col("row").alias(id_column),
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    return _searched(docs, benchmark, F.struct("*"), text, item_id, item_text).filter(~_contaminated()).select("row.*")
