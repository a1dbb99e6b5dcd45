"""Phrases whose words belong together, mined from a whole corpus.

Phrases are counted length by length. A phrase can only be frequent if the
phrase without its last word and the one without its first word are, so each pass
leaves out what the pass before has ruled out: a bitmap of frequent phrases
travels to the tasks. It may let others through, which the exact counts drop later.

Inside a task, a phrase is a pair: all but its last word, and the last word. Both
are ranked by frequency in the corpus, and the ranks cut the pairs into tiles. Common
words fill their tiles, so these are counted by direct address, one cell for
each pair. The pairs of other tiles, and those of parts without a rank, are
sorted and counted as coordinates. Frequent phrases are ranked anew for the next
length. Spark adds up the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from . import words as W
from .frames import pieces

#: A phrase has to occur this often.
MIN_COUNT = 30
#: Words of the longest phrases.
LONGEST = 4
#: Phrases returned for each language.
TOP = 2000
#: A phrase is dropped if a longer one around it has this share of its count, in per cent.
ABSORBED = 80

#: Most frequent words or phrases that get a rank.
RANKS = 1 << 15
_SLOTS = 1 << 19
#: Ranks along each side of a tile.
TILE = 1 << 10
#: Pairs that a tile needs to be counted cell by cell.
FULL = 1 << 16
#: Pairs or words that a task gathers before it hands on their counts.
GATHER = 1 << 19
#: Bits of the largest bitmap of frequent phrases.
MAX_BITS = 1 << 29

#: Bytes that end a piece of text; phrases never run over one.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
IN_WORD = ~BREAKS
IN_WORD[[0x20, 0x09]] = False


class Ranks:
    """Direct-address table from the hashes of the most frequent units to their ranks.

    Where two of them share a slot, the more frequent one has it; the other goes without a rank.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.ranks = np.full(_SLOTS, -1, np.int32)
        slots = hashes[::-1] & np.uint64(_SLOTS - 1)
        self.keys[slots] = hashes[::-1]
        self.ranks[slots] = np.arange(len(hashes), dtype=np.int32)[::-1]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & np.uint64(_SLOTS - 1)
        return np.where(self.keys[slots] == hashes, self.ranks[slots], -1)


@dataclass
class Bitmap:
    """Which hashes may be those of frequent phrases."""

    packed: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.packed) - 1)
        return (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of all but its last word and of its last word."""
    return W.mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


@dataclass
class _Slice:
    data: np.ndarray  # lower-cased bytes
    words: W.Words
    hashes: np.ndarray  # of each word in its language
    pieces: np.ndarray  # number of the piece that each word stands in
    languages: np.ndarray  # row of each word's text


def _slices(batch: pa.RecordBatch) -> Iterator[_Slice]:
    names = batch["lang"].to_pylist()
    salt = {n: int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in set(names)}
    salts = np.array([salt[n] for n in names], np.uint64)
    for texts in W.slices(batch["text"]):
        texts.data = W.LOWER[texts.data]
        words = W.find_words(texts, IN_WORD)
        text = words.text_of()
        breaks = np.cumsum(BREAKS[texts.data], dtype=np.int64)
        hashes = W.word_hashes(texts.data, words, IN_WORD)
        yield _Slice(texts.data, words, W.mix(hashes + salts[texts.first_row + text]), breaks[words.starts] + text, texts.first_row + text)


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The strings at the given byte ranges."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count of every word per language (hash, lang, word, n), and of all words together (without hash and word)."""
    names = ["hash", "lang", "word", "n"]

    def handed_on(parts: list[tuple]) -> pa.RecordBatch:
        hashes, counts = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        n = np.bincount(inverse, weights=counts).astype(np.int64)
        languages, words = (pa.concat_arrays([part[i] for part in parts]).take(pa.array(first)) for i in (2, 3))
        return pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), languages, words, pa.array(n)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered, totals = [], 0, {}
        for batch in pieces(batches):
            for s in _slices(batch):
                if not len(s.hashes):
                    continue
                unique, first, counts = np.unique(s.hashes, return_index=True, return_counts=True)
                languages = batch["lang"].take(pa.array(s.languages[first]))
                parts.append((unique, counts, languages, _cut_out(s.data, s.words.starts[first], s.words.ends[first])))
                for row, n in zip(*np.unique(s.languages, return_counts=True), strict=True):
                    name = batch["lang"][row].as_py()
                    totals[name] = totals.get(name, 0) + int(n)
                gathered += len(unique)
                if gathered > GATHER // 2:
                    yield handed_on(parts)
                    parts, gathered = [], 0
        if parts:
            yield handed_on(parts)
        if totals:
            none = [None] * len(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(none, pa.int64()), pa.array(totals, pa.string()), pa.array(none, pa.string()), pa.array(totals.values(), pa.int64())],
                names,
            )

    return docs.mapInArrow(count, "hash long, lang string, word string, n long").groupBy("hash", "lang", "word").agg(
        F.sum("n").alias("n")
    )


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Ranks, rights: Ranks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs and how often each occurs: full tiles by cell, the rest as sorted coordinates."""
    row, column = lefts.of(left), rights.of(right)
    side = RANKS // TILE
    tiles = np.where((row >= 0) & (column >= 0), row // TILE * side + column // TILE, side * side)
    sizes = np.bincount(tiles, minlength=side * side + 1)
    full = sizes >= FULL
    full[-1] = False
    found = []
    for tile in np.flatnonzero(full):
        inside = tiles == tile
        cells = np.bincount(row[inside] % TILE * TILE + column[inside] % TILE, minlength=TILE * TILE)
        some = np.flatnonzero(cells)
        found.append((lefts.hashes[tile // side * TILE + some // TILE], rights.hashes[tile % side * TILE + some % TILE], cells[some]))
    rest = ~full[tiles]
    left, right = left[rest], right[rest]
    order = np.argsort(joined(left, right))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    starts = np.flatnonzero(new)
    found.append((left[starts], right[starts], np.diff(starts, append=len(left))))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _phrase_counts(docs: DataFrame, length: int, frequent: Broadcast, lefts: Broadcast, rights: Broadcast) -> DataFrame:
    """Counts of the phrases of ``length`` words that may be frequent (left, right, n), by the hashes of their parts."""

    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right = (np.concatenate(p) for p in zip(*parts, strict=True))
        left, right, n = count_pairs(left, right, lefts.value, rights.value)
        return pa.RecordBatch.from_pydict(
            {"left": pa.array(left.view(np.int64)), "right": pa.array(right.view(np.int64)), "n": pa.array(n.astype(np.int64))}
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in pieces(batches):
            for s in _slices(batch):
                if len(s.hashes) < length:
                    continue
                start = s.hashes  # of the phrases with all words but the last
                for k in range(1, length - 1):
                    start = joined(start[:-1], s.hashes[k:])
                known = frequent.value.has(start)
                at = np.flatnonzero(known[:-1] & known[1:] & (s.pieces[: 1 - length] == s.pieces[length - 1 :]))
                parts.append((start[at], s.hashes[at + length - 1]))
                gathered += len(at)
                if gathered > GATHER:
                    yield counted(parts)
                    parts, gathered = [], 0
        if gathered:
            yield counted(parts)

    return docs.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def _bitmap(units: DataFrame) -> Bitmap:
    """The hashes of all frequent units as a bitmap that grows with their number, up to ``MAX_BITS``."""
    bits = 1 << 20
    number = units.count()
    while bits < min(32 * number, MAX_BITS):
        bits *= 2
    place = F.pmod("hash", F.lit(bits)) + 1
    rows = units.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    packed = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        at = (row.bucket - 1) * len(part)
        packed[at : at + len(part)] = part
    return Bitmap(packed)


def _ranks(units: DataFrame) -> Ranks:
    top = units.orderBy(F.desc("n"), "hash").limit(RANKS).select("hash").collect()
    return Ranks(np.array([row.hash for row in top], np.int64).view(np.uint64))


def _with_hash(counts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[name].to_numpy().view(np.uint64) for name in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *batch.columns], ["hash", *batch.schema.names])

    return counts.mapInArrow(run, "hash long, left long, right long, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Every frequent word and phrase (lang, phrase, words, n), and the number of words per language (lang, n).

    ``docs`` has the columns lang and text, without nulls.
    """
    counts = materialize(_word_counts(docs).filter((F.col("n") >= min_count) | F.col("word").isNull()))
    words = counts.filter("word is not null").select("hash", "lang", F.col("word").alias("phrase"), "n")
    totals = counts.filter("word is null").select("lang", "n")
    context = docs.sparkSession.sparkContext
    rights = context.broadcast(_ranks(words))
    found = [words.withColumn("words", F.lit(1))]
    lefts, units = rights, words
    for length in range(2, longest + 1):
        known = context.broadcast(_bitmap(units))
        counted = _phrase_counts(docs, length, known, lefts, rights).filter(F.col("n") >= min_count)
        units = materialize(
            _with_hash(counted)
            .join(units.select(F.col("hash").alias("left"), "lang", F.col("phrase").alias("start")), "left")
            .join(words.select(F.col("hash").alias("right"), F.col("phrase").alias("end")), "right")
            .select("hash", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n")
        )
        found.append(units.withColumn("words", F.lit(length)))
        if length < longest:
            lefts = context.broadcast(_ranks(units))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("lang", "phrase", "words", "n"), totals


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(38,0)")


def weakest_cuts(phrases: DataFrame, every: DataFrame) -> DataFrame:
    """Score each phrase by the cut that holds it together least: count against the counts of both parts."""
    parts = every.select("lang", "phrase", F.col("n").alias("n"))
    size = F.size("parts")
    cuts = phrases.select("lang", "phrase", "a", F.split("phrase", " ").alias("parts")).select(
        "lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    )
    k = F.col("k")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), k).alias("first"), _part(k + 1, size - k).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    score = F.expr("2000000 * cast(a as decimal(31,0)) div (cast(l as decimal(31,0)) + r)")
    return (
        cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))
    )


def not_absorbed(phrases: DataFrame, share: int = ABSORBED) -> DataFrame:
    """Phrases (lang, phrase, a) without those that mostly occur inside one longer phrase."""
    size = F.size("parts")
    inner = (
        phrases.select("lang", "a", F.split("phrase", " ").alias("parts")).filter(size > 2)
        .select("lang", "a", "parts", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("lang", "a", "parts", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    )
    absorbed = 100 * _exact("around") >= share * _exact("a")
    return phrases.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False))).drop("around")


def collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP
) -> DataFrame:
    """The phrases of each language whose words stick together most, best first.

    Words are compared with A-Z in lower case; phrases never run over punctuation
    (``.,;:!?``) or line ends, and overlapping occurrences count. A phrase of two
    words or more scores two million times its count over the summed counts of
    its parts, at the cut where that is least. Ties go by count, then by the phrase's
    bytes. Null texts are empty, a null language is ``und``, repeated rows
    count each time, and other columns are not read. No frequent phrase, no rows.
    """
    source = docs.select(
        F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    every, totals = frequent_phrases(source, min_count, longest)
    phrases = every.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"))
    scored = weakest_cuts(not_absorbed(phrases), every)
    ranked = scored.selectExpr(
        "*", "cast(row_number() over (partition by lang order by score desc, a desc, phrase) as long) as rank"
    ).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
