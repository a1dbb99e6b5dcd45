"""Language-model scores of documents from a word-pair model of the corpus.

The model is a trie of two levels, words and their successors, cut into shards
by the first word and, within a common word, by its successor. Its pointers never decrease and are kept as Elias-Fano
codes; successors are sorted within their context, beside smoothed
probabilities of eight bits. The larger level lies in a memory-mapped file for
as long as its task runs.

The model grows with the corpus, so it is never collected or sent around.
Documents are numbered slice by slice: a slice holds some millions of tokens
as places in its own word list. Every slice sends each word and each pair that
it has once to its shard, together with how often its training documents contain
it. A shard adds these counts up, builds its part of the trie, looks the same
questions up in it, and sends the answers back. A word or pair that fills a third
of the corpus is still one question for each slice. The shards' edges come from a
sample of the pairs, so the successors of such a word fill as many shards as they
need. All of these shards get the word's counts, and each tells its number of
successors there.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lineage import materialize
from . import words as W

#: One document in this many is held out, by the CRC-32 of its id.
HELD_OUT_PART = 10
#: Tokens in a slice (a longer document is a slice of its own).
SLICE_TOKENS = 1 << 20
#: Pairs of each slice, at most about so many, from which the edges of the shards are taken.
SAMPLED = 64
#: Taken off the count of every pair and given to unseen successors of the same word.
DISCOUNT = 0.75
#: Added to every word count, and most steps for each power of ten in which pair probabilities are stored.
ADDED, STEPS = 0.1, 30
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x1D8E4E27C47D124F)


class MonotonePointers:
    """Elias-Fano codes of a sequence that never decreases.

    The low bits of each value are stored as they are. The high parts are
    stored as one bit per value in a bit vector, after as many zeros as the high
    part has grown.
    """

    def __init__(self, values: np.ndarray):
        spread = max(1, int(values[-1]) // len(values)) if len(values) else 1
        self.low_bits = spread.bit_length() - 1
        small = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.uint64
        self.low = (values & ((1 << self.low_bits) - 1)).astype(small)
        high = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros(((int(high[-1]) if len(high) else 0) // 64 + 1) * 64, bool)
        bits[high] = True
        self.high = np.packbits(bits).reshape(-1, 8)
        self.ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.int64))])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        out = np.empty(len(i), np.int64)
        for at in range(0, len(i), 1 << 16):
            part = i[at : at + (1 << 16)]
            row = np.searchsorted(self.ones_before, part, "right") - 1
            ones = np.cumsum(np.unpackbits(self.high[row], axis=1), axis=1, dtype=np.uint8)
            place = row * 64 + np.argmax(ones > (part - self.ones_before[row])[:, None], axis=1)
            out[at : at + len(part)] = (place - part << self.low_bits) | self.low[part].astype(np.int64)
        return out


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped file without a name, which goes with the last use."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, values.dtype, "w+", shape=values.shape)
    out[:] = values
    return out


class Trie:
    """Counts of words, and the successors of each with quantised probabilities."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, nexts: np.ndarray, pairs: np.ndarray):
        """Sorted ``words`` with ``counts``; pairs sorted by place of the context, then by successor."""
        self.words, self.counts = words, counts
        self.n_successors = np.bincount(contexts, minlength=len(words))
        self.first = MonotonePointers(np.concatenate([[0], np.cumsum(self.n_successors)]))
        self.nexts = _mapped(nexts)
        self.codes = _mapped(quantised((pairs - DISCOUNT) / counts[contexts], steps(counts)[contexts]))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether it is there."""
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        return at, (self.words[at] == words) if len(self.words) else np.zeros(len(words), bool)

    def successors(self, contexts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        """Code of each pair, 0 where unseen: a binary search between the pointers of its context."""
        low, end = self.first[contexts], self.first[contexts + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            right = open_ & (self.nexts[np.minimum(middle, len(self.nexts) - 1)] < nexts)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        at = np.minimum(low, max(0, len(self.nexts) - 1))
        return np.where((low < end) & (self.nexts[at] == nexts), self.codes[at], 0) if len(self.nexts) else low * 0


def steps(counts: np.ndarray) -> np.ndarray:
    """Steps for each power of ten after a word, so that the codes reach a pair seen once."""
    return np.minimum(STEPS, 254 / np.log10(np.maximum(counts, 1) / (1 - DISCOUNT)))


def quantised(p: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probabilities as codes 1..255, in equal steps of their logarithm; 0 is left for none."""
    return np.clip(np.rint(-steps * np.log10(p)) + 1, 1, 255).astype(np.uint8)


def restored(codes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / steps), 0.0)


def _planes(values: np.ndarray, size: int = 4) -> bytes:
    """Bytes of equal weight side by side, which compresses well; each value has ``size`` bytes."""
    return np.ascontiguousarray(values.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T).tobytes()


def _unplaned(data: bytes, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").reshape(-1).astype(np.int64)


def _numbered(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    """Slices of documents: their ids, token numbers, and the words that the numbers stand for."""
    source = docs.select(
        F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"), held_out(id_column).alias("held_out")
    )

    def emit(number: int, gathered: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, held, lengths, hashes = zip(*gathered, strict=True)
        words, places = np.unique(np.concatenate(hashes), return_inverse=True)
        lists = lambda parts: pa.ListArray.from_arrays([0, sum(map(len, parts))], pa.concat_arrays(parts))
        number += TaskContext.get().partitionId() << 32
        return pa.RecordBatch.from_pydict({
            "slice": pa.array([number], pa.int64()), "sample": pa.array([_sample(words, places, number)], pa.binary()),
            "held_out": lists(held), "lengths": lists([pa.array(x) for x in lengths]),
            "words": pa.array([words.tobytes()], pa.binary()), "tokens": pa.array([_planes(places)], pa.binary()),
            "ids": lists(ids),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size, number = [], 0, 0
        for batch in batches:
            for texts in W.slices(batch["text"]):
                words = W.find_words(texts)
                hashes = np.insert(W.word_hashes(W.LOWER[texts.data], words), words.first[1:], END)
                rows = slice(texts.first_row, texts.first_row + len(texts))
                gathered.append((
                    batch["id"][rows], batch["held_out"][rows], (np.diff(words.first) + 1).astype(np.int32), hashes
                ))
                size += len(hashes)
                if size >= SLICE_TOKENS:
                    yield emit(number, gathered)
                    gathered, size, number = [], 0, number + 1
        if gathered:
            yield emit(number, gathered)

    schema = T.StructType.fromDDL(
        "slice long, sample binary, held_out array<boolean>, lengths array<int>, words binary, tokens binary"
    ).add("ids", T.ArrayType(source.schema["id"].dataType))
    return source.mapInArrow(run, schema)


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training; a document without an id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % HELD_OUT_PART == 0, F.lit(False))


class _Slice:
    """A stored slice with its distinct pairs: context and successor as places in ``words``."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = _unplaned(row["tokens"])
        self.lengths = np.array(row["lengths"], np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.tokens, 1)
        before[starts] = np.searchsorted(self.words, END)
        # The trie sorts successors by the high half of their hash, as the places in ``words`` do.
        self.pairs, self.pair_of = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.contexts, self.nexts = self.pairs >> 32, self.pairs & 0xFFFFFFFF
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.lengths)

    def parts(self, edges: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Shards with words of this slice: number, first and end of the words, first and end of the pairs.

        A word at an edge belongs to the shards on both sides, each of its pairs to one.
        """
        first = np.searchsorted(self.words, edges["word"])
        end = np.searchsorted(self.words, edges["word"], "right")
        pairs = np.searchsorted(self.contexts, first)
        for i in np.flatnonzero(end > first):
            own = self.nexts[pairs[i] : np.searchsorted(self.contexts, end[i])]
            pairs[i] += np.searchsorted(_high_half(self.words[own]), edges["next"][i])
        first, end = [0, *first.tolist()], [*end.tolist(), len(self.words)]
        pairs = [0, *pairs.tolist(), len(self.pairs)]
        return [(i, w, x, pairs[i], pairs[i + 1]) for i, (w, x) in enumerate(zip(first, end, strict=True)) if x > w]


#: A pair as the trie sorts it.
_PAIR = np.dtype([("word", "<u8"), ("next", "<u4")])


def _high_half(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype("<u4")


def _sample(words: np.ndarray, tokens: np.ndarray, number: int) -> bytes:
    """Some distinct pairs of a slice, whatever their counts, and others in every slice."""
    salt, found = np.uint64((number * 2 + 1) * int(END) % (1 << 64)), []
    for at in range(0, len(tokens), 1 << 17):
        # Every document ends with END, which is also the context of the next one's first word.
        part = np.take(tokens, np.arange(at - 1, min(at + (1 << 17), len(tokens))), mode="wrap").astype(np.int64)
        pairs = part[:-1] << 32 | part[1:]
        mixed = pairs.astype(np.uint64) + salt
        for _ in range(2):
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(pairs[mixed >> np.uint64(11) < (SAMPLED << 53) // max(SAMPLED, len(tokens))])
    pairs = np.unique(np.concatenate(found))
    out = np.empty(len(pairs), _PAIR)
    out["word"], out["next"] = words[pairs >> 32], _high_half(words[pairs & 0xFFFFFFFF])
    return out.tobytes()


def shard_edges(slices: DataFrame, shards: int | None = None) -> np.ndarray:
    """First pairs of all shards but the first, so that all have about as many questions."""
    rows = slices.select("sample").collect()
    shards = shards or max(8, len(rows) // 2)
    pairs = np.sort(np.frombuffer(b"".join(row["sample"] for row in rows), _PAIR), order=("word", "next"))
    return np.unique(pairs[np.arange(1, shards) * len(pairs) // shards]) if len(pairs) else pairs


def _questions(edges: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one slice at a time: each takes a lot of memory
                s = _Slice({k: batch[k][i].as_py() for k in ("words", "tokens", "lengths", "held_out")})
                counts = np.bincount(s.tokens[s.trained], minlength=len(s.words))
                pairs = np.bincount(s.pair_of[s.trained], minlength=len(s.pairs))
                nexts = _high_half(s.words[s.nexts])
                parts = s.parts(edges)
                column = lambda make: pa.array([make(*part[1:]) for part in parts], pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([part[0] for part in parts], pa.int32()),
                    "slice": pa.array([batch["slice"][i].as_py()] * len(parts), pa.int64()),
                    "words": column(lambda w, x, p, q: s.words[w:x].tobytes()),
                    "counts": column(lambda w, x, p, q: _planes(counts[w:x])),
                    "successors": column(lambda w, x, p, q: _planes(np.bincount(s.contexts[p:q] - w, minlength=x - w))),
                    "nexts": column(lambda w, x, p, q: nexts[p:q].tobytes()),
                    "pairs": column(lambda w, x, p, q: _planes(pairs[p:q])),
                })

    return run


def _answers(table: pa.Table, edges: np.ndarray) -> pa.Table:
    """Build one shard's trie from the counts of all slices and answer every slice's questions."""
    shard = table["shard"][0].as_py()
    asked = []
    for row in table.to_pylist():
        words = np.frombuffer(row["words"], np.uint64)
        context = np.repeat(np.arange(len(words)), _unplaned(row["successors"]))
        asked.append((words, _unplaned(row["counts"]), context, np.frombuffer(row["nexts"], "<u4"), _unplaned(row["pairs"])))
    words, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([a[1] for a in asked]), len(words)).astype(np.int64)
    begin = np.cumsum([0, *(len(a[0]) for a in asked)])
    keys = np.concatenate([place[b : b + len(a[0])][a[2]] << 32 | a[3] for a, b in zip(asked, begin, strict=False)])
    often = np.concatenate([a[4] for a in asked])
    keys, often = keys[often > 0], often[often > 0]
    keys, which = np.unique(keys, return_inverse=True)
    pairs = np.bincount(which, often, len(keys))
    trie = Trie(words, counts, keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint32), pairs)
    del keys, often, which, pairs
    found = []
    for own, _, context, nexts, _ in asked:
        at, _ = trie.find(own)
        found.append((_planes(trie.counts[at], 4 if trie.counts.max() < 1 << 32 else 8), _planes(trie.n_successors[at]),
                      trie.successors(at[context], nexts).astype(np.uint8).tobytes()))
    counted, successors, codes = zip(*found, strict=True)
    n = len(found)
    # A word at the lower edge is counted by an earlier shard.
    new = counts[words != edges["word"][shard - 1]] if shard else counts
    return pa.table({
        "shard": table["shard"], "slice": table["slice"], "counts": pa.array(counted, pa.binary()),
        "successors": pa.array(successors, pa.binary()), "codes": pa.array(codes, pa.binary()),
        "n": pa.array([int(new.sum()), *[0] * (n - 1)], pa.int64()),
        "v": pa.array([int((new > 0).sum()), *[0] * (n - 1)], pa.int64()),
    })


def _scored(edges: np.ndarray, n: int, v: int, id_column: str):
    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        s = _Slice({k: own[k][0].as_py() for k in ("words", "tokens", "lengths", "held_out")})
        answers = answers.sort_by("shard")
        counts, successors = np.zeros((2, len(s.words)), np.int64)
        codes = []
        for i, (_, w, x, _, _) in enumerate(s.parts(edges)):
            count = answers["counts"][i].as_py()
            counts[w:x] = _unplaned(count, len(count) // (x - w))
            successors[w:x] += _unplaned(answers["successors"][i].as_py())
            codes.append(answers["codes"][i].as_py())
        codes = np.frombuffer(b"".join(codes), np.uint8)
        single = (counts + ADDED) / (n + ADDED * (v + 1))
        rest = np.where(counts > 0, DISCOUNT * successors / np.maximum(counts, 1), 1.0)
        pair = np.log10(restored(codes, steps(counts)[s.contexts]) + rest[s.contexts] * single[s.nexts])
        starts = np.cumsum(s.lengths) - s.lengths
        total = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            id_column: own["ids"][0].values, "held_out": own["held_out"][0].values,
            "n_tokens": pa.array(s.lengths), "n_known": pa.array(total((counts[s.tokens] > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(starts), n, np.int64)),
            "base_score": pa.array(total(np.log10(single)[s.tokens])), "score": pa.array(total(pair[s.pair_of])),
        })

    return run


def scores(docs: DataFrame, text: str = "text", id_column: str = "doc_id", shards: int | None = None) -> DataFrame:
    """Log10 probability of every text under the pair model and under word counts alone.

    The model learns from all documents that are not held out. One row per
    document. Null and empty texts consist of their end alone. Repeated
    documents count as often as they occur; a null id is not held out; other
    columns are not read; an empty table gives no rows. Words are told apart
    by 64 bits of hash, the successors of one word by 32.
    """
    slices = materialize(_numbered(docs, text, id_column))
    edges = shard_edges(slices, shards)
    answers = materialize(
        slices.drop("ids", "sample").mapInArrow(
            _questions(edges),
            "shard int, slice long, words binary, counts binary, successors binary, nexts binary, pairs binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda table: _answers(table, edges),
            "shard int, slice long, counts binary, successors binary, codes binary, n long, v long",
        )
    )
    n, v = answers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    schema = T.StructType([T.StructField(id_column, slices.schema["ids"].dataType.elementType)])
    for field in T.StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ):
        schema = schema.add(field)
    # Groups reach the tasks one by one, so a task holds one slice whatever its partition's size.
    return (
        slices.drop("sample").groupBy("slice").cogroup(answers.drop("n", "v").groupBy("slice"))
        .applyInArrow(_scored(edges, n, v, id_column), schema)
    )
