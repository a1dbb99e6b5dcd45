"""Deduplication and decontamination against brute force, on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohortlab.llm import decontamination, simhash, substring_dedup
from cohortlab.llm.byte_dedup import repeated_bytes
from cohortlab.llm.graph import components
from cohortlab.llm.substring_dedup import remove_repeated_passages, repeated_passages

LAST = (1 << 63) - 1


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def documents(spark, rows):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_words string, row int")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def odd_texts(seed: int, letters: str) -> list[tuple[int | None, str | None]]:
    """Random texts with ties, repeated rows, a missing id, a missing text and a long one."""
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 40))) + rng.choice(["", " \n", "  É"])) for i in range(40)]
    return [*rows, (None, None), (3, rows[3][1]), (3, rows[3][1]), (7, ""), (50, "w " * 3000)]


@pytest.mark.parametrize("window", [1, 3, 8])
def test_repeated_passages(spark, window):
    rows = odd_texts(window, "abc")
    counts, expected = Counter(), []
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for _, words in split:
        counts.update(tuple(words[j : j + window]) for j in range(len(words) - window + 1))
    for i, words in split:
        gone = {k for j in range(len(words) - window + 1) if counts[tuple(words[j : j + window])] > 1
                for k in range(j, j + window)}
        expected.append((i, len(words), len(gone), sha(b" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows_of(repeated_passages(documents(spark, rows), window=window)) == sorted(expected, key=str)


def test_cut_texts_keep_rows_and_columns(spark):
    shared = " ".join(f"s{i}" for i in range(40))
    rows = [
        (1, f"one\n\n{shared}  end\n"), (2, shared), (3, "as\nit  was"), (4, None), (5, f"a line\n\n{shared}\n\nnext  line\n"),
        (6, f"last\n{shared}\n"), (7, f"twice {shared} x {shared}, y"), (None, f"no id {shared}"),
    ]
    docs = documents(spark, rows)
    cut = remove_repeated_passages(docs)
    assert cut.columns == docs.columns
    # The first document keeps the passage. Its last word differs where a comma follows.
    assert {r.doc_id: r.text for r in cut.filter("doc_id is not null").collect()} == {
        1: rows[0][1], 2: "", 3: "as\nit  was", 4: None, 5: "a line\n\nnext  line\n", 6: "last", 7: "twice x s39, y",
    }
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_bytes(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("ab é\n", k=90)) for _ in range(5)] + ["a" * 130, "ab" * 70]
    rows = [(i if i % 9 else None, "".join(
        rng.choice(passages)[rng.randint(0, 30) :][: rng.randint(40, 140)] if rng.random() < 0.7 else "".join(rng.choices("xyz ", k=20))
        for _ in range(rng.randint(0, 6)))) for i in range(80)]
    rows += [(3, rows[4][1]), (3, rows[3][1]), (500, None), (501, "")]
    first: dict[bytes, int] = {}
    order = lambda i: LAST if i is None else i
    for i, text in rows:
        data = (text or "").encode()
        for j in range(len(data) - 49):
            first[data[j : j + 50]] = min(first.get(data[j : j + 50], LAST), order(i))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {k for j in range(len(data) - 49) if first[data[j : j + 50]] < order(i) for k in range(j, j + 50)}
        spans = sum(k - 1 not in gone for k in gone)
        expected.append((i, len(data), len(gone), spans, sha(bytes(b for k, b in enumerate(data) if k not in gone))))
    assert rows_of(repeated_bytes(documents(spark, rows))) == sorted(expected, key=str)


def union_find(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def near(prints):
    return [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 600)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {n: c for n, c in union_find({x for e in edges for x in e}, edges).items() if n != c}


def test_crowded_fingerprints(spark):
    rng, prints = random.Random(3), set()
    while len(prints) < 600:
        value = 0x123456789ABCDEF
        for _ in range(rng.randint(0, 4)):
            value ^= 1 << rng.randrange(64)
        prints.add(value - (1 << 64) if value >> 63 else value)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = dict(map(tuple, components(links).collect()))
    assert {p: found.get(p, p) for p in prints} == union_find(prints, near(list(prints)))


def test_near_duplicates(spark):
    rows = [r for r in odd_texts(5, "abcdefgh") if r[0] is not None]
    prints = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = union_find(set(prints), near(sorted(set(prints))))
    least = {r: min(i for (i, _), p in zip(rows, prints, strict=True) if root[p] == r) for r in root.values()}
    expected = [(i, f"{p:016x}", least[root[p]]) for (i, _), p in zip(rows, prints, strict=True)]
    docs = documents(spark, rows)
    assert rows_of(simhash.near_duplicates(docs)) == sorted(expected, key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))


@pytest.mark.parametrize("block", [3, 1 << 19])
def test_benchmark_overlap(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    rows = [*odd_texts(2, "aBbc"), (60, "x-y é a, b! c")]
    items = [(1, "a b"), (2, "c"), (3, "A a, a b"), (4, None), (None, "b b b"), (5, "!!"), (5, "c c"), (6, rows[3][1]), (7, rows[9][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for i, text in items:
        own = words(text)
        for j in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[j : j + 13]), set()).add(i)
    expected = []
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(own) - size + 1):
                if (w := tuple(own[j : j + size])) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[w]
        ids = sorted(str(x) for x in found - {None})
        expected.append((i, len(own), len(hit), len(ids), sha(",".join(ids).encode()), bool(hit) and 20 * len(hit) >= len(own)))
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(decontamination.benchmark_overlap(docs, benchmark)) == sorted(expected, key=str)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[-1] for e in expected)


def test_first_copies_stay(spark):
    """Every window of the corpus is still there after the cut, unless it lies across a cut passage."""
    for window in (2, 5):
        rows = [(i, " ".join(random.Random(i % 17).choices("abcdefgh", k=30)) + f" {i} end") for i in range(40)]
        docs = documents(spark, rows)
        got = {r.doc_id: r.text for r in remove_repeated_passages(docs, window=window).collect()}
        seen: set[tuple[str, ...]] = set()
        for i, text in rows:
            words = text.split()
            windows = [tuple(words[j : j + window]) for j in range(len(words) - window + 1)]
            later, own = set(), set()
            for j, w in enumerate(windows):
                if w in seen or w in own:
                    later.update(range(j, j + window))
                own.add(w)
            seen |= own
            assert got[i].split() == [w for k, w in enumerate(words) if k not in later]


def test_a_row_without_id_stays_only_alone(spark):
    docs = documents(spark, [(None, "a b c d"), (9, "a b c d"), (None, "quite another text of its own")])
    assert sorted(str(r.doc_id) for r in simhash.keep_one_per_group(docs).collect()) == ["9", "None"]


@pytest.mark.parametrize("filled", [0.1, 2.0])
def test_sketch_grows_with_the_corpus(spark, monkeypatch, filled):
    """Few lone anchors pass, even with twice as many of them as the bitmap has bits; no repeated one is lost."""
    size = 1 << 17
    monkeypatch.setattr(substring_dedup, "FILTER", size)
    monkeypatch.setattr(substring_dedup, "BLOCKS", 1 << 10)
    rng = np.random.default_rng(1)
    gap = 8.5  # words from one anchor to the next
    text = lambda words: " ".join(map("{:05d}".format, rng.integers(0, 100_000, words)))
    shared = text(2000)
    rows = [(text(int(filled * size * gap / 40)),) for _ in range(40)] + [(shared,), (shared,)]
    sketch = substring_dedup.build_sketch(spark.createDataFrame(rows, "text string").repartition(3)).value
    passed = [sketch.repeated(s.anchors) for r in rows for s in substring_dedup.windowed(pa.array(r), substring_dedup.WINDOW)]
    assert passed[-1].all() and passed[-2].all()
    lone = np.concatenate(passed[:-2])
    assert len(lone) > 0.8 * filled * size and lone.mean() < 0.05


def test_copies_of_an_item_are_one_set_of_windows(spark):
    item = " ".join(f"w{i}" for i in range(30))
    items = spark.range(5000).selectExpr("'same' as id", f"'{item}' as text")
    windows = decontamination.item_windows(items).collect()
    assert len(windows) == 18 and {tuple(r.ids) for r in windows} == {("same",)}
