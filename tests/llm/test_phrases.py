"""Collocations against plain counting, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import phrases
from cohortlab.llm.phrases import Ranks, collocations, count_pairs

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows, least, longest=4, top=2000):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    good = {p: c for p, c in f.items() if c >= least and len(p) > 2}
    lines: dict = {}
    for p, a in good.items():
        around = [c for q, c in good.items() if len(q) > len(p) and q[0] == p[0]
                  and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))]
        if any(100 * c >= 80 * a for c in around):
            continue
        cuts = [(2000000 * a // (f[p[: k + 1]] + f[p[:1] + p[k + 1 :]]), k, f[p[: k + 1]], f[p[:1] + p[k + 1 :]]) for k in range(1, len(p) - 1)]
        score, _, left, right = min(cuts)
        lines.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted(
        (lang, i, p.decode(), -a, left, right, n[lang], -s)
        for lang, own in lines.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)
    )


def invented(seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "York", "é", "É", "a-b", "x y", "\x00", "salt", "and", "pepper"]
    joints = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "\r\n", " ! "]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text + rng.choice(["", "in New York City", "salt and pepper"])))
    return [*rows, ("en", None), ("fr", ""), ("fr", "no phrase"), ("en", "long text " * 20_000), rows[0], rows[0]]


@pytest.mark.parametrize("seed,least,top", [(1, 30, 2000), (2, 5, 7)])
def test_collocations(spark, seed, least, top):
    rows = invented(seed)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = collocations(df, min_count=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, least, top=top)


def test_nothing_frequent(spark):
    df = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(df).collect() == collocations(df.limit(0)).collect() == []


def test_tiles_count_like_coordinates(monkeypatch):
    rng = np.random.default_rng(3)
    units = rng.integers(1, 1 << 63, 5000, dtype=np.uint64)
    draw = lambda: units[np.minimum(rng.geometric(0.002, 60_000), 4999)]
    left, right = draw(), draw()
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    for full in (1, 500, 1 << 40):
        monkeypatch.setattr(phrases, "FULL", full)
        found = count_pairs(left, right, Ranks(units[:3000]), Ranks(units[:2000]))
        assert Counter(dict(zip(zip(*(p.tolist() for p in found[:2]), strict=True), found[2].tolist(), strict=True))) == expected
