"""License statements in documents, by the Dice coefficient over word bigrams.

Texts are normalised to lower-case words. A notice may stand anywhere in a text,
so windows of words are compared with templates, around places that have one of
a template's rarest word pairs. The Dice coefficient of two sets is at most twice
the smaller size over the sum of both, which bounds the size of the windows.
Close licenses share nearly all their words, so the version and the words that
tell them apart (Lesser, Affero, NonCommercial) must agree as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import carry
from .license_notices import NOTICES, full_texts

#: Dice coefficient from which a piece counts as a template's text.
THRESHOLD = 0.8

#: Notices of common licenses; their full texts are in ``full_texts()``.
TEMPLATES = NOTICES

#: Templates with more word pairs are told apart by their first words, as they mention other licenses further on.
LONG, HEAD = 64, 24

#: Words that tell close licenses apart, besides numbers. Common words such as "by" are no help.
_KINDS = frozenset("affero lesser nc noncommercial nd noderivatives noderivs sa sharealike".split())
_TELLING = _KINDS | frozenset(
    "later mit expat isc bsd clause simplified revised apache mozilla mpl eclipse epl eupl cddl gpl lgpl agpl artistic boost "
    "zlib libpng ncsa sil unlicense wtfpl python psf postgresql documentation database zero cc attribution".split()
)

_WORD = re.compile(r"(\d+(?:\.[1-9]\d*)*|[al]?gpl(?=v\d)|[^\W\d_]+)(?:\.0\b)*")
_SILENT = frozenset(("v", "version"))
#: Shortly before a notice, these deny it.
_DENIALS = frozenset("not never nor cannot isn aren wasn nicht".split())


def words_of(text: str) -> list[str]:
    """Lower-case words and numbers; "v2.0", "version 2" and "2" are the same."""
    return [w for w in _WORD.findall(text.lower().replace("licence", "license")) if w not in _SILENT]


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """The word pairs of a normalised text; a single word is paired with nothing."""
    words = words_of(text)
    return frozenset(zip(words, words[1:] or [""], strict=False))


def telling(words: list[str], n_pairs: int) -> frozenset[str]:
    """What a text must have in common with a template of ``n_pairs`` word pairs to state the same license."""
    if n_pairs > LONG:
        words, kept = words[:HEAD], _KINDS
    else:
        kept = _TELLING
    found = {w for w in words if w in kept or (n_pairs <= LONG and w[0].isdecimal())}
    # A library may come under any license; only the older name of the Lesser license has these two words.
    return frozenset(found | ({"library"} if ("library", "general") in zip(words, words[1:], strict=False) else set()))


class _Template:
    def __init__(self, name: str, text: str, threshold: float):
        words = words_of(text)
        self.name, self.order = name, list(zip(words, words[1:], strict=False))
        self.pairs = frozenset(self.order)
        self.size = len(self.pairs)
        self.long = self.size > LONG
        self.telling = telling(words, self.size)
        # Dice >= t needs the smaller set to have at least t / (2 - t) of the larger one's size (less a rounding error).
        part = threshold / (2 - threshold) - 1e-9
        self.least, self.most = math.ceil(part * self.size), int(self.size / part)


class Match(NamedTuple):
    """A window of word pairs, ``start`` to ``end`` inclusive, that states a license."""

    weight: float
    score: float
    name: str
    start: int
    end: int


class Scanner:
    """Finds the windows of a text that are close to a template."""

    def __init__(self, templates: tuple[tuple[str, str], ...], threshold: float):
        self.threshold = threshold
        known = {(t.name, t.pairs, t.telling): t for t in (_Template(*x, threshold) for x in templates) if t.size}
        self.long = sorted((t for t in known.values() if t.long), key=lambda t: t.least)
        often = Counter(w for t in known.values() for pair in t.pairs for w in pair)
        # A window shares at least ``least`` pairs, so it has one of any ``size - least + 1``: the rarest are looked for.
        self.anchors: dict[tuple[str, str], list[_Template]] = {}
        for t in known.values():
            if not t.long:
                rare = sorted(t.pairs, key=lambda pair: (min(often[w] for w in pair), pair))
                for pair in rare[: t.size - t.least + 1]:
                    self.anchors.setdefault(pair, []).append(t)

    def matches(self, text: str) -> list[Match]:
        """Windows that reach the threshold and tell the same license; many overlap."""
        words = words_of(text)
        pairs = list(zip(words, words[1:], strict=False))
        found: list[Match] = []
        if not self.anchors.keys().isdisjoint(pairs):
            near: dict[_Template, list[int]] = {}
            for i, pair in enumerate(pairs):
                for t in self.anchors.get(pair, ()):
                    near.setdefault(t, []).append(i)
            for t, anchors in near.items():
                for low, high in _around(anchors, t.most, len(pairs)):
                    found += self._short(t, words, pairs, low, high)
        if self.long and len(pairs) >= self.long[0].least:
            own, before = set(pairs), None
            for t in self.long:
                if t.least > len(own):
                    break
                if len(own & t.pairs) >= t.least:
                    before = _places_before(pairs) if before is None else before
                    found += self._long(t, words, pairs, before)
        return found

    def _match(self, t: _Template, words: list[str], score: float, start: int, end: int) -> Iterator[Match]:
        # The title may stand just before what a long text shares with its template.
        first = max(0, start - 3) if t.long else start
        if not t.long:
            begin = start - t.order.index((words[start], words[start + 1]))
            if not _DENIALS.isdisjoint(words[max(0, begin - 2) : start]):
                return
            # "BSD 3-Clause" is no mention of BSD without a version.
            if words[end + 1] in _TELLING and re.fullmatch(r"\d{1,2}(\.\d+)?", "".join(words[end + 2 : end + 3])):
                return
        if score >= self.threshold and telling(words[first : end + 2], t.size) == t.telling:
            yield Match(score * score * (end - start + 1 + t.size), score, t.name, start, end)

    def _short(self, t: _Template, words: list[str], pairs: list[tuple[str, str]], low: int, high: int) -> Iterator[Match]:
        """The best window from every start; the best windows begin and end with a pair of the template."""
        at = [i for i in range(low, high) if pairs[i] in t.pairs]
        for k, start in enumerate(at):
            own, shared, done, best = set(), set(), start, []
            for i in at[k : k + t.most]:
                if i - start >= t.most:
                    break
                own.update(pairs[done : i + 1])
                shared.add(pairs[i])
                done = i + 1
                score = 2 * len(shared) / (len(own) + t.size)
                if score >= self.threshold:
                    best.append((-score, i))
            for score, end in sorted(best):
                if match := next(self._match(t, words, -score, start, end), None):
                    yield match
                    break

    def _long(self, t: _Template, words: list[str], pairs: list[tuple[str, str]], before: np.ndarray) -> Iterator[Match]:
        """The best window from every start that can reach the threshold, counted over all of its ends at once."""
        shared = np.fromiter((p in t.pairs for p in pairs), bool, len(pairs))
        so_far = np.concatenate([[0], np.cumsum(shared)])
        at = np.flatnonzero(shared)
        at = at[so_far[np.minimum(at + t.most, len(pairs))] - so_far[at] >= t.least]
        for start in at.tolist():
            window = slice(start, start + 2 * t.most)
            new = before[window] < start  # pairs that the window doesn't have yet
            own = np.cumsum(new)
            score = 2 * np.cumsum(new & shared[window]) / (own + t.size)
            end = int(np.argmax(score))
            yield from self._match(t, words, float(score[end]), start, start + end)

    def scan(self, text: str) -> Mapping[str, float]:
        """Names of the licenses found, with their best coefficient.

        Where windows overlap, the one that agrees with most text counts: a full
        text also mentions other licenses, and a notice contains shorter ones.
        """
        found: dict[str, float] = {}
        matches = sorted(self.matches(text), key=lambda m: (-m.weight, m.name, m.start))
        taken = bytearray(max((m.end for m in matches), default=0) + 1)
        for m in matches:
            if taken.find(1, m.start, m.end + 1) < 0:
                taken[m.start : m.end + 1] = b"\1" * (m.end + 1 - m.start)
                found[m.name] = max(found.get(m.name, 0.0), m.score)
        return found


def _places_before(pairs: list[tuple[str, str]]) -> np.ndarray:
    """For each pair of a text, where it stood last, or -1."""
    last: dict[tuple[str, str], int] = {}
    before = np.full(len(pairs), -1)
    for i, pair in enumerate(pairs):
        before[i] = last.get(pair, -1)
        last[pair] = i
    return before


def _around(places: list[int], reach: int, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``reach`` on both sides of sorted places; ranges that meet are one."""
    low = high = None
    for place in places:
        if high is None or place - reach > high:
            if high is not None:
                yield low, high
            low = max(0, place - reach)
        high = min(size, place + reach + 1)
    if high is not None:
        yield low, high


@lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, str], ...], threshold: float) -> Scanner:
    return Scanner(templates, threshold)


def license_matches(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id",
    templates: tuple[tuple[str, str], ...] | None = None, threshold: float = THRESHOLD,
) -> DataFrame:
    """Licenses that each document states (sorted), and the best coefficient (0 without any).

    Without ``templates``, the notices and full texts that come with the library are used.
    One row per input row, without a shuffle. Null and empty texts state none;
    repeated rows give repeated results; a null id stays null; other columns are
    not read; an empty table gives no rows.
    """

    templates = TEMPLATES + full_texts() if templates is None else templates

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scanner = _scanner(templates, threshold)
        found = [scanner.scan(v.as_py() or "") for v in batch["text"]]
        return {
            "licenses": pa.array([sorted(f) for f in found], pa.list_(pa.string())),
            "n_licenses": pa.array([len(f) for f in found], pa.int64()),
            "best_score": pa.array([max(f.values(), default=0.0) for f in found], pa.float64()),
        }

    return carry(docs, id_column, text, run, "licenses array<string>, n_licenses long, best_score double")
