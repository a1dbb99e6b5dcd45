"""Repair of transcripts against a brute-force search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from cohortlab.llm.conversation_repair import audits, cheapest_edits, repair_digests, repaired

SCHEMA = "conv_id long, turn long, role string, text string, gaps string, id int, follows int"
SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def search(rows):
    """Cheapest edits by best-first search over (cost, letters); ``rows`` are (initial, unfinished, must go)."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, letters, i, out = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(out):
            return cost, letters, out
        state = (i, out[-1:], out[:1] == "s" and len(out) == 1)
        if state in seen:
            continue
        seen.add(state)
        ways = [(5, "I", "u", i), (5, "I", "a", i)]
        if i < len(rows):
            initial, unfinished, gone = rows[i]
            ways.append((2, "D", "", i + 1))
            if not gone:
                ways += [(5 * unfinished, "K", initial, i + 1)]
                ways += [(1 + 5 * unfinished, "R", r, i + 1) for r in "ua"]
        for more, letter, role, to in ways:
            if re.fullmatch(r"(s?(ua)*u?)?", out + role):
                heapq.heappush(heap, (cost + more, letters + letter, to, out + role))
    raise AssertionError


def brute(rows):
    """The expected line of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marks, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        marks.append((role[:1] or "-", fault == 2, fault in (0, 1)))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    cost, letters, out = search(marks)
    left, messages, roles = iter(rows), [], iter(out)
    for letter in letters:
        row = None if letter == "I" else next(left)
        if letter != "D":
            role = {"u": "user", "a": "assistant", "s": "system"}[next(roles)]
            messages.append((row[1] if letter == "K" else role, row[2] if row else ""))
    return gaps, *faults, illegal, cost, letters, messages


def invented(seed, n):
    rng = random.Random(seed)
    texts = ["Yes.", "No", "Why?", " \n", "", None, "Well ! \t", "é"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "unknown"]
    return [
        (c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x", 1, 2)
        for c in range(n) for _ in range(rng.randint(1, 11))
    ]


def test_edits_match_search():
    rng = random.Random(1)
    assert cheapest_edits(b"") == (0, "")
    for _ in range(1500):
        symbols = bytes(rng.choices(range(9), weights=[1, 4, 4, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 14)))
        rows = [("sua-"[s % 4], s // 4 == 1, s == 8) for s in symbols]
        assert cheapest_edits(symbols) == search(rows)[:2], symbols


def test_conversations(spark):
    rows = invented(2, 120) + [(None, 1, "user", "Hm.", "x", 1, 2), (500, 2**40, "user", "a." * 50_000, "x", 1, 2)]
    by_id: dict = {}
    for c, turn, role, text, *_ in rows:
        by_id.setdefault(c, []).append((turn, role, text))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in repair_digests(df).collect()}
    messages: dict = {}
    for r in sorted(repaired(df).collect(), key=lambda r: r.position):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got.keys() == by_id.keys()
    for c, own in by_id.items():
        *expected, out = brute(own)
        text = "\n".join(f"{role}:{body}" for role, body in out)
        assert got[c] == (*expected, hashlib.sha256(text.encode()).hexdigest()), c
        assert messages.get(c, []) == out


def test_missing_and_empty(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0, 0)], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    assert sorted(tuple(r) for r in audits(df, ids).collect()) == [(1, 0, 0, 0, 0, 0, 2, "D"), (2, 0, 0, 0, 0, 0, 0, "")]
    assert {r[0]: r[-1] for r in repair_digests(df, ids).collect()} == dict.fromkeys((1, 2), hashlib.sha256().hexdigest())
    assert audits(df.limit(0)).collect() == repaired(df.limit(0)).collect() == repair_digests(df.limit(0)).collect() == []


def test_one_long_conversation(spark):
    df = spark.range(30_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Message ', id, '.') as text"
    )
    row = repair_digests(df).collect()[0]
    assert (row.cost, row.audit) == (0, "K" * 30_000)
