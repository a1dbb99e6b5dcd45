"""Cheapest repair of broken chat transcripts.

A conversation is sound if it is empty, or an optional system message followed
by pairs of a user's and an assistant's message. Rows can be kept, given another
role or deleted, and empty messages can be inserted. The cheapest edits are an
edit distance to a regular language: before every row, a vector holds what the
rest costs from each state of the language's automaton.

Vectors that differ by a constant lead to the same choices, so there are only a
few dozen. That allows the block tables of the Four Russians: for every vector and
every block of four rows, the vector before the block and what it adds are
looked up, not computed. The vectors inside a block are only worked out, from
its end backwards, when the edits are read off.

Two passes over the rows run on Spark. The first sorts short marks of the rows by
conversation and finds the edits, one letter for each. The second sorts the rows
themselves behind those letters and streams them, so the texts of a long
conversation are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\v\f\r"

#: Costs of the edits; keeping a row costs nothing.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

#: Faults of a row; the first that applies counts.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Role initials by code; any other initial has the code 3.
INITIALS = "sua"
#: States of the automaton: at the start, or after a system's, user's or assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or changed message leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept message leads to, by state and initial; others can't be kept.
KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}

#: Rows of a block.
BLOCK = 4
#: Different rows: four initials, finished or not, and rows that have to go.
SYMBOLS = 9
GONE = 8

#: Columns that a conversation's audit has beside its id.
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    return tuple(
        min(costs[q], INSERT + costs[NEXT[q]], 2 * INSERT + costs[NEXT[NEXT[q]]]) for q in range(4)
    )


def _options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one row in the order of their letters: (letter, cost, state after it)."""
    yield "D", DELETE, state
    if symbol != GONE:
        unfinished, initial = divmod(symbol, 4)
        if (state, initial) in KEPT:
            yield "K", UNFINISHED * unfinished, KEPT[state, initial]
        yield "R", REROLE + UNFINISHED * unfinished, NEXT[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a row, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _options(symbol, q)) for q in range(4)])


class BlockTables:
    """Transitions of cost vectors, by row and by block of rows."""

    def __init__(self) -> None:
        far = 99  # more than any way out costs
        self.vectors = [_with_inserts([0, far, far, 0])]
        self.end = 0
        ids = {self.vectors[0]: 0}
        steps = []
        for vector in self.vectors:  # grows while it is walked through
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in ids:
                    ids[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((ids[normal], least))
            steps.append(row)
        self.step = np.array(steps)  # vector after the row, row -> vector before it, added cost

    @cached_property
    def block(self) -> np.ndarray:
        """Like ``step`` for blocks; a block's number has its first row as the highest digit."""
        table = self.step
        for _ in range(BLOCK - 1):  # put one more row in front
            further = self.step[table[..., 0]]  # vector, block, row in front
            further = further + np.stack([np.zeros_like(table[..., 1]), table[..., 1]], -1)[:, :, None]
            table = further.transpose(0, 2, 1, 3).reshape(len(self.vectors), -1, 2)
        return table

    @cache
    def edits(self, symbols: bytes, after: int, state: int) -> tuple[str, int]:
        """The least of the cheapest edits for a few rows, and the state that they end in."""
        costs = [self.vectors[after]]
        for symbol in reversed(symbols):
            costs.append(_before(symbol, costs[-1]))
        costs.reverse()
        letters = []
        for i, symbol in enumerate(symbols):
            while True:
                ways = list(_options(symbol, state))
                # D < I < K < R: an inserted message comes between deleting and keeping.
                ways.insert(1, ("I", INSERT, NEXT[state]))
                letter, state = next(
                    (letter, to) for letter, cost, to in ways
                    if cost + costs[i if letter == "I" else i + 1][to] == costs[i][state]
                )
                letters.append(letter)
                if letter != "I":
                    break
        return "".join(letters), state


@cache
def tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for the rows of a conversation.

    K keeps a row, R changes its role, D deletes it, I inserts an empty
    message. Of equally cheap edits, those whose letters come first in the alphabet.
    """
    t = tables()
    lead = len(symbols) % BLOCK
    parts = [symbols[:lead]] if lead else []
    parts += [symbols[i : i + BLOCK] for i in range(lead, len(symbols), BLOCK)]
    vector, total, after = t.end, 0, []
    for part in reversed(parts):
        after.append(vector)
        if len(part) == BLOCK:
            number = 0
            for symbol in part:
                number = number * SYMBOLS + symbol
            vector, added = t.block[vector, number].tolist()
            total += added
        else:
            for symbol in reversed(part):
                vector, added = t.step[vector, symbol].tolist()
                total += added
    total += t.vectors[vector][START]
    letters, state = [], START
    for part in parts:
        some, state = t.edits(bytes(part), after.pop(), state)
        letters.append(some)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = NEXT[state]
    return total, "".join(letters)


def _marked(conversations: DataFrame, id_column: str) -> DataFrame:
    """The rows with the columns that order them and a strong hash of their text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return conversations.select(
        F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"),
        # Rows of one turn come in the order of role and text; long texts are told apart by hash.
        F.substring(text, 1, 40).alias("head"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
    )


ORDER = ("turn", "role", "head", "h1", "h2")


def _faults(rows: DataFrame, expected: DataFrame | None) -> DataFrame:
    """Turn, initial and fault of every row, in order within each partition; an expected id adds a row of nulls."""
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    initial: Column = F.lit(3)
    for code, letter in enumerate(INITIALS):
        initial = F.when(F.col("role").startswith(letter), code).otherwise(initial)
    marks = rows.select(
        "id", *ORDER, initial.alias("initial"), (trimmed == "").alias("blank"),
        F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("finished"),
    )
    if expected is not None:
        ids = expected.select(F.col(expected.columns[0]).cast(marks.schema["id"].dataType).alias("id")).distinct()
        marks = marks.unionByName(ids, allowMissingColumns=True)
    # One shuffle by conversation serves the earlier copies, the order and the edits.
    return (
        marks.repartition("id")
        .selectExpr("*", "row_number() over (partition by id, role, h1, h2 order by turn nulls first) > 1 as again")
        .select(
            "id", *ORDER, "initial",
            F.when(F.col("initial").isNull(), None).when(F.col("blank"), BLANK).when(F.col("again"), DUPLICATE)
            .when(~F.col("finished"), TRUNCATED).otherwise(FINE).alias("fault"),
        )
        .sortWithinPartitions("id", *ORDER)
        .select("id", "turn", "initial", "fault")
    )


class _Tally:
    """What is known of a conversation while its rows go by in order."""

    def __init__(self) -> None:
        self.symbols = bytearray()
        self.faults = [0] * 4
        self.illegal = 0
        self.last_initial = None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, turn: int | None, initial: int, fault: int) -> None:
        self.symbols.append(GONE if fault in (BLANK, DUPLICATE) else initial + 4 * (fault == TRUNCATED))
        self.faults[fault] += 1
        if self.last_initial is not None and (self.last_initial, initial) not in ((0, 1), (1, 2), (2, 1)):
            self.illegal += 1
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1

    def result(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        cost, letters = cheapest_edits(bytes(self.symbols))
        return gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, cost, letters


def _schema(rows: DataFrame, id_column: str, ddl: str) -> T.StructType:
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType)])
    for field in T.StructType.fromDDL(ddl):
        schema = schema.add(field)
    return schema


def _batch(rows: list[tuple], names: list[str], like: pa.Schema, id_name: str) -> pa.RecordBatch:
    types = {id_name: like.field("id").type, "audit": pa.string(), "text": pa.string(), "role": pa.string(), "repaired_sha256": pa.string()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names
    )


def _in_lots(rows: Iterator[tuple], names: list[str], like: pa.Schema, id_name: str, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` characters at most, unless a single row is longer."""
    lot, held = [], 0
    for row in rows:
        lot.append(row)
        held += 64 + sum(len(v) for v in row if isinstance(v, str))
        if held > size:
            yield _batch(lot, names, like, id_name)
            lot, held = [], 0
    if lot:
        yield _batch(lot, names, like, id_name)


def _peeked(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Schema | None, Iterator[pa.RecordBatch]]:
    first = next(batches, None)
    if first is None:
        return None, iter(())

    def all_of_them() -> Iterator[pa.RecordBatch]:
        yield first
        yield from batches

    return first.schema, all_of_them()


def audits(conversations: DataFrame, expected: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``conversations`` has the columns turn, role and text beside the id. Rows go
    by turn, those without one first. ``gaps`` counts missing turn numbers; blank,
    duplicate and truncated count the rows with these faults, each row by its
    first; ``illegal`` counts neighbours whose roles don't follow each other; for
    ``cost`` and ``audit`` see ``cheapest_edits``. A null text is blank and a null
    role is none of the three. Rows without an id are one conversation. ``expected`` can
    name ids (one column, repeats allowed) that get a row of zeros and an empty
    audit if they have no rows. Other columns are not read; an empty table gives
    no rows. The letters of one conversation have to fit into one value.
    """
    ordered = _faults(_marked(conversations, id_column), expected)
    schema = _schema(ordered, id_column, AUDIT)

    def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        at, tally = None, None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("id", "turn", "initial", "fault"))
            for key, turn, initial, fault in zip(*columns, strict=True):
                if tally is None or key != at:
                    if tally is not None:
                        yield at, *tally.result()
                    at, tally = key, _Tally()
                if fault is not None:
                    tally.add(turn, initial, fault)
        if tally is not None:
            yield at, *tally.result()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        like, batches = _peeked(batches)
        yield from _in_lots(conversations_of(batches), schema.names, like, id_column)

    return ordered.mapInArrow(run, schema)


class _Editor:
    """Applies the letters of one conversation to its rows as they go by."""

    def __init__(self, letters: str):
        self.letters = letters
        self.at = 0
        self.state = START

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.at < len(self.letters) and self.letters[self.at] == "I":
            self.at += 1
            self.state = NEXT[self.state]
            yield ROLE_OF[self.state], ""

    def messages(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The messages that come out for one row, inserted ones before it included."""
        yield from self.inserted()
        letter = self.letters[self.at]
        self.at += 1
        if letter == "K":
            self.state = KEPT[self.state, INITIALS.index(role[0])]
            yield role, text
        elif letter == "R":
            self.state = NEXT[self.state]
            yield ROLE_OF[self.state], text


def _behind_audits(conversations: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """All rows, sorted behind the audit of their conversation within each partition."""
    rows = _marked(conversations, id_column)
    heads = found.withColumnRenamed(id_column, "id").withColumn("follows", F.lit(0))
    both = rows.withColumn("follows", F.lit(1)).unionByName(heads, allowMissingColumns=True)
    return both.repartition("id").sortWithinPartitions("id", "follows", *ORDER).drop("head", "h1", "h2", "turn")


def _edited(batches: Iterator[pa.RecordBatch], carried: list[str]) -> Iterator[tuple[tuple, Iterator[tuple[str, str]] | None]]:
    """For every row, the carried columns of its conversation and the messages it leads to.

    The last entry of a conversation has the messages inserted at its end, and is
    followed by one with None.
    """
    editor, head = None, ()
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("follows", "role", "text", "audit", *carried)]
        for follows, role, text, letters, *values in zip(*columns, strict=True):
            if follows:
                yield head, editor.messages(role, text)
                continue
            if editor is not None:
                yield head, editor.inserted()
                yield head, None
            editor, head = _Editor(letters), tuple(values)
    if editor is not None:
        yield head, editor.inserted()
        yield head, None


def repaired(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired conversations: id, position from 0, role and text of every message.

    See ``audits`` for odd rows. Conversations that lose all rows have none here.
    """
    rows = _behind_audits(conversations, audits(conversations, id_column=id_column), id_column)
    schema = _schema(rows, id_column, "position long, role string, text string")

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        position = 0
        for (key,), some in _edited(batches, ["id"]):
            if some is None:
                position = 0
                continue
            for role, text in some:
                yield key, position, role, text
                position += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        like, batches = _peeked(batches)
        yield from _in_lots(messages(batches), schema.names, like, id_column)

    return rows.mapInArrow(run, schema)


def repair_digests(conversations: DataFrame, expected: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """The audit of every conversation with the SHA-256 of its repaired messages.

    Digested are ``role:text`` of all messages, joined by line feeds. Arguments
    and odd rows as in ``audits``.
    """
    rows = _behind_audits(conversations, audits(conversations, expected, id_column), id_column)
    schema = _schema(rows, id_column, AUDIT + ", repaired_sha256 string")
    carried = ["id", *schema.names[1:-1]]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, glue = hashlib.sha256(), b""
        for head, some in _edited(batches, carried):
            if some is None:
                yield *head, digest.hexdigest()
                digest, glue = hashlib.sha256(), b""
                continue
            for role, text in some:
                digest.update(glue + f"{role}:{text}".encode())
                glue = b"\n"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        like, batches = _peeked(batches)
        yield from _in_lots(digests(batches), schema.names, like, id_column)

    return rows.mapInArrow(run, schema)
