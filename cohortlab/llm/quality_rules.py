"""Quality rules kept as a ledger: one pass over the texts, any number of policies afterwards.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is
a bit mask: changing it, comparing two versions or asking what one rule
costs needs no second look at the texts. Everything here is DataFrame
functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window that counts as repeated when it occurs again in the same text.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails``, an SQL condition on the measurements, is true."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of what is required: the names of the rules that reject a document."""

    name: str
    rules: tuple[str, ...]


#: The position of a rule is its bit in the ledger. Append new rules; never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "5 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
)

BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES))


def measured(docs: DataFrame, text: Column, carried: Column) -> DataFrame:
    """``carried`` (any column, named ``row``) beside the measurements of each text.

    Later steps use a column more than once, which keeps the optimizer from
    copying its expression into them, so each step runs once per document. The
    last step unpacks a structure, which keeps later filters on the
    measurements from being moved, and computed again, below it.
    """
    same = lambda w, i: w["hash"] == F.get("ordered", i)["hash"]
    repeated_starts = F.array_compact(
        F.transform("ordered", lambda w, i: F.when(same(w, i - 1) | same(w, i + 1), w["at"]))
    )
    covered = F.aggregate(
        F.sort_array("starts"),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")
        ),
        lambda done: done["words"],
    )
    return (
        docs.select(carried.alias("row"), F.coalesce(text.cast("string"), F.lit("")).alias("body"))
        .select("row", "body", F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "").alias("words"),
                F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("body") - F.length(F.translate("body", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        )
        .withColumn(
            "windows",
            F.when(
                F.size("hashes") > WINDOW,
                F.transform(
                    F.slice("hashes", F.lit(1), F.size("hashes") - (WINDOW - 1)),
                    lambda first, i: F.xxhash64(first, *[F.get("hashes", i + k) for k in range(1, WINDOW)]),
                ),
            ),
        )
        .drop("hashes")
        .withColumn(
            "ordered",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .drop("windows")
        .withColumn("starts", repeated_starts)
        .drop("ordered")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .select("row", F.inline(F.array(F.struct(*MEASURES))))
    )


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the policy's rules."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def failure_bits(rules: Sequence[Rule] = RULES) -> Column:
    """One bit per rule, set where the measurements fail it."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def passes(failed: str | Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a document with these failure bits passes the policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ledger(docs: DataFrame, text: str = "text", id_column: str = "doc_id", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measurements and failure bits (``failed``) of every document.

    One row per input row, in one pass without a shuffle. A null text is an
    empty text, which has no words and fails ``few_words``. Repeated rows give
    repeated results, a null id stays null, an empty table gives no rows, and
    columns other than the id and the text are not read. Repeated windows are
    found by 64-bit hashes within one text.
    """
    rows = measured(docs, F.col(text), F.col(id_column))
    return rows.withColumn("failed", failure_bits(rules)).withColumnRenamed("row", id_column)


def verdicts(entries: DataFrame, policy: Policy = STANDARD, base: Policy = BASE) -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``: false for base failures, else the policy's verdict."""
    return entries.withColumn("base_failed", ~passes("failed", base)).withColumn(
        "kept", passes("failed", base) & passes("failed", policy)
    )


def ablations(entries: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule costs under each policy, from the ledger's bits alone.

    One row per policy and rule: documents in all, documents the policy keeps,
    documents that fail the rule, and documents that would be kept if the
    policy dropped the rule. One aggregate over the ledger, whatever the
    number of policies. An empty ledger gives rows of zeros.
    """
    names = [rule.name for rule in rules]
    failed, counts, rows = F.col("failed"), [F.count(F.lit(1)).alias("documents")], []
    for p, policy in enumerate(policies):
        required = failed.bitwiseAND(F.lit(mask(policy, rules)).cast("long"))
        counts.append(F.count_if(required == 0).alias(f"kept_{p}"))
        for name in policy.rules:
            bit = 1 << names.index(name)
            counts.append(F.count_if(required == bit).alias(f"only_{p}_{bit}"))
            rows.append((policy.name, name, p, bit))
    counts += [F.count_if(failed.bitwiseAND(F.lit(1 << i).cast("long")) != 0).alias(f"fails_{1 << i}") for i in range(len(names))]
    return entries.agg(*counts).select(
        F.inline(
            F.array(*[
                F.struct(
                    F.lit(policy).alias("policy"), F.lit(rule).alias("rule"), F.col("documents"),
                    F.col(f"kept_{p}").alias("kept"), F.col(f"fails_{bit}").alias("failing"),
                    F.col(f"only_{p}_{bit}").alias("kept_without_rule"),
                )
                for policy, rule, p, bit in rows
            ])
        )
    )


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the policy, with all their columns."""
    entries = measured(docs, F.col(text), F.struct("*")).withColumn("failed", failure_bits())
    return entries.filter(passes("failed", BASE) & passes("failed", policy)).select("row.*")
