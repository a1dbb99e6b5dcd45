"""A quality classifier that ends up as one Spark column expression.

Small trees over a few text statistics are grown on labelled documents. Every
path from a root is a rule, a conjunction of thresholds. A logistic regression
with an L1 penalty weighs the rules and drops most of them. What remains is a
sum of ``CASE WHEN`` terms, so scoring a corpus is a projection without
Python, and the model can be read line by line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize

#: Labelled documents that the model is fitted on at most: those with the least hash of their id.
TRAINING_ROWS = 20_000
#: One document in this many is held out, by the CRC-32 of its id.
HELD_OUT_PART = 5
#: A document counts as good from this score on.
THRESHOLD = 0.3

FEATURES = ("words", "word_length", "symbols", "capitals", "exclamations", "distinct_words", "distinct_lines")

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def statistics(docs: DataFrame, carried: Column, text: Column) -> DataFrame:
    """``carried`` (as ``row``) and the features of each text; shares are per word, character or line."""

    def without(characters: str) -> Column:
        return F.length("body") - F.length(F.translate("body", characters, ""))

    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return (
        docs.select(carried.alias("row"), F.coalesce(text.cast("string"), F.lit("")).alias("body"))
        .select("row", "body", F.split("body", r"\s+").alias("words"), F.split("body", "\n").alias("lines"))
        .select("row", F.inline(F.array(F.struct(
            F.when(F.length("body") > 0, F.size("words")).otherwise(0).cast("double").alias("words"),
            share(F.length("body"), F.size("words")).alias("word_length"),
            share(without("#*$%&|<>"), F.size("words")).alias("symbols"),
            share(without(CAPITALS), F.length("body")).alias("capitals"),
            share(without("!"), F.size("words")).alias("exclamations"),
            share(F.size(F.array_distinct("words")), F.size("words")).alias("distinct_words"),
            share(F.size(F.array_distinct("lines")), F.size("lines")).alias("distinct_lines"),
        ))))
    )


@dataclass(frozen=True)
class Rule:
    """True where each feature lies above its lower and not above its upper bound."""

    bounds: tuple[tuple[str, float | None, float | None], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        parts = []
        for name, above, upto in self.bounds:
            parts += [F.col(name) > above] if above is not None else []
            parts += [F.col(name) <= upto] if upto is not None else []
        return reduce(lambda a, b: a & b, parts)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The probability of label 1, over the columns of ``statistics``."""
        terms = [F.when(rule.holds(), F.lit(rule.weight)).otherwise(F.lit(0.0)) for rule in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def _paths(node: JavaObject, bounds: dict[str, tuple[float | None, float | None]]) -> Iterator[Rule]:
    """One rule for every node below the root of a fitted tree."""
    if bounds:
        yield Rule(tuple((name, *bounds[name]) for name in sorted(bounds)))
    if node.subtreeDepth():
        name, at = FEATURES[node.split().featureIndex()], node.split().threshold()
        above, upto = bounds.get(name, (None, None))
        yield from _paths(node.leftChild(), bounds | {name: (above, at)})
        yield from _paths(node.rightChild(), bounds | {name: (at, upto)})


def fit(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble on the columns of ``statistics`` and ``label`` (0 or 1).

    With labels of one kind only, or none, the model is a constant: the smoothed
    share of label 1.
    """
    good, n = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if good in (0, n):
        return RuleEnsemble(log((good + 1) / (n - good + 1)), ())
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"
    ).fit(examples.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), {})))
    held = F.array(*[rule.holds().cast("double") for rule in rules])
    weighed = LogisticRegression(
        featuresCol="held", labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(materialize(examples.select("label", array_to_vector(held).alias("held"))))
    weights = weighed.coefficients.toArray().tolist()
    return RuleEnsemble(
        float(weighed.intercept), tuple(Rule(r.bounds, w) for r, w in zip(rules, weights, strict=True) if w)
    )


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training; a document without an id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % HELD_OUT_PART == 0, F.lit(False))


def training_examples(
    docs: DataFrame, labels: DataFrame, text: str, id_column: str, label: str, rows: int = TRAINING_ROWS
) -> DataFrame:
    """Statistics and labels of at most ``rows`` labelled documents that are not held out."""
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(id_column).isNotNull() & ~held_out(id_column))
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(rows)
    )
    own = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    return statistics(own, F.col("label"), F.col("text")).withColumnRenamed("row", "label")


def quality_scores(
    docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "quality"
) -> DataFrame:
    """Score every document; the model learns from the labels of documents that are not held out.

    One row per document row. Null and empty texts are scored like any other,
    by statistics of zero. Repeated rows get equal scores; labels without a
    document, without an id or other than 0 and 1 are not used; of several
    labels of one document the highest counts. Other columns are not read; without
    documents there are no rows.
    """
    model = fit(materialize(training_examples(docs, labels, text, id_column, label)))
    scored = statistics(docs, F.col(id_column), F.col(text)).withColumn("score", model.score())
    return scored.select(
        F.col("row").alias(id_column),
        held_out("row").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
