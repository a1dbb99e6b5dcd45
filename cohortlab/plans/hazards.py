"""Cox regression of death after surgery.

The model compares those who die on a day with all who are still followed then. Days are
few, whatever the number of patients: Spark adds up the risk sets' sums per day, and
only these sums are combined into the likelihood and its derivatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from .model import FACTOR_LEVELS, non_aliased

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ages are counted from here inside the fit, which changes no ratio.
AGE_CENTRE = 60.0
MAX_STEPS, TOLERANCE = 50, 1e-10


def _day_sums(rows: DataFrame, terms: Sequence[str], beta: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per day, latest first: deaths and their covariates; sums of relative risks over all who leave, and over the dead."""
    p = len(terms)
    width = 1 + p + p * p

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, n = batch[list(terms)].to_numpy(float), batch["n"].to_numpy(float)
            dead = n * (batch["status"].to_numpy() == 1)
            risk = np.exp(x @ beta)
            powers = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
            days, place = np.unique(batch["fu_days"].to_numpy(), return_inverse=True)
            sums = np.zeros((len(days), 1 + p + 2 * width))
            np.add.at(sums, place, np.column_stack([powers[:, : 1 + p] * dead[:, None], powers * (n * risk)[:, None], powers * (dead * risk)[:, None]]))
            yield pd.DataFrame({"day": days, "sums": list(sums)})

    found = (
        rows.select("fu_days", "status", "n", *terms).mapInPandas(add_up, "day int, sums array<double>")
        .groupBy("day").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    )
    sums = np.array([r["sums"].toArray() for r in sorted(found, key=lambda r: -r["day"])]).reshape(-1, 1 + p + 2 * width)
    return sums[:, : 1 + p], sums[:, 1 + p : 1 + p + width], sums[:, 1 + p + width :]


def partial_likelihood(rows: DataFrame, terms: Sequence[str], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logarithm of the partial likelihood with Efron's rule for ties, its gradient and second derivatives."""
    p = len(terms)
    deaths, leaving, dying = _day_sums(rows, terms, beta)
    at_risk = np.cumsum(leaving, axis=0)
    value, gradient, second = float(deaths[:, 1:].sum(axis=0) @ beta), deaths[:, 1:].sum(axis=0), np.zeros((p, p))
    for d, risk, dead in zip(deaths[:, 0], at_risk, dying, strict=True):
        if d == 0:
            continue
        # The k-th of d deaths on one day counts the dead as present by a share of 1 - k/d.
        gone = np.arange(int(round(d))) / d
        total = risk[0] - gone * dead[0]
        value -= np.log(total).sum()
        one, some = (1 / total).sum(), (gone / total).sum()
        gradient = gradient - (risk[1 : p + 1] * one - dead[1 : p + 1] * some)
        second -= (risk[p + 1 :] * one - dead[p + 1 :] * some).reshape(p, p)
        mixed = np.outer(risk[1 : p + 1], dead[1 : p + 1])
        second += np.outer(risk[1 : p + 1], risk[1 : p + 1]) * (1 / total**2).sum() - (mixed + mixed.T) * (gone / total**2).sum()
        second += np.outer(dead[1 : p + 1], dead[1 : p + 1]) * (gone**2 / total**2).sum()
    return value, gradient, second


def fit_cox(rows: DataFrame, terms: Sequence[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Terms that can be told apart, their coefficients and standard errors.

    ``rows`` have fu_days, status (1 for a death), n patients and the terms as numbers.
    """
    value, gradient, second = partial_likelihood(rows, terms, np.zeros(len(terms)))
    kept = non_aliased(-second)
    beta = np.zeros(len(terms))
    for _ in range(MAX_STEPS):
        step = np.zeros(len(terms))
        step[kept] = np.linalg.solve(-second[np.ix_(kept, kept)], gradient[kept])
        for _ in range(30):
            new = partial_likelihood(rows, terms, beta + step)
            if new[0] >= value - 1e-11 * abs(value):
                break
            step = step / 2
        beta, (value, gradient, second) = beta + step, new
        if np.abs(step).max() < TOLERANCE:
            break
    return kept, beta[kept], np.sqrt(np.diag(np.linalg.inv(-second[np.ix_(kept, kept)])))


def hazard_ratios(outcomes: DataFrame, z_value: float = 1.96) -> DataFrame:
    """How surgery, radiotherapy, age, stage and grade change the hazard of death (one row per term).

    ``outcomes`` have surgery, rt, age_rounded, stage, grade, fu_days and status; rows
    without a stage or an age are left out. A group without deaths has the ratio 0 and no
    limits, and is left out of the fit. Terms that can't be told from others have no
    ratio, nor has age if nobody died. No rows give no terms.
    """
    spark = outcomes.sparkSession
    keys = ("surgery", "rt", "age_rounded", "stage", "grade", "fu_days", "status")
    # Equal patients are one row from here on.
    rows = materialize(outcomes.dropna(subset=["stage", "age_rounded"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    schema = "variable string, patients bigint, deaths bigint, hazard_ratio double, lower double, upper double"
    levels = rows.agg(F.sort_array(F.collect_set("stage")), F.sort_array(F.collect_set("grade"))).first()
    if not levels[0]:
        return spark.createDataFrame([], schema)
    terms: dict[str, Column] = {"mastectomy": F.col("surgery") == "mastectomy first", "rt": F.col("rt") == 1}
    for name, own in zip(("stage", "grade"), levels):
        terms |= {f"{name}{level}": F.col(name) == level for level in own if level != FACTOR_LEVELS[name][0]}
    number = {f"_{i}": when.cast("double") for i, when in enumerate(terms.values())}
    rows = rows.withColumns({**number, "_age": F.col("age_rounded") - AGE_CENTRE})
    n, dead = F.col("n"), F.col("n") * F.col("status")
    counts = rows.agg(*[F.sum(x * c).cast("bigint") for c in (*map(F.col, number), F.lit(1)) for x in (n, dead)]).first()
    names = [*terms, "age_rounded"]
    patients, deaths = dict(zip(names, counts[::2])), dict(zip(names, counts[1::2]))
    fitted, columns = [], []
    for name, column in zip(names, [*number, "_age"]):
        if deaths[name]:
            fitted.append(name)
            columns.append(column)
        elif name != "age_rounded":
            rows = rows.filter(F.col(column) == 0)
    ratios = {name: (0.0, None, None) for name in terms if not deaths[name]}
    if fitted:
        kept, beta, errors = fit_cox(rows, columns)
        for i, b, se in zip(kept, beta, errors, strict=True):
            ratios[fitted[i]] = tuple(np.exp([b, b - z_value * se, b + z_value * se]).tolist())
    return spark.createDataFrame([(name, patients[name], deaths[name], *ratios.get(name, (None,) * 3)) for name in names], schema)
