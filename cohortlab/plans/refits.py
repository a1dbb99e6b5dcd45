"""The rate model fitted many times at once: on resampled districts, or with some of its factors.

Thousands of separate fits would read the strata thousands of times. Here one pass
over the strata serves a Newton step of all fits: a task adds up the score and
information of every fit over its strata, Spark sums these by fit, and solves the
fits in parallel. Only the coefficients come back between passes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .model import INTERCEPT, MODEL_TERMS, YEAR_CENTRE, PoissonFit, design_column, fit_rows, non_aliased

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[non_aliased.__module__])

#: Resampled sets of districts.
RESAMPLES = 2000
#: Most Newton steps of a fit, and the change of a coefficient that ends it.
MAX_STEPS, TOLERANCE = 30, 1e-10

#: Factors whose share of the variation is told apart, with the model's variables they stand for.
FACTORS: dict[str, tuple[str, ...]] = {
    "tumour": ("stage", "histology", "grade", "nodes"),
    **{name: (name,) for name in ("age_group", "diagnosis_year", "ses_group", "centre", "east", "mastectomy_rate", "mortality_female")},
}


def _sums(
    rows: DataFrame, columns: Sequence[str], fits: int, weight: Callable[[np.ndarray], np.ndarray], beta: np.ndarray | None
) -> DataFrame:
    """Per fit, its ``x'x`` weighted by expected counts and its score; plain ``x'x`` without ``beta``.

    ``weight`` gives how often each fit counts each of some districts.
    """
    p = len(columns)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((fits, p * p + p))
        for batch in batches:
            x = batch[list(columns)].to_numpy(float)
            n, y = batch["n"].to_numpy(float), batch["treated"].to_numpy(float)
            districts, place = np.unique(batch["district_id"].to_numpy(), return_inverse=True)
            times = weight(districts)
            for i in range(fits):
                own = times[i, place]
                if beta is None:
                    sums[i, : p * p] += ((x * own[:, None]).T @ x).ravel()
                    continue
                mu = own * n * np.exp(x @ beta[i])
                sums[i, : p * p] += ((x * mu[:, None]).T @ x).ravel()
                sums[i, p * p :] += x.T @ (own * y - mu)
        yield pd.DataFrame({"fit": np.arange(fits), "sums": list(sums)})

    source = rows.select("district_id", "n", "treated", *[F.col(c).cast("double").alias(c) for c in columns])
    return (
        source.mapInPandas(add_up, "fit int, sums array<double>")
        .groupBy("fit").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        .select("fit", vector_to_array("sums").alias("sums"))
    )


def _collected(per_fit: DataFrame, solve: Callable[[int, np.ndarray], np.ndarray], fits: int, width: int) -> np.ndarray:
    """What ``solve`` makes of each fit's sums: one row of ``width`` numbers per fit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [solve(i, np.asarray(sums)) for i, sums in zip(batch["fit"], batch["sums"], strict=True)]
            yield pd.DataFrame({"fit": batch["fit"], "out": found})

    out = np.zeros((fits, width))
    for row in per_fit.mapInPandas(run, "fit int, out array<double>").collect():
        out[row["fit"]] = row["out"]
    return out


def fit_many(
    rows: DataFrame, columns: Sequence[str], allowed: np.ndarray, weight: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of many Poisson fits over the same strata, and which columns each has.

    ``rows`` come from ``fit_rows``. ``allowed`` (fit by column) names the columns each
    fit may use; those aliased with earlier ones are dropped. Dropped ones get 0.
    """
    fits, p = allowed.shape

    def unaliased(i: int, sums: np.ndarray) -> np.ndarray:
        own = np.flatnonzero(allowed[i])
        kept = np.zeros(p)
        kept[own[non_aliased(sums[: p * p].reshape(p, p)[np.ix_(own, own)])]] = 1.0
        return kept

    kept = _collected(_sums(rows, columns, fits, weight, None), unaliased, fits, p) > 0
    beta = np.where(kept, start, 0.0)
    for _ in range(MAX_STEPS):

        def step(i: int, sums: np.ndarray) -> np.ndarray:
            own = np.flatnonzero(kept[i])
            information = sums[: p * p].reshape(p, p)[np.ix_(own, own)]
            # A term without treated patients has no finite estimate; its information fades away.
            information[np.diag_indices(len(own))] += 1e-9
            out = np.zeros(p)
            # A step of more than 2 would change a rate by over seven times.
            out[own] = np.clip(np.linalg.solve(information, sums[p * p :][own]), -2.0, 2.0)
            return out

        change = _collected(_sums(rows, columns, fits, weight, beta), step, fits, p)
        beta = beta + change
        if np.abs(change).max() < TOLERANCE:
            break
    return beta, kept


def _start(fit: PoissonFit, columns: Sequence[str]) -> np.ndarray:
    """The coefficients of a fit on the centred rows of ``fit_rows``."""
    start = np.zeros(len(columns))
    for column, b in zip(fit.columns, fit.beta, strict=True):
        start[columns.index(column)] = b
    year = design_column("diagnosis_year")
    if year in fit.columns:
        start[0] += YEAR_CENTRE * start[columns.index(year)]
    return start


def drawn_districts(districts: int, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws each district; every resample draws as many as there are."""
    rng = np.random.default_rng(seed)
    return np.stack([np.bincount(rng.integers(districts, size=districts), minlength=districts) for _ in range(resamples)])


def bootstrap_limits(
    design: DataFrame, fit: PoissonFit, resamples: int = RESAMPLES, seed: int = 1, tails: tuple[float, float] = (0.025, 0.975)
) -> DataFrame:
    """Rate ratios with limits from refitting the model on resampled districts (variable, irr, ll, ul, kept).

    ``kept`` is the share of resamples in which the term can be estimated; the limits
    are quantiles over these. The draws depend on the seed and the districts' ids
    alone. No strata give no rows; a single district is an error.
    """
    spark = design.sparkSession
    schema = "variable string, irr double, ll double, ul double, kept double"
    if not fit.columns:
        return spark.createDataFrame([], schema)
    rows = fit_rows(design)
    districts = np.array(sorted(r[0] for r in rows.select("district_id").distinct().collect()))
    if len(districts) < 2:
        raise ValueError("resampling needs at least two districts")
    draws = drawn_districts(len(districts), resamples, seed).astype(np.uint16)
    columns = list(fit.columns)
    beta, kept = fit_many(
        rows, columns, np.ones((resamples, len(columns)), bool), lambda some: draws[:, np.searchsorted(districts, some)].astype(float),
        np.tile(_start(fit, columns), (resamples, 1)),
    )
    out = []
    for j, term in enumerate(fit.terms):
        if term != INTERCEPT:
            ratios = np.exp(beta[kept[:, j], j])
            low, high = np.quantile(ratios, tails).tolist() if len(ratios) else (None, None)
            out.append((term, float(np.exp(fit.beta[j])), low, high, float(kept[:, j].mean())))
    return spark.createDataFrame(out, schema)


def systematic_variances(rows: DataFrame, columns: Sequence[str], beta: np.ndarray) -> np.ndarray:
    """Variance of the district rates around each fit's expectation, less the part that chance explains."""
    fits = len(beta)

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["n"].to_numpy(float)
            mu = np.exp(batch[list(columns)].to_numpy(float) @ beta.T) * n[:, None]
            districts, place = np.unique(batch["district_id"].to_numpy(), return_inverse=True)
            sums = np.zeros((len(districts), fits + 2))
            np.add.at(sums, place, np.column_stack([n, batch["treated"].to_numpy(float), mu]))
            yield pd.DataFrame({"district_id": districts, "sums": list(sums)})

    def off(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.stack(batch["sums"])
            n, o, e = sums[:, :1], sums[:, 1:2], sums[:, 2:]
            yield pd.DataFrame({"v": list(((o - e) / n) ** 2 - e * (n - e) / n**3)})

    source = rows.select("district_id", "n", "treated", *[F.col(c).cast("double").alias(c) for c in columns])
    mean = (
        source.mapInPandas(expected, "district_id int, sums array<double>")
        .groupBy("district_id").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        .select(vector_to_array("sums").alias("sums"))
        .mapInPandas(off, "v array<double>")
        .agg(Summarizer.mean(array_to_vector("v")).alias("v"))
    )
    return mean.first()["v"].toArray()


def average_drops(value: dict[frozenset, float], names: Sequence[str]) -> dict[str, float]:
    """By how much each name lowers the value when it is added, on average over all orders of adding them."""
    k, out = len(names), {}
    for name in names:
        others = [n for n in names if n != name]
        out[name] = sum(
            factorial(size) * factorial(k - 1 - size) / factorial(k) * (value[frozenset(some)] - value[frozenset(some) | {name}])
            for size in range(k) for some in combinations(others, size)
        )
    return out


def variation_by_factor(design: DataFrame, fit: PoissonFit, levels: dict[str, list[str]]) -> DataFrame:
    """How much of the variation between districts each factor explains (factor, explained, share).

    The model is fitted with every subset of the factors, always over the same
    strata. A factor explains the average drop in variance when it is added, so the
    factors' parts add up to the drop from no factors to all of them. Parts can be
    negative. Without strata both columns are null.
    """
    spark: SparkSession = design.sparkSession
    schema = "factor string, explained double, share double"
    if not fit.columns:
        return spark.createDataFrame([(name, None, None) for name in FACTORS], schema)
    owner = {variable: name for name, variables in FACTORS.items() for variable in variables}
    columns, factor = ["_one"], [None]
    for kind, variable, _ in MODEL_TERMS:
        for term in [f"{variable}{level}" for level in levels.get(variable, [])[1:]] if kind == "factor" else [variable]:
            columns.append(design_column(term))
            factor.append(owner[variable])
    subsets = [frozenset(some) for size in range(len(FACTORS) + 1) for some in combinations(FACTORS, size)]
    allowed = np.array([[f is None or f in subset for f in factor] for subset in subsets])
    rows = fit_rows(design)
    total = rows.agg(F.sum("treated") / F.sum("n")).first()[0]
    start = np.zeros(allowed.shape)
    start[:, 0] = np.log(total) if total else 0.0
    beta, _ = fit_many(rows, columns, allowed, lambda some: np.ones((len(subsets), len(some))), start)
    value = dict(zip(subsets, systematic_variances(rows, columns, beta).tolist(), strict=True))
    none = value[frozenset()]
    explained = average_drops(value, list(FACTORS))
    return spark.createDataFrame([(name, x, x / none if none > 0 else None) for name, x in explained.items()], schema)
