"""Radiotherapy receipt by patient factors, with a random intercept for each district.

The intercepts are integrated out of the likelihood numerically. The points of this
integration follow each district's own posterior, so a few of them are exact enough for
districts of any size. The strata are packed into one row per district once; each Newton
step is then one pass over these rows, which adds up the log-likelihood and its
first and second derivatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from .model import INTERCEPT, PoissonFit, fit_rows

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points of the numerical integration over a district's intercept.
POINTS = 32
#: exp of this times the intercepts' standard deviation is the median odds ratio between two districts.
MEDIAN_ODDS = 0.953873
#: Spread of the intercepts from which the search starts.
FIRST_SPREAD = 0.3
MAX_STEPS, TOLERANCE = 60, 1e-9


def packed_districts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per district with all of its strata (x..., n, treated); the factors' levels and years bound their number."""
    values = F.array(*[F.col(c).cast("double") for c in (*columns, "n", "treated")])
    return rows.groupBy("district_id").agg(F.collect_list(values).alias("strata"))


def district_likelihood(x: np.ndarray, n: np.ndarray, y: np.ndarray, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of one district, its gradient and second derivatives in (coefficients, spread).

    The binomial coefficients, which don't depend on these, are left out.
    """
    fixed, spread = x @ theta[:-1], theta[-1]
    chance = lambda eta: 0.5 * (1 + np.tanh(eta / 2))
    mode = 0.0
    for _ in range(100):  # the posterior of the intercept is log-concave
        p = chance(fixed + spread * mode)
        curvature = 1 + spread**2 * (n * p * (1 - p)).sum()
        change = (spread * (y - n * p).sum() - mode) / curvature
        mode += np.clip(change, -1, 1)
        if abs(change) < 1e-12:
            break
    points, weights = np.polynomial.hermite.hermgauss(POINTS)
    u = mode + np.sqrt(2 / curvature) * points
    eta = fixed[:, None] + spread * u
    logs = (y[:, None] * eta - n[:, None] * np.logaddexp(0, eta)).sum(axis=0) - u**2 / 2 + points**2 + np.log(weights)
    top = logs.max()
    share = np.exp(logs - top)
    value = top + np.log(share.sum()) - np.log(np.pi * curvature) / 2
    share /= share.sum()

    p = chance(eta)
    off, variance = y[:, None] - n[:, None] * p, n[:, None] * p * (1 - p)
    scores = np.vstack([x.T @ off, u * off.sum(axis=0)])
    gradient = scores @ share
    second = (scores * share) @ scores.T - np.outer(gradient, gradient)
    second[:-1, :-1] -= (x * (variance @ share)[:, None]).T @ x
    mixed = x.T @ (variance @ (share * u))
    second[:-1, -1] -= mixed
    second[-1, :-1] -= mixed
    second[-1, -1] -= variance.sum(axis=0) @ (share * u**2)
    return float(value), gradient, second


def likelihood(districts: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """``district_likelihood`` summed over all districts."""
    k = len(theta)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(1 + k + k * k)
        for batch in batches:
            for strata in batch["strata"]:
                rows = np.stack(strata)
                value, gradient, second = district_likelihood(rows[:, :-2], rows[:, -2], rows[:, -1], theta)
                sums += np.concatenate([[value], gradient, second.ravel()])
        yield pd.DataFrame({"sums": [sums]})

    parts = districts.select("strata").mapInPandas(add_up, "sums array<double>")
    sums = parts.agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).first()["sums"].toArray()
    return float(sums[0]), sums[1 : k + 1], sums[k + 1 :].reshape(k, k)


@dataclass
class _Maximum:
    theta: np.ndarray
    value: float
    second: np.ndarray


def maximum(districts: DataFrame, start: np.ndarray, free: Sequence[int]) -> _Maximum:
    """Newton's method over the ``free`` parameters; steps that don't raise the likelihood are halved."""
    theta, free = start.copy(), np.array(free)
    value, gradient, second = likelihood(districts, theta)
    for _ in range(MAX_STEPS):
        sizes, directions = np.linalg.eigh(-second[np.ix_(free, free)])
        # Where the likelihood isn't concave, go uphill by the size of the curvature.
        sizes = np.maximum(np.abs(sizes), 1e-9 * np.abs(sizes).max())
        step = directions @ ((directions.T @ gradient[free]) / sizes)
        if gradient[free] @ step < TOLERANCE**1.5:
            break
        for _ in range(30):
            tried = theta.copy()
            tried[free] += step
            new = likelihood(districts, tried)
            if new[0] >= value - 1e-11 * abs(value):
                break
            step = step / 2
        theta, (value, gradient, second) = tried, new
        if np.abs(step).max() < TOLERANCE:
            break
    return _Maximum(theta, value, second)


def multilevel_odds(design: DataFrame, fit: PoissonFit, z_value: float = 1.96) -> DataFrame:
    """Odds ratios of radiotherapy among patients of one district, and how much districts differ.

    One row per term that ``fit`` keeps (variable, odds_ratio, lower, upper), without
    the intercept, and the row ``district`` with the variance of the districts'
    intercepts and the median odds ratio between two of them. The variance is 0 if
    no spread fits better than none. Without strata there are no rows.
    """
    spark = design.sparkSession
    schema = "variable string, odds_ratio double, lower double, upper double, variance double"
    if not fit.columns:
        return spark.createDataFrame([], schema)
    districts = materialize(packed_districts(fit_rows(design), fit.columns))
    p = len(fit.columns)
    best = maximum(districts, np.zeros(p + 1), range(p))
    free = list(range(p))
    start = best.theta.copy()
    start[-1] = FIRST_SPREAD
    spread = maximum(districts, start, range(p + 1))
    if spread.value > best.value + 1e-9 * max(1.0, abs(best.value) * 1e-3) and abs(spread.theta[-1]) > 1e-6:
        best, free = spread, list(range(p + 1))
    errors = np.sqrt(np.diag(np.linalg.inv(-best.second[np.ix_(free, free)])))
    rows = [
        (term, *np.exp([b, b - z_value * se, b + z_value * se]).tolist(), None)
        for term, b, se in zip(fit.terms, best.theta, errors)
        if term != INTERCEPT
    ]
    sd = abs(float(best.theta[-1]))
    return spark.createDataFrame([*rows, ("district", float(np.exp(MEDIAN_ODDS * sd)), None, None, sd * sd)], schema)
