"""District rates that lean on the model where a district has few patients.

A district's true rate is taken to follow a beta distribution around the rate that the
model expects there. How tightly, is one number for all districts: the weight of the
expectation in patients. It is the one that makes the observed counts most probable.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Logarithms of the smallest and largest weight that is looked for, and how many are tried in a pass.
RANGE, TRIED = (-12.0, 23.0), 240
#: Terms added up before the asymptotic series of the gamma function takes over.
_SHIFT = 24


def log_rising(a: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of ``a (a + 1) ... (a + k - 1)`` and its derivative in ``a``, exact for large arguments too."""
    value = slope = np.zeros(np.broadcast_shapes(np.shape(a), np.shape(k)))
    for j in range(_SHIFT):
        value = value - np.log1p(k / (a + j))
        slope = slope + k / ((a + j) * (a + j + k))
    low, high = a + _SHIFT, a + _SHIFT + k
    grown = np.log1p(k / low)
    series = lambda z: 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    steeper = lambda z: -1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    value = value + (low - 0.5) * grown + k * np.log(high) - k + series(high) - series(low)
    return value, slope + grown + steeper(high) - steeper(low)


def _evidence(n: np.ndarray, o: np.ndarray, e: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each weight, by how much the counts are more probable than without any spread; then its slope in the weight's logarithm."""
    n, o, e = n[:, None], o[:, None], e[:, None]
    parts = [(weights * e, o, e), (weights * (1 - e), n - o, 1 - e)]
    value, slope = (-x for x in log_rising(weights + 0 * e, n))
    for a, k, share in parts:
        v, d = log_rising(a, k)
        value = value + v - k * np.log(share)
        slope = slope + share * d
    return np.concatenate([value.sum(axis=0), (weights * slope).sum(axis=0)])


def common_weight(districts: DataFrame) -> float | None:
    """The weight of the expectation that makes all counts most probable; None if more is always better.

    ``districts`` has n, observed and the expected rate e below 1.
    """

    def evidence(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(2 * len(weights))
            for batch in batches:
                sums += _evidence(*(batch[c].to_numpy(float) for c in ("n", "observed", "e")), weights)
            yield pd.DataFrame({"sums": [sums]})

        parts = districts.select("n", "observed", "e").mapInPandas(add_up, "sums array<double>")
        sums = parts.agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).first()["sums"].toArray()
        return sums[: len(weights)], sums[len(weights) :]

    # Whether some spread fits better than none is known exactly.
    n, o, e = F.col("n").cast("double"), F.col("observed").cast("double"), F.col("e")
    left = n - o
    spread = districts.agg(F.sum(o * (o - 1) / e + left * (left - 1) / (1 - e) - n * (n - 1))).first()[0]
    if spread is None:
        return None
    low, high = RANGE
    grid = np.linspace(low, high, TRIED)
    value, _ = evidence(np.exp(grid))
    best = int(np.argmax(value))
    if spread <= 0 and value[best] < 1e-7:
        return None
    low, high = grid[max(0, best - 1)], grid[min(TRIED - 1, best + 1)]
    while high - low > 1e-12 * max(1.0, abs(low)):
        grid = np.linspace(low, high, TRIED)
        falls = np.flatnonzero(evidence(np.exp(grid))[1] <= 0)
        first = int(falls[0]) if len(falls) else TRIED - 1
        if first == 0 or (high - low) < 1e-10:
            break
        low, high = grid[first - 1], grid[first]
    return float(np.exp((low + high) / 2))


def beta_quantiles(a: float, b: float, tails: Sequence[float]) -> list[float]:
    """Quantiles of a beta distribution, by integrating its density over the log odds."""
    density = lambda t: np.exp(-a * np.logaddexp(0, -t) - b * np.logaddexp(0, t) - top)
    top = 0.0
    mode, sd = np.log(a / b), np.sqrt(1 / a + 1 / b)
    top = -a * np.logaddexp(0, -mode) - b * np.logaddexp(0, mode)
    # Panels grow away from the mode, to where the density has fallen by over 40 powers of e.
    growth = np.expm1(np.linspace(0, 5, 81)) / np.expm1(5)
    reach = lambda x: 12 * sd + 45 / x
    edges = np.concatenate([mode - reach(a) * growth[::-1], mode + reach(b) * growth[1:]])
    nodes, weights = np.polynomial.legendre.leggauss(20)

    def area(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        half = (high - low) / 2
        return (density((low + half)[..., None] + half[..., None] * nodes) @ weights) * half

    below = np.concatenate([[0.0], np.cumsum(area(edges[:-1], edges[1:]))])
    found = []
    for tail in tails:
        wanted = tail * below[-1]
        i = min(int(np.searchsorted(below, wanted, "right")) - 1, len(edges) - 2)
        low, high = edges[i], edges[i + 1]
        for _ in range(60):
            middle = (low + high) / 2
            if below[i] + area(edges[i], middle) < wanted:
                low = middle
            else:
                high = middle
        found.append(float(np.exp(-np.logaddexp(0, -low))))
    return found


def shrunken_rates(totals: DataFrame, tails: tuple[float, float] = (0.025, 0.975)) -> DataFrame:
    """Rate of every district between the observed and the expected one, with credible limits.

    ``totals`` has one row per district: n, observed and expected counts. If the
    districts differ no more than by chance, all have their expected rate. A district
    whose expected rate is 1 or more has no shrunken rate and no say in the others'.
    """
    stored = materialize(totals.withColumn("e", F.col("expected") / F.col("n")))
    weight = common_weight(stored.filter("e < 1"))

    @F.pandas_udf("array<double>")
    def limits(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([beta_quantiles(x, y, tails) for x, y in zip(a, b, strict=True)])

    e, n, o = F.col("e"), F.col("n"), F.col("observed")
    columns = [
        "district_id", n.cast("bigint").alias("patients"), o.cast("bigint").alias("treated"), (o / n).alias("observed_rate"), e.alias("expected_rate")
    ]
    known = stored.filter("e < 1")
    if weight is None:
        rates = known.select(*columns, *[e.alias(name) for name in ("rate", "lower", "upper")])
    else:
        w = F.lit(weight)
        rates = known.withColumn("_limits", limits(o + w * e, n - o + w * (1 - e))).select(
            *columns, ((o + w * e) / (n + w)).alias("rate"), F.col("_limits")[0].alias("lower"), F.col("_limits")[1].alias("upper")
        )
    none = F.lit(None).cast("double")
    return rates.unionByName(stored.filter("e >= 1").select(*columns, *[none.alias(name) for name in ("rate", "lower", "upper")]))
