"""Variation between districts: funnel limits, variation beyond chance and waiting times."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..operators.joins import first_event_in_window
from ..spec import StudySpec
from .model import PoissonFit

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tail probabilities of the funnel limits.
FUNNEL_LIMITS = {"lower_95": 0.025, "upper_95": 0.975, "lower_998": 0.001, "upper_998": 0.999}


def binomial_quantiles(trials: int, probability: float, tails: list[float]) -> np.ndarray:
    """For every tail, the smallest count whose cumulative binomial probability reaches it."""
    if probability <= 0 or probability >= 1:
        return np.full(len(tails), trials if probability >= 1 else 0)
    k = np.arange(1, trials + 1)
    steps = np.log((trials - k + 1) / k) + np.log(probability) - np.log1p(-probability)
    log_mass = trials * np.log1p(-probability) + np.concatenate([[0.0], np.cumsum(steps)])
    return np.minimum(np.searchsorted(np.cumsum(np.exp(log_mass)), tails), trials)


def funnel_limits(districts: DataFrame) -> DataFrame:
    """Exact binomial limits of each district's share around the pooled rate.

    ``districts`` has one row per district (district_id, cases, treated,
    share). The pooled rate is taken over all of them. No districts give no rows.
    """
    tails = list(FUNNEL_LIMITS.values())

    @F.pandas_udf("array<double>")
    def limits(cases: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([binomial_quantiles(n, p, tails) / n for n, p in zip(cases, rate, strict=True)])

    pooled = districts.agg(ratio(F.sum("treated"), F.sum("cases")).alias("rate")).scalar()
    return (
        districts.select("district_id", "cases", "treated", "share", pooled.alias("pooled_rate"))
        .withColumn("_limits", limits("cases", "pooled_rate"))
        .select(
            "district_id", "cases", "treated", "share", "pooled_rate",
            *[F.col("_limits")[i].alias(name) for i, name in enumerate(FUNNEL_LIMITS)],
        )
    )


def crude_totals(strata: DataFrame) -> DataFrame:
    """Patients and treated patients per district (district_id, n, observed)."""
    return strata.groupBy("district_id").agg(F.sum("n").alias("n"), F.sum("treated").alias("observed"))


def model_totals(design: DataFrame, fit: PoissonFit) -> DataFrame:
    """Per district, what ``crude_totals`` has and the expected count, over the strata that enter the fit; nothing is rounded."""
    mu = F.col("n") * F.exp(fit.linear_predictor())
    return design.filter("in_fit").groupBy("district_id").agg(
        F.sum("n").alias("n"), F.sum("treated").alias("observed"), F.sum(mu).alias("expected")
    )


def variation_beyond_chance(strata: DataFrame, design: DataFrame, fit: PoissonFit, pooled: DataFrame) -> DataFrame:
    """Variance of the district rates around their expectation, and how much of it chance explains.

    One row with expectations from the pooled rate and one with those of the
    model, which leaves out strata without all covariates. Every district
    weighs the same. Without districts both rows have nulls.
    """
    crude = crude_totals(strata).withColumn("expected", F.col("n") * pooled.select("rate").scalar())
    return _variances(crude, "crude").unionByName(_variances(model_totals(design, fit), "adjusted"))


def _variances(districts: DataFrame, basis: str) -> DataFrame:
    n, expected = F.col("n").cast("double"), F.col("expected")
    off = (F.col("observed") - expected) / n
    relative = F.try_divide(F.col("observed").cast("double"), expected)
    return districts.agg(
        F.count(F.lit(1)).alias("districts"),
        F.avg(off * off).alias("observed_variance"),
        F.avg(expected * (n - expected) / (n * n * n)).alias("chance_variance"),
        F.try_divide(F.max(relative), F.min(relative)).alias("ratio_range"),
    ).select(
        F.lit(basis).alias("basis"), "districts", "observed_variance", "chance_variance",
        (F.col("observed_variance") - F.col("chance_variance")).alias("systematic_variance"), "ratio_range",
    )


def waiting_times(patients: DataFrame, radiation: DataFrame, spec: StudySpec) -> DataFrame:
    """Days from breast-conserving surgery to the next radiotherapy start, summed up per district.

    Starts count from the day of surgery to the end of the radiotherapy
    window. Quartiles are exact: their buffer holds one entry for each
    different number of days, which the window bounds. They are null where
    nobody started.
    """
    started = first_event_in_window(
        patients.select("district_id", "tumor_id", "diagnosis_date", "bcs_day"), radiation, "tumor_id",
        "diagnosis_date", "start_date", F.col("bcs_day"), spec.radiotherapy_window_days[1], day_col="_start",
    )
    wait = F.col("_start") - F.col("bcs_day")
    return (
        started.groupBy("district_id")
        .agg(
            F.count(F.lit(1)).alias("patients"), F.count(wait).alias("started"),
            F.percentile(wait.cast("double"), [0.5, 0.25, 0.75]).alias("_q"),
        )
        .select("district_id", "patients", "started", *[F.col("_q")[i].alias(q) for i, q in enumerate(("median", "q1", "q3"))])
    )
