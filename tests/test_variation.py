"""Funnel limits, variation beyond chance, waiting times and survival curves on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.plans.model import PoissonFit
from cohortlab.plans.survival import survival_curves
from cohortlab.plans.variation import binomial_quantiles, funnel_limits, variation_beyond_chance, waiting_times
from cohortlab.spec import DEFAULT_SPEC


def test_binomial_quantiles_match_exact_sums():
    tails = [0.001, 0.025, 0.5, 0.975, 0.999]
    for n, p in ((40, 0.75), (1, 0.3), (30, 0.01), (97, 0.5)):
        mass = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        expected = [next(q for q in range(n + 1) if math.fsum(mass[: q + 1]) >= a) for a in tails]
        assert binomial_quantiles(n, p, tails).tolist() == expected
    assert binomial_quantiles(40, 0.75, [0.025, 0.975, 0.001, 0.999]).tolist() == [24, 35, 21, 38]
    assert binomial_quantiles(9, 0.0, tails).tolist() == [0] * 5
    assert binomial_quantiles(9, 1.0, tails).tolist() == [9] * 5
    # Far more cases than a double can hold as one power.
    assert abs(binomial_quantiles(1_000_000, 0.75, [0.5])[0] - 750_000) <= 1


def test_funnel_limits(spark):
    schema = "district_id int, cases bigint, treated bigint, share double"
    rows = funnel_limits(spark.createDataFrame([(1, 40, 36, 0.9), (2, 40, 24, 0.6)], schema)).collect()
    assert {r["pooled_rate"] for r in rows} == {0.75}
    assert {tuple(r)[5:] for r in rows} == {(24 / 40, 35 / 40, 21 / 40, 38 / 40)}
    assert funnel_limits(spark.createDataFrame([], schema)).collect() == []


def test_survival_curve(spark):
    rows = [("a", 1, 400, 1), ("a", 1, 500, 0), ("a", 1, 731, 0), ("a", 1, 731, 0), ("b", 0, 400, 0), ("b", 0, 410, 1)]
    df = spark.createDataFrame(rows, "surgery string, rt int, fu_days int, status int")
    got = {(r["surgery"], r["day"]): tuple(r)[3:] for r in survival_curves(df).collect()}
    assert [got["a", d][:3] for d in (400, 500, 731)] == [(4, 1, 0), (3, 0, 1), (2, 0, 2)]
    for day in (400, 500, 731):
        assert got["a", day][3:] == pytest.approx((0.75, 0.216506), abs=1e-6)
    assert got["b", 400] == (2, 0, 1, 1.0, 0.0)
    assert got["b", 410] == (1, 1, 0, 0.0, None)


def test_waiting_times(spark):
    start = dt.date(2021, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    patients = spark.createDataFrame(
        [(1, t, start, 5) for t in range(1, 6)] + [(2, 9, start, 0)], "district_id int, tumor_id bigint, diagnosis_date date, bcs_day int"
    )
    # Tumour 1 also started before surgery; tumour 5 started too late.
    series = [(1, day(2)), (1, day(15)), (1, day(15)), (2, day(25)), (3, day(45)), (4, day(85)), (4, None), (5, day(366))]
    radiation = spark.createDataFrame(series, "tumor_id bigint, start_date date")
    got = sorted(tuple(r) for r in waiting_times(patients, radiation, DEFAULT_SPEC).collect())
    assert got == [(1, 5, 4, 30.0, 17.5, 50.0), (2, 1, 0, None, None, None)]


def test_variation_beyond_chance(spark):
    strata = spark.createDataFrame([(1, 10, 8, True), (1, 10, 7, True), (2, 20, 5, True), (3, 10, 10, False)],
                                   "district_id int, n bigint, treated bigint, in_fit boolean")
    fit = PoissonFit(["(Intercept)"], ["_one"], [math.log(0.5)], None, None, 2, 1)
    pooled = strata.agg((F.sum("treated") / F.sum("n")).alias("rate"))
    rows = {r["basis"]: r for r in variation_beyond_chance(strata, strata, fit, pooled).collect()}
    adjusted = rows["adjusted"]
    assert adjusted["districts"] == 2
    assert adjusted["observed_variance"] == pytest.approx(0.25**2)
    assert adjusted["chance_variance"] == pytest.approx(0.25 / 20)
    assert adjusted["systematic_variance"] == pytest.approx(0.25**2 - 0.25 / 20)
    assert adjusted["ratio_range"] == pytest.approx(3.0)
    crude = rows["crude"]
    assert crude["districts"] == 3
    assert crude["observed_variance"] == pytest.approx(((0.75 - 0.6) ** 2 + (0.25 - 0.6) ** 2 + 0.4**2) / 3)
    assert crude["chance_variance"] == pytest.approx(0.24 * (1 / 20 + 1 / 20 + 1 / 10) / 3)
    assert crude["ratio_range"] == pytest.approx(4.0)
    none = variation_beyond_chance(strata.limit(0), strata.limit(0), fit, pooled).collect()
    assert sorted(tuple(r) for r in none) == [("adjusted", 0, None, None, None, None), ("crude", 0, None, None, None, None)]
