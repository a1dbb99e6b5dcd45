"""Hazards, start curves, balance and imputation, on patients made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions import clinical
from cohortlab.plans import model as M
from cohortlab.plans.balance import balance
from cohortlab.plans.cohort import operation_flags
from cohortlab.plans.hazards import hazard_ratios, partial_likelihood
from cohortlab.plans.imputation import rates_with_imputed_stage
from cohortlab.plans.survival import start_curves
from cohortlab.spec import DEFAULT_SPEC

OUTCOMES = "surgery string, rt int, age_rounded int, stage string, grade string, fu_days int, status int"


def followed(n, seed):
    """Patients with many deaths on the same days; radiotherapy halves the hazard."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        rt, age = int(rng.random() < 0.6), int(rng.integers(40, 85))
        day = int(366 + rng.exponential(200 * 2.0**rt))
        rows.append((
            str(rng.choice(["mastectomy first", "breast-conserving"])), rt, age, str(rng.choice(["IA", "IB"])), "well/moderately",
            min(day // 10 * 10, 731), int(day < 731),
        ))
    return rows


def efron(rows, x, beta):
    """The partial likelihood, patient by patient."""
    days, dead, risk = np.array([r[5] for r in rows]), np.array([r[6] for r in rows]) == 1, np.exp(x @ beta)
    total = 0.0
    for day in sorted(set(days[dead])):
        now, d = dead & (days == day), int((dead & (days == day)).sum())
        total += np.log(risk[now]).sum() - sum(math.log(risk[days >= day].sum() - k / d * risk[now].sum()) for k in range(d))
    return total


def test_hazard_ratios_maximise_the_partial_likelihood(spark):
    rows = followed(400, 1)
    more = [("breast-conserving", 1, 50, "IV", "unknown", 500, 0), ("breast-conserving", 1, 50, None, "unknown", 500, 1)]
    found = {r["variable"]: r for r in hazard_ratios(spark.createDataFrame(rows + more, OUTCOMES)).collect()}
    assert tuple(found["stageIV"])[1:] == (1, 0, 0.0, None, None)
    assert (found["age_rounded"]["patients"], found["rt"]["patients"]) == (401, sum(r[1] for r in rows) + 1)
    assert found["rt"]["hazard_ratio"] == pytest.approx(0.5, abs=0.15)
    names = ["mastectomy", "rt", "stageIB", "age_rounded"]
    x = np.array([[r[0] == "mastectomy first", r[1], r[3] == "IB", r[2]] for r in rows], float)
    beta = np.log([found[n]["hazard_ratio"] for n in names])
    e = 1e-4 * np.eye(4) / [1, 1, 1, 50]
    value = lambda b: efron(rows, x, b)
    slopes = [(value(beta + e[i]) - value(beta - e[i])) / (2 * e[i, i]) for i in range(4)]
    assert slopes == pytest.approx([0.0] * 4, abs=1e-3)
    second = [[(value(beta + a + b) - value(beta + a - b) - value(beta - a + b) + value(beta - a - b)) / (4 * a.max() * b.max()) for b in e] for a in e]
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array(second))))
    for name, b, se in zip(names, beta, errors, strict=True):
        assert math.log(found[name]["upper"]) == pytest.approx(b + 1.96 * se, abs=1e-3)


def test_partial_likelihood_of_hand_made_rows(spark):
    rows = spark.createDataFrame([(400, 1, 2, 0.0), (400, 1, 1, 1.0), (500, 0, 3, 1.0)], "fu_days int, status int, n int, x double")
    value, *_ = partial_likelihood(rows, ["x"], np.array([math.log(2)]))
    # Relative risks 1, 1, 2 of the dead and 2, 2, 2 of the others.
    assert value == pytest.approx(math.log(2) - math.log(10) - math.log(10 - 4 / 3) - math.log(10 - 8 / 3))


def test_no_deaths_and_no_patients(spark):
    df = spark.createDataFrame([("breast-conserving", 1, 50, "IA", "poorly", 500, 0)], OUTCOMES)
    found = {r["variable"]: tuple(r)[1:] for r in hazard_ratios(df).collect()}
    assert found["rt"] == (1, 0, 0.0, None, None) and found["age_rounded"] == (1, 0, None, None, None)
    assert hazard_ratios(df.limit(0)).collect() == []


def test_start_curve(spark):
    first = dt.date(2021, 1, 1)
    day = lambda n: None if n is None else first + dt.timedelta(days=n)
    # Surgery on day 10. Group a: start after 30 days, death after 40, end of study (moved by the diagnosis) after 50, start after 60.
    late = DEFAULT_SPEC.study_end - dt.timedelta(days=60)
    patients = [
        (1, first, 10, None, "a"), (2, first, 10, day(50), "a"), (3, late, 10, None, "a"), (4, first, 10, None, "a"),
        # Group b: a start and a death on one day, a death before surgery, a start before surgery only, and a start after over a year.
        (5, first, 10, day(15), "b"), (6, first, 10, day(8), "b"), (7, first, 10, day(500), "b"), (8, first, 10, None, "b"),
    ]
    radiation = [(1, day(40)), (1, day(45)), (4, day(70)), (5, day(15)), (6, day(12)), (7, day(3)), (8, day(400)), (8, None), (3, DEFAULT_SPEC.study_end + dt.timedelta(1))]
    curves = start_curves(
        spark.createDataFrame(patients, "tumor_id long, diagnosis_date date, bcs_day int, death_date date, age_group string"),
        spark.createDataFrame(radiation, "tumor_id long, start_date date"), DEFAULT_SPEC,
    )
    found = {(r["age_group"], r["day"]): tuple(r)[2:] for r in curves.collect()}
    assert found == {
        ("a", 30): (4, 1, 0, 0, 0.25, 0.0), ("a", 40): (3, 0, 1, 0, 0.25, pytest.approx(0.25)), ("a", 50): (2, 0, 0, 1, 0.25, pytest.approx(0.25)),
        ("a", 60): (1, 1, 0, 0, pytest.approx(0.75), pytest.approx(0.25)), ("b", 5): (3, 1, 0, 0, pytest.approx(1 / 3), 0.0),
    }


def test_weighting_removes_confounding(spark):
    # Older patients get radiotherapy less often; nothing else differs.
    rates = {"50-54": 0.8, "80+": 0.4}
    rows = [
        (d, 2021, age, "IA", "ductal", "poorly", "affected", "low", "none", "no", "SH", 100, int(100 * rate), 5.0 + d % 3, 4.0 + d)
        for d in range(6) for age, rate in rates.items()
    ]
    strata = spark.createDataFrame(
        rows, "district_id int, diagnosis_year int, " + ", ".join(f"{c} string" for c in M.STRATUM_KEYS[2:])
        + ", n long, treated long, mastectomy_rate double, mortality_female double",
    )
    levels = M.observed_levels(strata)
    design = M.design_matrix(strata, levels)
    found = {r["variable"]: tuple(r)[1:] for r in balance(design, M.fit_poisson(design, [n for n, _ in M.term_columns(levels)])).collect()}
    assert len(found) == 11
    p1, p0 = 0.4 / 1.2, 0.6 / 0.8
    assert found["age_group"] == (pytest.approx((p0 - p1) / math.sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2)), pytest.approx(0.0, abs=1e-6))
    assert found["mortality_female"] == (pytest.approx(0.0, abs=1e-9), pytest.approx(0.0, abs=1e-6))
    assert found["stage"] == found["diagnosis_year"] == (None, None)


def test_imputed_stages(spark):
    cell = lambda rt, nodes, stage, n: [(rt, nodes, "poorly", stage)] * n
    rows = [
        *cell(1, "affected", "IA", 30), *cell(1, "affected", "IIA", 10), *cell(1, "affected", None, 40), *cell(0, "affected", "IA", 20),
        # Nobody untreated without affected nodes has a stage: all untreated patients can lend theirs.
        *cell(0, "not affected", None, 10),
    ]
    df = spark.createDataFrame(rows, "rt int, nodes string, grade string, stage string")
    found = {r["stage"]: r for r in rates_with_imputed_stage(df).collect()}
    assert {s: r["recorded"] for s, r in found.items()} == {"IA": 50, "IIA": 10}
    assert sum(r["patients"] for r in found.values()) == pytest.approx(110)
    assert found["IA"]["patients"] == pytest.approx(90, rel=0.01)
    assert found["IA"]["rate"] == pytest.approx(60 / 90, abs=0.01)
    assert found["IIA"]["rate"] == 1.0 and found["IIA"]["std_error"] == 0.0
    # The delta method: 40 draws with probability 3/4 change the 60 treated patients.
    between = (30 / 90**2) ** 2 * 40 * 0.75 * 0.25
    assert found["IA"]["std_error"] == pytest.approx(math.sqrt(2 / 9 / 90 + between), rel=0.05)
    again = rates_with_imputed_stage(df.repartition(3)).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found.values()}


def test_imputation_at_random_is_unbiased(spark):
    rng = np.random.default_rng(7)
    rows = [(int(rng.random() < (0.9 if s == "IA" else 0.5)), "affected", "poorly", s) for s in ["IA"] * 3000 + ["IIB"] * 2000]
    hidden = [(*r[:3], None if rng.random() < 0.3 else r[3]) for r in rows]
    found = {r["stage"]: r["rate"] for r in rates_with_imputed_stage(spark.createDataFrame(hidden, "rt int, nodes string, grade string, stage string")).collect()}
    assert found == {"IA": pytest.approx(0.9, abs=0.03), "IIB": pytest.approx(0.5, abs=0.03)}


def test_override_within_other_groups(spark):
    # One operation whose two codes were sent as records of their own.
    codes = spark.createDataFrame([(1, 7, 1, "5-870.a1"), (2, 7, 1, "5-872.0"), (3, 8, 1, "5-870.a1")], "procedure_id long, surgery_id long, tumor_id long, code string")
    flags = lambda keys: sorted(tuple(r) for r in operation_flags(codes, DEFAULT_SPEC, keys).select("surgery_id", "mast_m", "bcs_m").collect())
    assert flags(("procedure_id", "surgery_id")) == [(7, 0, 1), (7, 1, 0), (8, 0, 1)]
    assert flags(("surgery_id",)) == [(7, 1, 0), (8, 0, 1)]


def test_other_age_bands(spark):
    ages = spark.createDataFrame([(a,) for a in (None, 0, 18, 19, 40, 41, 65, 66)], "r int")
    bands = lambda *args: [r[0] for r in ages.select(clinical.age_group(F.col("r"), *args)).collect()]
    assert bands([(40, "young"), (65, "middle")], "old") == [None, None, "young", "young", "young", "middle", "middle", "old"]
    assert bands([(40, "19-40"), (65, "41-65")], None, 18) == [None, None, None, "19-40", "19-40", "41-65", "41-65", None]


def test_nodal_status(spark):
    n = spark.createDataFrame([("0",), ("1",), ("1mi",), ("3",)], "n string")
    assert [r[0] for r in n.select(clinical.nodal_status(F.col("n"))).collect()] == ["not affected"] + ["affected"] * 3


def test_unrounded_expectations(spark):
    strata = spark.createDataFrame(
        [(d, 2021, *["x"] * 9, 7, 3 + d, True) for d in (1, 2)],
        "district_id int, diagnosis_year int, " + ", ".join(f"{c} string" for c in M.STRATUM_KEYS[2:]) + ", n long, treated long, in_fit boolean",
    )
    fit = M.PoissonFit([M.INTERCEPT], ["_one"], [math.log(0.6123)], None, None, 2, 1)
    pooled = M.pooled_rate(strata)
    for digits, count, rate in ((1, 4.3, 0.61), (None, 7 * 0.6123, 0.61)):
        expected = M.expected_counts(strata, fit, digits)
        assert [r["expected"] for r in expected.collect()] == pytest.approx([count] * 2, abs=1e-12)
        rows = M.observed_vs_expected(expected, pooled, expected_digits=digits).collect()
        assert [(r["st_pred"], r["prob_st_pred"]) for r in rows] == [(pytest.approx(count, abs=1e-12), rate)] * 2
