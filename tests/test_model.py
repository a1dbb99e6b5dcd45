"""The stratum Poisson model: a closed-form case and an independent NumPy fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.plans import model as M


def _closed_form_design(spark):
    # Made-up strata: treated / size per district at x = 0 and x = 1.
    cells = {1: ((15, 20), (12, 20)), 2: ((27, 30), (5, 10)), 3: ((18, 25), (25, 35)), 4: ((20, 25), (18, 35))}
    rows = []
    for d, ((y0, n0), (y1, n1)) in cells.items():
        rows += [(d, n0, y0, 0.0, True), (d, n1, y1, 1.0, True)]
    return spark.createDataFrame(rows, "district_id int, n long, treated long, x_x double, in_fit boolean")


def test_closed_form_one_factor(spark):
    fit = M.fit_poisson(_closed_form_design(spark), ["x"])
    assert fit.terms == [M.INTERCEPT, "x"]
    assert fit.beta == pytest.approx([math.log(0.8), math.log(0.75)], abs=1e-8)
    assert fit.model_se == pytest.approx([0.11180340, 0.17078251], abs=1e-7)
    assert fit.robust_se == pytest.approx([0.05400617, 0.13659212], abs=1e-7)
    irr = M.rate_ratios(M.coefficient_table(spark, fit)).collect()
    assert [(r["IRR"], r["LL"], r["UL"], r["variable"]) for r in irr] == [(0.75, 0.574, 0.98, "x")]


def test_aliased_terms_are_dropped(spark):
    design = _closed_form_design(spark).withColumn("x_copy", F.col("x_x") * 2).withColumn("x_zero", F.lit(0.0))
    fit = M.fit_poisson(design, ["x", "copy", "zero"])
    assert fit.terms == [M.INTERCEPT, "x"]


def _numpy_fit(x, y, n, groups):
    """Independent Newton-Raphson Poisson fit with offset log(n) and clustered sandwich."""
    beta = np.zeros(x.shape[1])
    beta[0] = math.log(y.sum() / n.sum())
    for _ in range(100):
        mu = n * np.exp(x @ beta)
        step = np.linalg.solve((x * mu[:, None]).T @ x, x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    mu = n * np.exp(x @ beta)
    bread = np.linalg.inv((x * mu[:, None]).T @ x)
    scores = {}
    for g, row in zip(groups, x * (y - mu)[:, None]):
        scores[g] = scores.get(g, 0) + row
    meat = sum(np.outer(s, s) for s in scores.values())
    k = len(scores)
    return beta, np.sqrt(np.diag(bread)), np.sqrt(np.diag(k / (k - 1) * bread @ meat @ bread)), mu


def test_study_fit_matches_numpy(spark, medium_dir):
    from cohortlab import jobs

    b = jobs.study(spark, medium_dir)
    fit = b.fit
    cols = [c for c in fit.columns if c != "_one"]
    pdf = b.design.filter("in_fit").toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
    beta, model_se, robust_se, mu = _numpy_fit(x, pdf["treated"].to_numpy(float), pdf["n"].to_numpy(float),
                                              pdf["district_id"].to_numpy())
    assert fit.beta == pytest.approx(beta, rel=1e-6, abs=1e-6)
    assert fit.model_se == pytest.approx(model_se, rel=1e-6)
    assert fit.robust_se == pytest.approx(robust_se, rel=1e-6)
    # With an intercept the fitted counts add up to the observed ones.
    assert mu.sum() == pytest.approx(pdf["treated"].sum(), rel=1e-9)

    expected = b.expected.collect()
    assert len(expected) == b.strata.count()
    assert all((r["expected"] is None) == (r["scored"] == 0) for r in expected)
    rates = b.district_rates().collect()
    assert sum(r["all"] for r in rates) == sum(r["n"] for r in expected)


@pytest.fixture(scope="module")
def built(spark, medium_dir):
    from cohortlab import jobs

    return jobs.study(spark, medium_dir)


def test_design_matrix_brute_force(built):
    cohort = built.cohort.toPandas()
    design = built.design.toPandas()
    levels = built.levels
    # Brute force: every non-reference level of every factor is a 0/1 column.
    for var, lv in levels.items():
        # Observed levels, in declared order.
        assert lv == [x for x in M.FACTOR_LEVELS[var] if x in set(cohort[var].dropna().unique())]
        for level in lv[1:]:
            col = M.design_column(f"{var}{level}")
            assert ((design[var] == level).astype(float) == design[col]).all()
    strata = built.strata.toPandas()
    both = design.merge(strata, on=list(M.STRATUM_KEYS))
    rate = both["mastectomy_rate"].to_numpy(float) / 10.0
    x_rate = both[M.design_column("mastectomy_rate")].to_numpy(float)
    assert np.allclose(rate, x_rate, equal_nan=True)
    assert np.array_equal(both[M.design_column("diagnosis_year")].to_numpy(float), both["diagnosis_year"].to_numpy(float))
    assert int(design["n"].sum()) == len(cohort)
    assert int(design["treated"].sum()) == int(cohort["rt"].sum())


def test_covariance_and_expected_brute_force(spark, built):
    fit = built.fit
    cols = [c for c in fit.columns if c != "_one"]
    pdf = built.design.toPandas()
    fit_rows = pdf[pdf["in_fit"]]
    x = np.column_stack([np.ones(len(fit_rows))] + [fit_rows[c].to_numpy(float) for c in cols])
    beta, _, _, _ = _numpy_fit(x, fit_rows["treated"].to_numpy(float), fit_rows["n"].to_numpy(float),
                               fit_rows["district_id"].to_numpy())
    mu = fit_rows["n"].to_numpy(float) * np.exp(x @ beta)
    bread = np.linalg.inv((x * mu[:, None]).T @ x)
    s = {}
    for g, row in zip(fit_rows["district_id"], x * (fit_rows["treated"].to_numpy(float) - mu)[:, None]):
        s[g] = s.get(g, 0) + row
    k = len(s)
    v = k / (k - 1) * bread @ sum(np.outer(a, a) for a in s.values()) @ bread
    cov = {(r["term_i"], r["term_j"]): r["value"] for r in M.covariance_table(spark, fit).collect()}
    for i, ti in enumerate(fit.terms):
        for j, tj in enumerate(fit.terms):
            assert cov[(ti, tj)] == pytest.approx(v[i, j], rel=1e-5, abs=1e-10)

    expected = built.expected.toPandas()
    merged = expected.merge(pdf, on=list(M.STRATUM_KEYS), suffixes=("", "_d"))
    scored = merged[merged["in_fit"]]
    xs = np.column_stack([np.ones(len(scored))] + [scored[c].to_numpy(float) for c in cols])
    want = np.round(scored["n"].to_numpy(float) * np.exp(xs @ beta), 1)
    assert np.abs(scored["expected"].to_numpy(float) - want).max() <= 0.1 + 1e-9
    assert merged.loc[~merged["in_fit"], "expected"].isna().all()

    rates = built.district_rates().toPandas().set_index("kreis_id")
    by = expected.assign(e=expected["expected"].fillna(0.0)).groupby("district_id")
    pooled = expected["treated"].sum() / expected["n"].sum()
    for d, g in by:
        row = rates.loc[d]
        assert row["all"] == g["n"].sum() and row["st_obs"] == g["treated"].sum()
        assert row["st_pred"] == pytest.approx(g["e"].sum(), abs=1e-6)
        assert row["prob_st_obs"] == pytest.approx(round(g["treated"].sum() / g["n"].sum(), 2), abs=0.0051)
        assert row["mean_deutschland"] == pytest.approx(pooled)


def test_observed_levels_match_the_level_table(spark):
    # Made-up strata: undeclared, null and repeated levels, and a factor with no rows at all.
    rows = [
        ("80+", "IIA", "lobular", None, "yes"),
        ("18-39", "IA", "lobular", "poorly", "no"),
        ("18-39", "IIIB", "sarcoma", "poorly", "no"),
        ("50-54", None, "ductal", "unknown", None),
    ]
    df = spark.createDataFrame(rows, "age_group string, stage string, histology string, grade string, east string")
    for v in M.FACTOR_LEVELS:
        if v not in df.columns:
            df = df.withColumn(v, F.lit(None).cast("string"))
    table = {}
    for r in M.category_levels(df).orderBy("variable", "position").collect():
        table.setdefault(r["variable"], []).append(r["level"])
    levels = M.observed_levels(df)
    assert levels == table
    assert levels["age_group"] == ["50-54", "18-39", "80+"]
    assert levels["stage"] == ["IA", "IIA"]
    assert levels["grade"] == ["poorly", "unknown"]
    assert "nodes" not in levels


def test_patient_level_fit_agrees_with_strata(spark, built):
    # The strata are sufficient for the model: one row per patient (n = 1,
    # treated = rt) gives the same estimates, and the same clustered SEs
    # because each district's score is the same sum either way.
    patients = built.cohort.select(
        *M.STRATUM_KEYS, F.lit(1).cast("bigint").alias("n"), F.col("rt").cast("bigint").alias("treated"),
        "mastectomy_rate", "mortality_female",
    )
    design = M.design_matrix(patients, built.levels)
    terms = [name for name, _ in M.term_columns(built.levels)]
    fit = M.fit_poisson(design, terms)
    assert fit.terms == built.fit.terms
    assert fit.beta == pytest.approx(built.fit.beta, rel=1e-6, abs=1e-6)
    assert fit.model_se == pytest.approx(built.fit.model_se, rel=1e-6)
    assert fit.robust_se == pytest.approx(built.fit.robust_se, rel=1e-6)
    assert fit.clusters == built.fit.clusters
